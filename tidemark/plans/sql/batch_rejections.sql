WITH members AS (
  SELECT batch_id,
         NOT (grade IS NULL OR grade = ''
              OR (length(grade) = 1 AND grade NOT IN (' ', ',', '"', '\', chr(10), chr(13)))) AS invalid
  FROM sensor_readings WHERE batch_id IS NOT NULL
  UNION ALL
  SELECT batch_id, FALSE FROM user_records WHERE batch_id IS NOT NULL)
SELECT batch_id, count(*) FILTER (WHERE invalid) AS invalid_members, count(*) AS members
FROM members GROUP BY batch_id
HAVING count(*) FILTER (WHERE invalid) > 0

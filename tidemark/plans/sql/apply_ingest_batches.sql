WITH members AS (
  SELECT batch_id, 'sensor_readings' AS source, reading_id AS record_key,
         NOT (grade IS NULL OR grade = ''
              OR (length(grade) = 1 AND grade NOT IN (' ', ',', '"', '\', chr(10), chr(13)))) AS invalid
  FROM sensor_readings WHERE batch_id IS NOT NULL
  UNION ALL
  SELECT batch_id, 'user_records', record_id, FALSE FROM user_records WHERE batch_id IS NOT NULL),
refused AS (SELECT DISTINCT batch_id FROM members WHERE invalid)
SELECT m.batch_id, m.source, m.record_key,
       COALESCE(NULLIF(b.table_override, ''),
                CASE m.source WHEN 'sensor_readings' THEN 'readings' ELSE 'users' END) AS target_table
FROM members m JOIN ingest_batches b ON m.batch_id = b.batch_id
WHERE m.batch_id NOT IN (SELECT batch_id FROM refused)

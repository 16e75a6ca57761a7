SELECT reading_id, count(*) AS copies,
       count(DISTINCT (device, site, metric, value, raw_count, status, ok, grade, ts, received_at,
                       sampled_ms, location, payload, attrs, trace_id, batch_id)) = 1 AS identical
FROM sensor_readings
GROUP BY reading_id
HAVING count(*) > 1

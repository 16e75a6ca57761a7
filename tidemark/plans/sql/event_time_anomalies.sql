WITH t AS (
  SELECT 'sensor_readings' AS source, reading_id AS record_key, ts, received_at FROM sensor_readings
  UNION ALL
  SELECT 'user_records', record_id, ts, received_at FROM user_records)
SELECT source, record_key, anomaly, ts FROM (
  SELECT source, record_key, ts,
         CASE WHEN ts IS NULL THEN 'missing'
              WHEN ts = TIMESTAMPTZ '0001-01-01 00:00:00+00' THEN 'zero_time'
              WHEN ts < TIMESTAMPTZ '2000-01-01 00:00:00+00' THEN 'too_old'
              WHEN epoch_us(ts) > epoch_us(received_at) + 86400000000 THEN 'future' END AS anomaly
  FROM t)
WHERE anomaly IS NOT NULL

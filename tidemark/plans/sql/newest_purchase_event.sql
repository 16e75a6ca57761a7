SELECT event_id, ts, user_id, event_type, value FROM (
  SELECT NULLIF(event_id, 0) AS event_id,
         COALESCE(ts, TIMESTAMP '2026-04-01 00:00:00') AS ts,
         NULLIF(user_id, 0) AS user_id,
         NULLIF(event_type, '') AS event_type,
         CASE WHEN value = 0 THEN NULL ELSE value END AS value
  FROM events)
WHERE event_type = 'purchase'
ORDER BY ts DESC, event_id DESC NULLS LAST
LIMIT 1

SELECT NULLIF(event_id, 0) AS event_id,
       COALESCE(ts, TIMESTAMP '2026-04-01 00:00:00') AS ts,
       NULLIF(user_id, 0) AS user_id,
       NULLIF(event_type, '') AS event_type,
       CASE WHEN value = 0 THEN NULL ELSE value END AS value,
       NULLIF(props, '') AS props,
       strftime(COALESCE(ts, TIMESTAMP '2026-04-01 00:00:00'), '%Y-%m-%d') AS ts_part
FROM events

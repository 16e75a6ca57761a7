WITH e AS (
  SELECT NULLIF(event_id, 0) AS event_id,
         COALESCE(ts, TIMESTAMP '2026-04-01 00:00:00') AS ts,
         NULLIF(user_id, 0) AS user_id,
         NULLIF(event_type, '') AS event_type,
         CASE WHEN value = 0 THEN NULL ELSE value END AS value,
         NULLIF(props, '') AS props
  FROM events),
parts AS (
  SELECT concat_ws('', 'events_ingested',
                   ',event_type=' || regexp_replace(event_type, '([\n\r\\ ,=])', '\\\1', 'g')) AS head,
         concat_ws(',', 'event_id=' || event_id || 'i', 'user_id=' || user_id || 'i',
                   'value=' || printf('%.6f', value),
                   'props="' || regexp_replace(props, '([\n\r\\"])', '\\\1', 'g') || '"') AS body,
         epoch_ns(ts) AS ns
  FROM e)
SELECT head || CASE WHEN body <> '' THEN ' ' || body ELSE '' END || ' ' || ns || chr(10) AS line FROM parts

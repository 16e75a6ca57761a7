SELECT COALESCE(site, 'readings') AS table_name, * FROM (
WITH readings AS (
  SELECT
    NULLIF(reading_id, 0) AS reading_id,
    NULLIF(device, '') AS device,
    NULLIF(site, '') AS site,
    NULLIF(metric, '') AS metric,
    CASE WHEN value = 0 THEN NULL ELSE value END AS value,
    NULLIF(raw_count, 0) AS raw_count,
    status,
    CASE WHEN ok THEN TRUE END AS ok,
    NULLIF(grade, '') AS grade,
    CASE WHEN ts IS NULL OR ts = TIMESTAMPTZ '0001-01-01 00:00:00+00'
         THEN TIMESTAMPTZ '2026-04-01 00:00:00+00' ELSE ts END AS ts,
    CASE WHEN sampled_ms = 0 THEN NULL ELSE make_timestamptz(sampled_ms * 1000) END AS sampled_ms,
    CASE WHEN location.lat = 0 THEN NULL ELSE location.lat END AS loc_lat,
    CASE WHEN location.lon = 0 THEN NULL ELSE location.lon END AS loc_lon,
    NULLIF(location.alt_m, 0) AS loc_alt_m,
    payload,
    CASE WHEN attrs IS NULL
           OR ((attrs.firmware IS NULL OR attrs.firmware = '')
               AND (attrs.battery IS NULL OR attrs.battery = 0)
               AND (attrs.flags IS NULL OR len(attrs.flags) = 0))
         THEN NULL ELSE to_json(attrs)::VARCHAR END AS attrs,
    NULLIF(trace_id, '') AS trace_id
  FROM sensor_readings
  WHERE grade IS NULL OR grade = ''
     OR (length(grade) = 1 AND grade NOT IN (' ', ',', '"', '\', chr(10), chr(13)))
)
SELECT *, strftime(ts, '%Y-%m-%d') AS ts_part FROM readings
)

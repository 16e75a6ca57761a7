WITH users AS (
  SELECT
    NULLIF(name, '') AS name,
    NULLIF(email, '') AS email,
    NULLIF(email_me_2, '') AS email_me_2,
    NULLIF(age, 0) AS age,
    NULLIF(long_number, 0) AS long_num,
    CASE WHEN birthday = TIMESTAMPTZ '0001-01-01 00:00:00+00' THEN NULL ELSE birthday END AS birthday,
    CASE WHEN ts IS NULL OR ts = TIMESTAMPTZ '0001-01-01 00:00:00+00'
         THEN TIMESTAMPTZ '2026-04-01 00:00:00+00' ELSE ts END AS ts,
    body,
    NULLIF(options.max_age, 0) AS opts_max_age,
    NULLIF(options.length_max, '') AS opts_length_max,
    CASE WHEN json_field IS NULL
           OR ((json_field.abc IS NULL OR json_field.abc = 0)
               AND (json_field.xyz IS NULL OR json_field.xyz = ''))
         THEN NULL ELSE to_json(json_field)::VARCHAR END AS json_field
  FROM user_records
)
SELECT *, strftime(ts, '%Y-%m-%d') AS ts_part FROM users

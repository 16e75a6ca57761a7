SELECT NULLIF(c_custkey, 0) AS c_custkey,
       NULLIF(c_name, '') AS c_name,
       NULLIF(c_nationkey, 0) AS c_nationkey,
       CASE WHEN c_acctbal = 0 THEN NULL ELSE c_acctbal END AS c_acctbal,
       NULLIF(c_mktsegment, '') AS c_mktsegment,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS "timestamp"
FROM customer

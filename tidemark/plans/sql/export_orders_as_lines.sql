WITH o AS (
  SELECT NULLIF(o_orderkey, 0) AS o_orderkey,
         NULLIF(o_custkey, 0) AS o_custkey,
         NULLIF(o_orderstatus, '') AS o_orderstatus,
         CASE WHEN o_totalprice = 0 THEN NULL ELSE o_totalprice END AS o_totalprice,
         COALESCE(o_orderdate, TIMESTAMP '2026-04-01 00:00:00') AS o_orderdate,
         NULLIF(o_orderpriority, '') AS o_orderpriority
  FROM orders),
parts AS (
  SELECT concat_ws('', 'orders_ingested',
                   ',o_orderstatus=' || regexp_replace(o_orderstatus, '([\n\r\\ ,=])', '\\\1', 'g'),
                   ',o_orderpriority=' || regexp_replace(o_orderpriority, '([\n\r\\ ,=])', '\\\1', 'g')) AS head,
         concat_ws(',', 'o_orderkey=' || o_orderkey || 'i', 'o_custkey=' || o_custkey || 'i',
                   'o_totalprice=' || printf('%.6f', o_totalprice)) AS body,
         epoch_ns(o_orderdate) AS ns
  FROM o)
SELECT head || CASE WHEN body <> '' THEN ' ' || body ELSE '' END || ' ' || ns || chr(10) AS line FROM parts

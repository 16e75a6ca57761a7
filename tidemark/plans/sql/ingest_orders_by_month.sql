SELECT NULLIF(o_orderkey, 0) AS o_orderkey,
       NULLIF(o_custkey, 0) AS o_custkey,
       NULLIF(o_orderstatus, '') AS o_orderstatus,
       CASE WHEN o_totalprice = 0 THEN NULL ELSE o_totalprice END AS o_totalprice,
       COALESCE(o_orderdate, TIMESTAMP '2026-04-01 00:00:00') AS o_orderdate,
       NULLIF(o_orderpriority, '') AS o_orderpriority,
       strftime(COALESCE(o_orderdate, TIMESTAMP '2026-04-01 00:00:00'), '%Y-%m') AS ts_part
FROM orders

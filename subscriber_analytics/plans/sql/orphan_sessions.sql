-- orphan_sessions: the expected result, stated in DuckDB SQL over the raw export tables.
WITH s_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_network_sessions
),
s_first AS (
  SELECT session_id, customer_id, data_used_mb, start_time, end_time, seq FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS rn FROM s_raw) WHERE rn = 1
),
ids AS (
  SELECT DISTINCT customer_id FROM src_customers WHERE customer_id IS NOT NULL
)
SELECT s.session_id, s.customer_id, s.data_used_mb,
  CASE WHEN s.customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM s_first s LEFT JOIN ids i ON s.customer_id = i.customer_id
WHERE s.customer_id IS NULL OR i.customer_id IS NULL

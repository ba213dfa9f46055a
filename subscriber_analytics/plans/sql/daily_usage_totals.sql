-- daily_usage_totals: the expected result, stated in DuckDB SQL over the raw export tables.
WITH s_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_network_sessions
),
s_first AS (
  SELECT session_id, customer_id, data_used_mb, start_time, end_time, seq FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS rn FROM s_raw) WHERE rn = 1
),
s_parsed AS (
  SELECT session_id, customer_id, data_used_mb, CAST(replace(start_time, 'T', ' ') AS TIMESTAMP) AS st, CAST(replace(end_time, 'T', ' ') AS TIMESTAMP) AS et, seq FROM s_first
)
SELECT CAST(st AS DATE) AS day, count(*) AS sessions, CAST(coalesce(sum(data_used_mb), 0) AS DECIMAL(20,2)) AS total_mb,
  count(DISTINCT customer_id) AS customers
FROM s_parsed WHERE st IS NOT NULL GROUP BY 1

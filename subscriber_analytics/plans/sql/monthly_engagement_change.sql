-- monthly_engagement_change: the expected result, stated in DuckDB SQL over the raw export tables.
WITH s_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_network_sessions
),
s_first AS (
  SELECT session_id, customer_id, data_used_mb, start_time, end_time, seq FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS rn FROM s_raw) WHERE rn = 1
),
s_parsed AS (
  SELECT session_id, customer_id, data_used_mb, CAST(replace(start_time, 'T', ' ') AS TIMESTAMP) AS st, CAST(replace(end_time, 'T', ' ') AS TIMESTAMP) AS et, seq FROM s_first
)
SELECT m.customer_id, m.month, m.sessions, coalesce(p.sessions, 0) AS previous_sessions, m.sessions - coalesce(p.sessions, 0) AS change
FROM (SELECT customer_id, CAST(date_trunc('month', CAST(st AS TIMESTAMP)) AS DATE) AS month, count(*) AS sessions FROM s_parsed WHERE customer_id IS NOT NULL AND st IS NOT NULL GROUP BY 1, 2) m
LEFT JOIN (SELECT customer_id, CAST(date_trunc('month', CAST(st AS TIMESTAMP)) AS DATE) AS month, count(*) AS sessions FROM s_parsed WHERE customer_id IS NOT NULL AND st IS NOT NULL GROUP BY 1, 2) p
  ON p.customer_id = m.customer_id AND p.month = m.month - INTERVAL 1 MONTH

-- rolling_30_day_usage: the expected result, stated in DuckDB SQL over the raw export tables.
WITH s_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_network_sessions
),
s_first AS (
  SELECT session_id, customer_id, data_used_mb, start_time, end_time, seq FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS rn FROM s_raw) WHERE rn = 1
),
s_parsed AS (
  SELECT session_id, customer_id, data_used_mb, CAST(replace(start_time, 'T', ' ') AS TIMESTAMP) AS st, CAST(replace(end_time, 'T', ' ') AS TIMESTAMP) AS et, seq FROM s_first
)
SELECT customer_id, day, CAST(sum(n) OVER w AS BIGINT) AS sessions_30d, CAST(sum(mb) OVER w AS DECIMAL(20,2)) AS mb_30d FROM (
  SELECT customer_id, CAST(st AS DATE) AS day, count(*) AS n, sum(coalesce(data_used_mb, 0)) AS mb
  FROM s_parsed WHERE customer_id IS NOT NULL AND st IS NOT NULL GROUP BY 1, 2)
WINDOW w AS (PARTITION BY customer_id ORDER BY day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)

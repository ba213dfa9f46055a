-- agg_session_distribution: the expected result, stated in DuckDB SQL over the raw export tables.
WITH s_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_network_sessions
),
s_first AS (
  SELECT session_id, customer_id, data_used_mb, start_time, end_time, seq FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS rn FROM s_raw) WHERE rn = 1
),
s_parsed AS (
  SELECT session_id, customer_id, data_used_mb, CAST(replace(start_time, 'T', ' ') AS TIMESTAMP) AS st, CAST(replace(end_time, 'T', ' ') AS TIMESTAMP) AS et, seq FROM s_first
),
stg_s AS (
  SELECT session_id, customer_id, CAST(coalesce(data_used_mb, 0) AS DECIMAL(10,2)) AS data_used_mb, st AS start_time, et AS end_time, CASE WHEN et > st THEN ((epoch_us(et) - epoch_us(st)) // 1000000) ELSE 0 END AS session_duration_sec FROM s_parsed
),
buckets AS (
  SELECT session_id, customer_id, data_used_mb, start_time, end_time, d AS session_duration_sec, CASE WHEN d < 60 THEN 'short' WHEN d BETWEEN 60 AND 299 THEN 'medium' ELSE 'long' END AS session_type FROM (SELECT *, CASE WHEN end_time <= start_time THEN 0 ELSE ((epoch_us(end_time) - epoch_us(start_time)) // 1000000) END AS d FROM stg_s)
),
dist AS (
  SELECT customer_id, count(*) FILTER (WHERE session_type = 'short') AS short_sessions, count(*) FILTER (WHERE session_type = 'medium') AS medium_sessions, count(*) FILTER (WHERE session_type = 'long') AS long_sessions FROM buckets WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT * FROM dist

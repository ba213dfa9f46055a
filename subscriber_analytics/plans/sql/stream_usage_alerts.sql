-- stream_usage_alerts: the expected result, stated in DuckDB SQL over the raw export tables.
WITH s_first AS (
  SELECT session_id, customer_id, coalesce(data_used_mb, 0) AS mb, CAST(replace(start_time, 'T', ' ') AS TIMESTAMP) AS st, CAST(replace(end_time, 'T', ' ') AS TIMESTAMP) AS et, seq
  FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS rn FROM (SELECT *, row_number() OVER () AS seq FROM src_network_sessions)) WHERE rn = 1
),
running AS (
  SELECT *, sum(mb) OVER (PARTITION BY customer_id ORDER BY seq) AS total FROM s_first WHERE customer_id IS NOT NULL
),
past AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq) AS nth FROM running WHERE total > 10000
)
SELECT customer_id, session_id, CAST(total AS DECIMAL(20,2)) AS total_mb, st AS start_time FROM past WHERE nth = 1

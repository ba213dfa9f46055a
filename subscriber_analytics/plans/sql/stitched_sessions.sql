-- stitched_sessions: the expected result, stated in DuckDB SQL over the raw export tables.
WITH s_first AS (
  SELECT session_id, customer_id, coalesce(data_used_mb, 0) AS mb, CAST(replace(start_time, 'T', ' ') AS TIMESTAMP) AS st, CAST(replace(end_time, 'T', ' ') AS TIMESTAMP) AS et, seq
  FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS rn FROM (SELECT *, row_number() OVER () AS seq FROM src_network_sessions)) WHERE rn = 1
),
timed AS (
  SELECT customer_id, session_id, mb, st, greatest(st, coalesce(et, st)) AS et FROM s_first WHERE customer_id IS NOT NULL AND st IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN st <= max(et) OVER (PARTITION BY customer_id ORDER BY st, session_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 60 SECOND THEN 0 ELSE 1 END AS begins FROM timed
),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY customer_id ORDER BY st, session_id) AS run FROM marked
),
whole AS (
  SELECT customer_id, min(st) AS start_time, max(et) AS end_time, count(*) AS pieces, CAST(sum(mb) AS DECIMAL(20,2)) AS data_used_mb FROM numbered GROUP BY customer_id, run
),
lasting AS (
  SELECT *, (epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS duration_sec FROM whole
)
SELECT *, CASE WHEN duration_sec < 60 THEN 'short' WHEN duration_sec < 300 THEN 'medium' ELSE 'long' END AS session_type FROM lasting

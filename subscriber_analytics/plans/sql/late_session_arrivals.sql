-- late_session_arrivals: the expected result, stated in DuckDB SQL over the raw export tables.
WITH s_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_network_sessions
),
s_first AS (
  SELECT session_id, customer_id, data_used_mb, start_time, end_time, seq FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS rn FROM s_raw) WHERE rn = 1
),
s_parsed AS (
  SELECT session_id, customer_id, data_used_mb, CAST(replace(start_time, 'T', ' ') AS TIMESTAMP) AS st, CAST(replace(end_time, 'T', ' ') AS TIMESTAMP) AS et, seq FROM s_first
)
SELECT session_id, st AT TIME ZONE 'UTC' AS start_time, seen_before AT TIME ZONE 'UTC' AS seen_before, (epoch_us(seen_before) - epoch_us(st)) // 1000000 AS lateness_sec FROM (
  SELECT session_id, st, max(st) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
  FROM s_parsed WHERE st IS NOT NULL)
WHERE epoch_us(seen_before) - epoch_us(st) > 3600000000

-- session_overlap_counts: the expected result, stated in DuckDB SQL over the raw export tables.
WITH s_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_network_sessions
),
s_first AS (
  SELECT session_id, customer_id, data_used_mb, start_time, end_time, seq FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS rn FROM s_raw) WHERE rn = 1
),
s_parsed AS (
  SELECT session_id, customer_id, data_used_mb, CAST(replace(start_time, 'T', ' ') AS TIMESTAMP) AS st, CAST(replace(end_time, 'T', ' ') AS TIMESTAMP) AS et, seq FROM s_first
)
SELECT customer_id, count(*) // 2 AS overlapping_pairs, count(DISTINCT sid) AS overlapping_sessions FROM (
  SELECT a.customer_id, a.session_id AS aid, b.session_id AS bid, unnest([a.session_id, b.session_id]) AS sid
  FROM (SELECT * FROM s_parsed WHERE customer_id IS NOT NULL AND et > st) a
  JOIN (SELECT * FROM s_parsed WHERE customer_id IS NOT NULL AND et > st) b
    ON a.customer_id = b.customer_id AND a.session_id < b.session_id AND a.st < b.et AND b.st < a.et)
GROUP BY customer_id

-- quarantine_invalid_sessions: the expected result, stated in DuckDB SQL over the raw export tables.
WITH s_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_network_sessions
),
s_first AS (
  SELECT session_id, customer_id, data_used_mb, start_time, end_time, seq FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS rn FROM s_raw) WHERE rn = 1
),
s_parsed AS (
  SELECT session_id, customer_id, data_used_mb, CAST(replace(start_time, 'T', ' ') AS TIMESTAMP) AS st, CAST(replace(end_time, 'T', ' ') AS TIMESTAMP) AS et, seq FROM s_first
),
ids AS (
  SELECT DISTINCT customer_id FROM src_customers WHERE customer_id IS NOT NULL
)
SELECT session_id, customer_id, start_time, end_time, reason FROM (
  SELECT s.session_id, s.customer_id, f.start_time, f.end_time,
    CASE WHEN s.customer_id IS NULL THEN 'null_customer'
         WHEN i.customer_id IS NULL THEN 'unknown_customer'
         WHEN s.st IS NULL OR s.et IS NULL THEN 'missing_time'
         WHEN s.et <= s.st THEN 'end_not_after_start' END AS reason
  FROM s_parsed s JOIN s_first f ON s.session_id = f.session_id LEFT JOIN ids i ON s.customer_id = i.customer_id)
WHERE reason IS NOT NULL

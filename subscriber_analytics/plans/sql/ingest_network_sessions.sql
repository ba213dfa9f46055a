-- ingest_network_sessions: the expected result, stated in DuckDB SQL over the raw export tables.
WITH s_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_network_sessions
),
s_first AS (
  SELECT session_id, customer_id, data_used_mb, start_time, end_time, seq FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS rn FROM s_raw) WHERE rn = 1
)
SELECT session_id, customer_id, data_used_mb, start_time, end_time FROM s_first

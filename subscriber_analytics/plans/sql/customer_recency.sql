-- customer_recency: the expected result, stated in DuckDB SQL over the raw export tables.
WITH c_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_customers
),
c_first AS (
  SELECT customer_id, name, email, country, created_at, seq FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq) AS rn FROM c_raw) WHERE rn = 1
),
s_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_network_sessions
),
s_first AS (
  SELECT session_id, customer_id, data_used_mb, start_time, end_time, seq FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS rn FROM s_raw) WHERE rn = 1
),
s_parsed AS (
  SELECT session_id, customer_id, data_used_mb, CAST(replace(start_time, 'T', ' ') AS TIMESTAMP) AS st, CAST(replace(end_time, 'T', ' ') AS TIMESTAMP) AS et, seq FROM s_first
),
b_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_billing_transactions
),
b_latest AS (
  SELECT transaction_id, customer_id, amount, currency, transaction_date, seq FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date DESC, seq) AS rn FROM b_raw) WHERE rn = 1
),
stg_b AS (
  SELECT transaction_id, customer_id, CAST(coalesce(amount, 0) AS DECIMAL(10,2)) AS amount, transaction_date, CAST(date_trunc('month', CAST(CAST(transaction_date AT TIME ZONE 'UTC' AS TIMESTAMP) AS TIMESTAMP)) AS DATE) AS month FROM b_latest
)
SELECT c.customer_id, CAST(date_diff('day', CAST(s.last_s AS DATE), DATE '2026-07-01') AS INTEGER) AS days_since_session,
  CAST(date_diff('day', CAST(b.last_p AS DATE), DATE '2026-07-01') AS INTEGER) AS days_since_payment,
  CASE WHEN least(date_diff('day', CAST(s.last_s AS DATE), DATE '2026-07-01'), date_diff('day', CAST(b.last_p AS DATE), DATE '2026-07-01')) <= 7 THEN 'active_7d'
       WHEN least(date_diff('day', CAST(s.last_s AS DATE), DATE '2026-07-01'), date_diff('day', CAST(b.last_p AS DATE), DATE '2026-07-01')) <= 30 THEN 'active_30d'
       WHEN least(date_diff('day', CAST(s.last_s AS DATE), DATE '2026-07-01'), date_diff('day', CAST(b.last_p AS DATE), DATE '2026-07-01')) <= 90 THEN 'lapsing_90d'
       ELSE 'dormant' END AS recency_band
FROM c_first c
LEFT JOIN (SELECT customer_id, max(st) AS last_s FROM s_parsed WHERE customer_id IS NOT NULL AND st < TIMESTAMP '2026-07-01' GROUP BY 1) s ON c.customer_id = s.customer_id
LEFT JOIN (SELECT customer_id, max(CAST(transaction_date AT TIME ZONE 'UTC' AS TIMESTAMP)) AS last_p FROM stg_b WHERE customer_id IS NOT NULL AND CAST(transaction_date AT TIME ZONE 'UTC' AS TIMESTAMP) < TIMESTAMP '2026-07-01' GROUP BY 1) b ON c.customer_id = b.customer_id

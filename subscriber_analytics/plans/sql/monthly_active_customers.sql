-- monthly_active_customers: the expected result, stated in DuckDB SQL over the raw export tables.
WITH s_raw AS (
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
SELECT month, count(*) FILTER (WHERE in_s) AS session_customers, count(*) FILTER (WHERE in_b) AS paying_customers,
  count(*) AS active_customers
FROM (SELECT month, customer_id, bool_or(src = 's') AS in_s, bool_or(src = 'b') AS in_b FROM (
  SELECT CAST(date_trunc('month', CAST(st AS TIMESTAMP)) AS DATE) AS month, customer_id, 's' AS src FROM s_parsed WHERE customer_id IS NOT NULL AND st IS NOT NULL
  UNION ALL
  SELECT month, customer_id, 'b' FROM stg_b WHERE customer_id IS NOT NULL) GROUP BY 1, 2)
GROUP BY month

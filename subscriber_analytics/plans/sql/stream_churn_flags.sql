-- stream_churn_flags: the expected result, stated in DuckDB SQL over the raw export tables.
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
b_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_billing_transactions
),
b_first AS (
  SELECT transaction_id, customer_id, amount, CASE WHEN currency IS NULL THEN 'NGN' WHEN lower(regexp_replace(currency, '^[\t\n\x0b\f\r \x85\x1c-\x1f\p{Z}]+|[\t\n\x0b\f\r \x85\x1c-\x1f\p{Z}]+$', '', 'g')) IN ('ngn', 'naira', 'nigerian naira') THEN 'NGN' ELSE upper(lower(regexp_replace(currency, '^[\t\n\x0b\f\r \x85\x1c-\x1f\p{Z}]+|[\t\n\x0b\f\r \x85\x1c-\x1f\p{Z}]+$', '', 'g'))) END AS currency, transaction_date, seq FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY seq) AS rn FROM b_raw) WHERE rn = 1
)
SELECT c.customer_id, CAST(coalesce(s.n, 0) AS BIGINT) AS total_sessions, CAST(coalesce(b.rev, 0) AS DECIMAL(20,2)) AS total_revenue,
  CASE WHEN coalesce(s.n, 0) < 5 AND coalesce(b.rev, 0) < 1000 THEN 'High Risk' ELSE 'Active' END AS churn_risk
FROM c_first c
LEFT JOIN (SELECT customer_id, count(*) AS n FROM s_first GROUP BY 1) s ON c.customer_id = s.customer_id
LEFT JOIN (SELECT customer_id, sum(coalesce(amount, 0)) AS rev FROM b_first GROUP BY 1) b ON c.customer_id = b.customer_id

-- build_marts: the expected result, stated in DuckDB SQL over the raw export tables.
WITH b_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_billing_transactions
),
b_first AS (
  SELECT transaction_id, customer_id, amount, CASE WHEN currency IS NULL THEN 'NGN' WHEN lower(regexp_replace(currency, '^[\t\n\x0b\f\r \x85\x1c-\x1f\p{Z}]+|[\t\n\x0b\f\r \x85\x1c-\x1f\p{Z}]+$', '', 'g')) IN ('ngn', 'naira', 'nigerian naira') THEN 'NGN' ELSE upper(lower(regexp_replace(currency, '^[\t\n\x0b\f\r \x85\x1c-\x1f\p{Z}]+|[\t\n\x0b\f\r \x85\x1c-\x1f\p{Z}]+$', '', 'g'))) END AS currency, transaction_date, seq FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY seq) AS rn FROM b_raw) WHERE rn = 1
),
s_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_network_sessions
),
s_first AS (
  SELECT session_id, customer_id, data_used_mb, start_time, end_time, seq FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS rn FROM s_raw) WHERE rn = 1
),
c_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_customers
),
c_first AS (
  SELECT customer_id, name, email, country, created_at, seq FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq) AS rn FROM c_raw) WHERE rn = 1
)
SELECT 'agg_user_revenue' AS table_name, count(DISTINCT customer_id) AS row_count FROM b_first
UNION ALL SELECT 'agg_user_usage', count(DISTINCT customer_id) FROM s_first
UNION ALL SELECT 'agg_monthly_revenue', count(*) FROM (SELECT DISTINCT customer_id, CAST(date_trunc('month', CAST(transaction_date AT TIME ZONE 'UTC' AS TIMESTAMP)) AS DATE) FROM b_first WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'agg_arpu', count(DISTINCT customer_id) FROM b_first
UNION ALL SELECT 'session_buckets', count(*) FROM s_first
UNION ALL SELECT 'agg_session_distribution', count(DISTINCT customer_id) FROM s_first
UNION ALL SELECT 'dw_user_analytics', count(*) FROM c_first

-- arpu_by_cohort: the expected result, stated in DuckDB SQL over the raw export tables.
WITH c_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_customers
),
c_first AS (
  SELECT customer_id, name, email, country, created_at, seq FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq) AS rn FROM c_raw) WHERE rn = 1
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
SELECT cohort_month, CAST(12 * (year(b.month) - year(cohort_month)) + month(b.month) - month(cohort_month) AS INTEGER) AS months_since_signup,
  count(DISTINCT b.customer_id) AS paying_customers, CAST(sum(b.amount) AS DECIMAL(20,2)) AS revenue,
  CAST(sum(b.amount) AS DOUBLE) / count(DISTINCT b.customer_id) AS arpu
FROM stg_b b JOIN (SELECT customer_id, CAST(date_trunc('month', CAST(CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS TIMESTAMP)) AS DATE) AS cohort_month FROM c_first) c ON b.customer_id = c.customer_id
GROUP BY 1, 2

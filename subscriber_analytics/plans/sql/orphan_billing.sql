-- orphan_billing: the expected result, stated in DuckDB SQL over the raw export tables.
WITH b_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_billing_transactions
),
b_latest AS (
  SELECT transaction_id, customer_id, amount, currency, transaction_date, seq FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date DESC, seq) AS rn FROM b_raw) WHERE rn = 1
),
stg_b AS (
  SELECT transaction_id, customer_id, CAST(coalesce(amount, 0) AS DECIMAL(10,2)) AS amount, transaction_date, CAST(date_trunc('month', CAST(CAST(transaction_date AT TIME ZONE 'UTC' AS TIMESTAMP) AS TIMESTAMP)) AS DATE) AS month FROM b_latest
),
ids AS (
  SELECT DISTINCT customer_id FROM src_customers WHERE customer_id IS NOT NULL
)
SELECT b.transaction_id, b.customer_id, b.amount,
  CASE WHEN b.customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM stg_b b LEFT JOIN ids i ON b.customer_id = i.customer_id
WHERE b.customer_id IS NULL OR i.customer_id IS NULL

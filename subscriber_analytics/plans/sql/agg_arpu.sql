-- agg_arpu: the expected result, stated in DuckDB SQL over the raw export tables.
WITH b_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_billing_transactions
),
b_latest AS (
  SELECT transaction_id, customer_id, amount, currency, transaction_date, seq FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date DESC, seq) AS rn FROM b_raw) WHERE rn = 1
),
stg_b AS (
  SELECT transaction_id, customer_id, CAST(coalesce(amount, 0) AS DECIMAL(10,2)) AS amount, transaction_date, CAST(date_trunc('month', CAST(CAST(transaction_date AT TIME ZONE 'UTC' AS TIMESTAMP) AS TIMESTAMP)) AS DATE) AS month FROM b_latest
),
arpu AS (
  SELECT customer_id, CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue, count(DISTINCT month) AS active_months, CAST(sum(amount) AS DOUBLE) / nullif(count(DISTINCT month), 0) AS arpu FROM stg_b WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT * FROM arpu

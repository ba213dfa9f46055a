-- revenue_history: the expected result, stated in DuckDB SQL over the raw export tables.
WITH b_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_billing_transactions
),
b_latest AS (
  SELECT transaction_id, customer_id, amount, currency, transaction_date, seq FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date DESC, seq) AS rn FROM b_raw) WHERE rn = 1
),
stg_b AS (
  SELECT transaction_id, customer_id, CAST(coalesce(amount, 0) AS DECIMAL(10,2)) AS amount, transaction_date, CAST(date_trunc('month', CAST(CAST(transaction_date AT TIME ZONE 'UTC' AS TIMESTAMP) AS TIMESTAMP)) AS DATE) AS month FROM b_latest
),
monthly AS (
  SELECT customer_id, month, CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue, count(*) AS total_transactions FROM stg_b WHERE customer_id IS NOT NULL GROUP BY customer_id, month
)
SELECT m.customer_id, m.month, m.total_revenue, CAST(coalesce(p.total_revenue, 0) AS DECIMAL(20,2)) AS previous_month_revenue,
  CAST(sum(m.total_revenue) OVER (PARTITION BY m.customer_id ORDER BY m.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(30,2)) AS cumulative_revenue
FROM monthly m LEFT JOIN monthly p ON p.customer_id = m.customer_id AND p.month = m.month - INTERVAL 1 MONTH

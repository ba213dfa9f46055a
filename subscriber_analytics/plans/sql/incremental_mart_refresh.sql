-- incremental_mart_refresh: the expected result, stated in DuckDB SQL over the raw export tables.
WITH deliveries AS (
  SELECT *, row_number() OVER () AS seq, 0 AS delivery FROM src_billing_transactions
  UNION ALL
  SELECT *, row_number() OVER () AS seq, 1 AS delivery FROM src_billing_redelivery
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date DESC, delivery, seq) AS now,
    row_number() OVER (PARTITION BY transaction_id, delivery ORDER BY transaction_date DESC, seq) AS own
  FROM deliveries
), months AS (
  SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
    coalesce(sum(coalesce(amount, 0)) FILTER (delivery = 0 AND own = 1), 0) AS revenue_before,
    coalesce(sum(coalesce(amount, 0)) FILTER (now = 1), 0) AS revenue_after,
    count(*) FILTER (delivery = 0 AND own = 1) AS transactions_before,
    count(*) FILTER (now = 1) AS transactions_after
  FROM latest WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id, month, CAST(revenue_before AS DECIMAL(20,2)) AS revenue_before, CAST(revenue_after AS DECIMAL(20,2)) AS revenue_after,
  transactions_before, transactions_after
FROM months WHERE revenue_before <> revenue_after OR transactions_before <> transactions_after

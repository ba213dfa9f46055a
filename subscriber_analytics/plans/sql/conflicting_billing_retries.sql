-- conflicting_billing_retries: the expected result, stated in DuckDB SQL over the raw export tables.
WITH b_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_billing_transactions
)
SELECT transaction_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions, min(transaction_date) AS first_date,
  max(transaction_date) AS last_date, arg_min_null(transaction_date, first_seq) = max(transaction_date) AS first_wins
FROM (SELECT transaction_id, customer_id, amount, currency, transaction_date, count(*) AS n, min(seq) AS first_seq FROM b_raw GROUP BY ALL)
GROUP BY transaction_id HAVING count(*) > 1

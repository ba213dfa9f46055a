-- dedup_keep_latest: the expected result, stated in DuckDB SQL over the raw export tables.
WITH b_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_billing_transactions
),
b_latest AS (
  SELECT transaction_id, customer_id, amount, currency, transaction_date, seq FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date DESC, seq) AS rn FROM b_raw) WHERE rn = 1
)
SELECT transaction_id, customer_id, amount, currency, transaction_date FROM b_latest

-- billing_upsert_latest: the expected result, stated in DuckDB SQL over the raw export tables.
SELECT transaction_id, customer_id, CAST(coalesce(amount, 0) AS DECIMAL(10,2)) AS amount, transaction_date FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date DESC, delivery, seq) AS rn FROM (
    SELECT transaction_id, customer_id, amount, transaction_date, seq, 0 AS delivery FROM (SELECT *, row_number() OVER () AS seq FROM src_billing_transactions)
    UNION ALL
    SELECT transaction_id, customer_id, amount, transaction_date, seq, 1 AS delivery FROM (SELECT *, row_number() OVER () AS seq FROM src_billing_redelivery)))
WHERE rn = 1

-- append_conflict_check: the expected result, stated in DuckDB SQL over the raw export tables.
SELECT transaction_id, count(*) AS rows_in_delivery FROM src_billing_redelivery
WHERE transaction_id IN (SELECT transaction_id FROM src_billing_transactions) GROUP BY transaction_id

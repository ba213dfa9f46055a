-- raw_csv_roundtrip: the expected result, stated in DuckDB SQL over the raw export tables.
SELECT transaction_id, customer_id, amount, currency, transaction_date FROM src_billing_transactions

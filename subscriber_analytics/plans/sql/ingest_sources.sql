-- ingest_sources: the expected result, stated in DuckDB SQL over the raw export tables.
SELECT 'src_customers' AS table_name, count(*) AS rows_read, count(DISTINCT customer_id) AS rows_loaded, count(*) - count(DISTINCT customer_id) AS duplicates_dropped FROM src_customers
UNION ALL SELECT 'src_billing_transactions', count(*), count(DISTINCT transaction_id), count(*) - count(DISTINCT transaction_id) FROM src_billing_transactions
UNION ALL SELECT 'src_network_sessions', count(*), count(DISTINCT session_id), count(*) - count(DISTINCT session_id) FROM src_network_sessions

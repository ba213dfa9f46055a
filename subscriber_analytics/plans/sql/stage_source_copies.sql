-- stage_source_copies: the expected result, stated in DuckDB SQL over the raw export tables.
SELECT 'stg_customers' AS table_name, count(DISTINCT customer_id) AS rows_copied FROM src_customers
UNION ALL SELECT 'stg_billing', count(DISTINCT transaction_id) FROM src_billing_transactions
UNION ALL SELECT 'stg_sessions', count(DISTINCT session_id) FROM src_network_sessions

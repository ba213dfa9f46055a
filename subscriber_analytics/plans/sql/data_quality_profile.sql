-- data_quality_profile: the expected result, stated in DuckDB SQL over the raw export tables.
SELECT 'src_customers' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(DISTINCT customer_id) AS distinct_values FROM src_customers
UNION ALL
SELECT 'src_customers' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS null_count, count(DISTINCT name) AS distinct_values FROM src_customers
UNION ALL
SELECT 'src_customers' AS table_name, 'email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE email IS NULL) AS null_count, count(DISTINCT email) AS distinct_values FROM src_customers
UNION ALL
SELECT 'src_customers' AS table_name, 'country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE country IS NULL) AS null_count, count(DISTINCT country) AS distinct_values FROM src_customers
UNION ALL
SELECT 'src_customers' AS table_name, 'created_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE created_at IS NULL) AS null_count, count(DISTINCT created_at) AS distinct_values FROM src_customers
UNION ALL
SELECT 'src_billing_transactions' AS table_name, 'transaction_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE transaction_id IS NULL) AS null_count, count(DISTINCT transaction_id) AS distinct_values FROM src_billing_transactions
UNION ALL
SELECT 'src_billing_transactions' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(DISTINCT customer_id) AS distinct_values FROM src_billing_transactions
UNION ALL
SELECT 'src_billing_transactions' AS table_name, 'amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE amount IS NULL) AS null_count, count(DISTINCT amount) AS distinct_values FROM src_billing_transactions
UNION ALL
SELECT 'src_billing_transactions' AS table_name, 'currency' AS column_name, count(*) AS rows, count(*) FILTER (WHERE currency IS NULL) AS null_count, count(DISTINCT currency) AS distinct_values FROM src_billing_transactions
UNION ALL
SELECT 'src_billing_transactions' AS table_name, 'transaction_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE transaction_date IS NULL) AS null_count, count(DISTINCT transaction_date) AS distinct_values FROM src_billing_transactions
UNION ALL
SELECT 'src_billing_redelivery' AS table_name, 'transaction_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE transaction_id IS NULL) AS null_count, count(DISTINCT transaction_id) AS distinct_values FROM src_billing_redelivery
UNION ALL
SELECT 'src_billing_redelivery' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(DISTINCT customer_id) AS distinct_values FROM src_billing_redelivery
UNION ALL
SELECT 'src_billing_redelivery' AS table_name, 'amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE amount IS NULL) AS null_count, count(DISTINCT amount) AS distinct_values FROM src_billing_redelivery
UNION ALL
SELECT 'src_billing_redelivery' AS table_name, 'currency' AS column_name, count(*) AS rows, count(*) FILTER (WHERE currency IS NULL) AS null_count, count(DISTINCT currency) AS distinct_values FROM src_billing_redelivery
UNION ALL
SELECT 'src_billing_redelivery' AS table_name, 'transaction_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE transaction_date IS NULL) AS null_count, count(DISTINCT transaction_date) AS distinct_values FROM src_billing_redelivery
UNION ALL
SELECT 'src_network_sessions' AS table_name, 'session_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE session_id IS NULL) AS null_count, count(DISTINCT session_id) AS distinct_values FROM src_network_sessions
UNION ALL
SELECT 'src_network_sessions' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(DISTINCT customer_id) AS distinct_values FROM src_network_sessions
UNION ALL
SELECT 'src_network_sessions' AS table_name, 'data_used_mb' AS column_name, count(*) AS rows, count(*) FILTER (WHERE data_used_mb IS NULL) AS null_count, count(DISTINCT data_used_mb) AS distinct_values FROM src_network_sessions
UNION ALL
SELECT 'src_network_sessions' AS table_name, 'start_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE start_time IS NULL) AS null_count, count(DISTINCT start_time) AS distinct_values FROM src_network_sessions
UNION ALL
SELECT 'src_network_sessions' AS table_name, 'end_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE end_time IS NULL) AS null_count, count(DISTINCT end_time) AS distinct_values FROM src_network_sessions

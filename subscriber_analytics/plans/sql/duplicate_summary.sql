-- duplicate_summary: the expected result, stated in DuckDB SQL over the raw export tables.
SELECT 'src_customers' AS table_name, CAST(sum(copies) AS BIGINT) AS rows, count(customer_id) AS distinct_keys,
  CAST(sum(copies) - count(customer_id) AS BIGINT) AS extra_rows, CAST(sum(copies) - sum(versions) AS BIGINT) AS exact_copies,
  count(*) FILTER (WHERE versions > 1) AS conflicting_keys
FROM (SELECT customer_id, sum(n) AS copies, count(*) AS versions FROM
       (SELECT customer_id, name, email, country, created_at, count(*) AS n FROM src_customers GROUP BY ALL) GROUP BY customer_id)
UNION ALL
SELECT 'src_billing_transactions' AS table_name, CAST(sum(copies) AS BIGINT) AS rows, count(transaction_id) AS distinct_keys,
  CAST(sum(copies) - count(transaction_id) AS BIGINT) AS extra_rows, CAST(sum(copies) - sum(versions) AS BIGINT) AS exact_copies,
  count(*) FILTER (WHERE versions > 1) AS conflicting_keys
FROM (SELECT transaction_id, sum(n) AS copies, count(*) AS versions FROM
       (SELECT transaction_id, customer_id, amount, currency, transaction_date, count(*) AS n FROM src_billing_transactions GROUP BY ALL) GROUP BY transaction_id)
UNION ALL
SELECT 'src_billing_redelivery' AS table_name, CAST(sum(copies) AS BIGINT) AS rows, count(transaction_id) AS distinct_keys,
  CAST(sum(copies) - count(transaction_id) AS BIGINT) AS extra_rows, CAST(sum(copies) - sum(versions) AS BIGINT) AS exact_copies,
  count(*) FILTER (WHERE versions > 1) AS conflicting_keys
FROM (SELECT transaction_id, sum(n) AS copies, count(*) AS versions FROM
       (SELECT transaction_id, customer_id, amount, currency, transaction_date, count(*) AS n FROM src_billing_redelivery GROUP BY ALL) GROUP BY transaction_id)
UNION ALL
SELECT 'src_network_sessions' AS table_name, CAST(sum(copies) AS BIGINT) AS rows, count(session_id) AS distinct_keys,
  CAST(sum(copies) - count(session_id) AS BIGINT) AS extra_rows, CAST(sum(copies) - sum(versions) AS BIGINT) AS exact_copies,
  count(*) FILTER (WHERE versions > 1) AS conflicting_keys
FROM (SELECT session_id, sum(n) AS copies, count(*) AS versions FROM
       (SELECT session_id, customer_id, start_time, end_time, data_used_mb, count(*) AS n FROM src_network_sessions GROUP BY ALL) GROUP BY session_id)

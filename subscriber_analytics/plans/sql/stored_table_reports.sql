-- stored_table_reports: the expected result, stated in DuckDB SQL over the raw export tables.
WITH customers AS (SELECT DISTINCT customer_id FROM src_customers),
revenue AS (
  SELECT customer_id, sum(coalesce(amount, 0)) AS revenue FROM (
    SELECT * FROM (SELECT *, row_number() OVER () AS seq FROM src_billing_transactions)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date DESC, seq) = 1) GROUP BY 1
), usage AS (
  SELECT customer_id, sum(coalesce(data_used_mb, 0)) AS mb, count(*) AS sessions FROM (
    SELECT * FROM (SELECT *, row_number() OVER () AS seq FROM src_network_sessions)
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq) = 1) GROUP BY 1
), wide AS (
  SELECT customer_id, CAST(coalesce(revenue, 0) AS DECIMAL(20,2)) AS total_revenue, CAST(coalesce(mb, 0) AS DECIMAL(20,2)) AS total_data_used_mb,
    coalesce(sessions, 0) AS total_sessions
  FROM customers LEFT JOIN revenue USING (customer_id) LEFT JOIN usage USING (customer_id)
)
SELECT * FROM (SELECT 'top_customers' AS report, customer_id, row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS place, NULL AS label, total_revenue, total_data_used_mb, total_sessions FROM wide)
WHERE place <= 10
UNION ALL
SELECT 'revenue_usage_mismatch', customer_id, row_number() OVER (ORDER BY total_data_used_mb DESC, customer_id), NULL, total_revenue, total_data_used_mb, total_sessions
FROM wide WHERE total_data_used_mb > 10000 AND total_revenue < 500
UNION ALL
SELECT 'customer_segmentation', customer_id, NULL, CASE WHEN total_revenue > 5000000 THEN 'High Value' WHEN total_revenue > 1000000 THEN 'Mid Value' ELSE 'Low Value' END, total_revenue, total_data_used_mb, total_sessions FROM wide
UNION ALL
SELECT 'churn_risk', customer_id, NULL, CASE WHEN total_sessions < 5 AND total_revenue < 1000 THEN 'High Risk' ELSE 'Active' END, total_revenue, total_data_used_mb, total_sessions FROM wide

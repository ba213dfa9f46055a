-- customer_label_history: the expected result, stated in DuckDB SQL over the raw export tables.
WITH s_first AS (
  SELECT session_id, customer_id, coalesce(data_used_mb, 0) AS mb, CAST(replace(start_time, 'T', ' ') AS TIMESTAMP) AS st, CAST(replace(end_time, 'T', ' ') AS TIMESTAMP) AS et, seq
  FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS rn FROM (SELECT *, row_number() OVER () AS seq FROM src_network_sessions)) WHERE rn = 1
),
stg_b AS (
  SELECT customer_id, coalesce(amount, 0) AS amount, CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS day
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date DESC, seq) AS rn FROM (SELECT *, row_number() OVER () AS seq FROM src_billing_transactions)) WHERE rn = 1
),
opened AS (
  SELECT customer_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS opened
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq) AS rn FROM (SELECT *, row_number() OVER () AS seq FROM src_customers)) WHERE rn = 1
),
facts AS (
  SELECT customer_id, day, amount, 0 AS n FROM stg_b
  UNION ALL SELECT customer_id, CAST(st AS DATE), 0, 1 FROM s_first WHERE st IS NOT NULL
),
dates AS (
  SELECT customer_id, opened AS day FROM opened
  UNION SELECT customer_id, day FROM facts JOIN opened USING (customer_id) WHERE day > opened
),
totals AS (
  SELECT d.customer_id, d.day, coalesce(sum(f.amount), 0) AS revenue, coalesce(sum(f.n), 0) AS sessions
  FROM dates d LEFT JOIN facts f ON f.customer_id = d.customer_id AND f.day <= d.day GROUP BY d.customer_id, d.day
),
labels AS (
  SELECT customer_id, day, CASE WHEN revenue > 5000000 THEN 'High Value' WHEN revenue > 1000000 THEN 'Mid Value' ELSE 'Low Value' END AS customer_segment,
  CASE WHEN sessions < 5 AND revenue < 1000 THEN 'High Risk' ELSE 'Active' END AS churn_risk FROM totals
),
changes AS (
  SELECT *, lag(customer_segment || churn_risk) OVER (PARTITION BY customer_id ORDER BY day) AS earlier FROM labels
)
SELECT customer_id, day AS valid_from, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS valid_to, customer_segment, churn_risk
FROM changes WHERE earlier IS DISTINCT FROM customer_segment || churn_risk

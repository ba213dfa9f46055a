-- person_value_segments: the expected result, stated in DuckDB SQL over the raw export tables.
WITH RECURSIVE stg_b AS (
  SELECT customer_id, coalesce(amount, 0) AS amount, CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS day
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date DESC, seq) AS rn FROM (SELECT *, row_number() OVER () AS seq FROM src_billing_transactions)) WHERE rn = 1
),
uses AS (
  SELECT DISTINCT customer_id, lower(trim(email)) AS email FROM src_customers
),
links AS (
  SELECT DISTINCT a.customer_id, b.customer_id AS other FROM uses a JOIN uses b ON a.email = b.email AND a.email <> ''
),
reached AS (
  SELECT DISTINCT customer_id, customer_id AS other FROM uses
  UNION SELECT r.customer_id, l.other FROM reached r JOIN links l ON l.customer_id = r.other
),
persons AS (
  SELECT customer_id, min(other) AS person_id FROM reached GROUP BY customer_id
),
revenue AS (
  SELECT customer_id, person_id, CAST(coalesce((SELECT sum(amount) FROM stg_b b WHERE b.customer_id = p.customer_id), 0) AS DECIMAL(20,2)) AS account_revenue FROM persons p
),
summed AS (
  SELECT customer_id, person_id, count(*) OVER (PARTITION BY person_id) AS accounts, account_revenue, CAST(sum(account_revenue) OVER (PARTITION BY person_id) AS DECIMAL(20,2)) AS person_revenue FROM revenue
)
SELECT *, CASE WHEN account_revenue > 5000000 THEN 'High Value' WHEN account_revenue > 1000000 THEN 'Mid Value' ELSE 'Low Value' END AS account_segment,
CASE WHEN person_revenue > 5000000 THEN 'High Value' WHEN person_revenue > 1000000 THEN 'Mid Value' ELSE 'Low Value' END AS person_segment
FROM summed

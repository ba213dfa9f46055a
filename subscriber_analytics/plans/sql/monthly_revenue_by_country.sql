-- monthly_revenue_by_country: the expected result, stated in DuckDB SQL over the raw export tables.
WITH b_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_billing_transactions
),
b_latest AS (
  SELECT transaction_id, customer_id, amount, currency, transaction_date, seq FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date DESC, seq) AS rn FROM b_raw) WHERE rn = 1
),
stg_b AS (
  SELECT transaction_id, customer_id, CAST(coalesce(amount, 0) AS DECIMAL(10,2)) AS amount, transaction_date, CAST(date_trunc('month', CAST(CAST(transaction_date AT TIME ZONE 'UTC' AS TIMESTAMP) AS TIMESTAMP)) AS DATE) AS month FROM b_latest
),
c_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_customers
),
c_first AS (
  SELECT customer_id, name, email, country, created_at, seq FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq) AS rn FROM c_raw) WHERE rn = 1
),
stg_c AS (
  SELECT customer_id, CASE WHEN name IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(name, '[^\t\n\x0b\f\r \x85\p{Z}!\"#$%&()*+,\-./:;<>?@\[\\\]^_{|}~]+|[\t\n\x0b\f\r \x85\p{Z}!\"#$%&()*+,\-./:;<>?@\[\\\]^_{|}~]+'), lambda w: upper(w[1]) || lower(w[2:])), '') END AS name, lower(email) AS email, coalesce(country, 'Nigeria') AS country, created_at FROM c_first
)
SELECT b.month, c.country, CAST(sum(b.amount) AS DECIMAL(20,2)) AS revenue, count(*) AS transactions, count(DISTINCT b.customer_id) AS customers
FROM stg_b b JOIN stg_c c ON b.customer_id = c.customer_id GROUP BY b.month, c.country

-- customer_account_age: the expected result, stated in DuckDB SQL over the raw export tables.
WITH c_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_customers
),
c_first AS (
  SELECT customer_id, name, email, country, created_at, seq FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq) AS rn FROM c_raw) WHERE rn = 1
)
SELECT customer_id, CAST(CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS DATE) AS signup_date,
  CAST(date_diff('day', CAST(CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS DATE), DATE '2026-07-01') AS INTEGER) AS account_age_days,
  date_diff('day', CAST(CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS DATE), DATE '2026-07-01') <= 30 AS in_grace
FROM c_first

-- email_domain_summary: the expected result, stated in DuckDB SQL over the raw export tables.
WITH c_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_customers
),
c_first AS (
  SELECT customer_id, name, email, country, created_at, seq FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq) AS rn FROM c_raw) WHERE rn = 1
)
SELECT lower(split_part(email, '@', -1)) AS domain, count(*) AS customers
FROM c_first WHERE email IS NOT NULL AND contains(email, '@') GROUP BY 1

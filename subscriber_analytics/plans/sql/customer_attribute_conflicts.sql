-- customer_attribute_conflicts: the expected result, stated in DuckDB SQL over the raw export tables.
WITH c_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_customers
)
SELECT customer_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions,
  arg_min_null(email, first_seq) AS kept_email, arg_min_null(country, first_seq) AS kept_country
FROM (SELECT customer_id, name, email, country, created_at, count(*) AS n, min(seq) AS first_seq FROM c_raw GROUP BY ALL)
GROUP BY customer_id HAVING count(*) > 1

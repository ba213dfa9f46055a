-- usage_by_country_month: the expected result, stated in DuckDB SQL over the raw export tables.
WITH s_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_network_sessions
),
s_first AS (
  SELECT session_id, customer_id, data_used_mb, start_time, end_time, seq FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS rn FROM s_raw) WHERE rn = 1
),
s_parsed AS (
  SELECT session_id, customer_id, data_used_mb, CAST(replace(start_time, 'T', ' ') AS TIMESTAMP) AS st, CAST(replace(end_time, 'T', ' ') AS TIMESTAMP) AS et, seq FROM s_first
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
SELECT CAST(date_trunc('month', CAST(s.st AS TIMESTAMP)) AS DATE) AS month, c.country, count(*) AS sessions, CAST(sum(coalesce(s.data_used_mb, 0)) AS DECIMAL(20,2)) AS total_mb,
  count(DISTINCT s.customer_id) AS customers
FROM s_parsed s JOIN stg_c c ON s.customer_id = c.customer_id
WHERE s.st IS NOT NULL GROUP BY 1, 2

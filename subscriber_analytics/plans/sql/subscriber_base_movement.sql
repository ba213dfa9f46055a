-- subscriber_base_movement: the expected result, stated in DuckDB SQL over the raw export tables.
WITH customers AS (
  SELECT customer_id, created_at FROM (SELECT *, row_number() OVER () AS seq FROM src_customers)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq) = 1
), closures AS (
  SELECT customer_id, closed_at, kind FROM (SELECT *, row_number() OVER () AS seq FROM src_account_closures)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq) = 1
), accounts AS (
  SELECT created_at AS opened_at, k.closed_at, coalesce(regexp_replace(lower(kind), '[\s-]', '', 'g') = 'portout', false) AS ported
  FROM customers c LEFT JOIN closures k ON k.customer_id = c.customer_id AND k.closed_at >= c.created_at
), months AS (
  SELECT unnest(generate_series(date_trunc('month', min(opened_at)), greatest(max(opened_at), max(closed_at)), INTERVAL 1 MONTH)) AS m FROM accounts
), counts AS (
  SELECT m, count(*) FILTER (opened_at < m AND (closed_at IS NULL OR closed_at >= m)) AS opening_base,
    count(*) FILTER (opened_at >= m AND opened_at < m + INTERVAL 1 MONTH) AS opened,
    count(*) FILTER (closed_at >= m AND closed_at < m + INTERVAL 1 MONTH AND NOT ported) AS closed,
    count(*) FILTER (closed_at >= m AND closed_at < m + INTERVAL 1 MONTH AND ported) AS ported_out
  FROM months, accounts GROUP BY m
)
SELECT CAST(m AS DATE) AS month, opening_base, opened, closed, ported_out, opening_base + opened - closed - ported_out AS closing_base,
  (closed + ported_out) / nullif(CAST(opening_base AS DOUBLE), 0) AS churn_rate
FROM counts

-- account_survival_curve: the expected result, stated in DuckDB SQL over the raw export tables.
WITH bounds AS (SELECT TIMESTAMPTZ '2025-07-01 00:00:00+00' AS a, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS b),
customers AS (
  SELECT customer_id, created_at FROM (SELECT *, row_number() OVER () AS seq FROM src_customers)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq) = 1
), closures AS (
  SELECT customer_id, closed_at FROM (SELECT *, row_number() OVER () AS seq FROM src_account_closures)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq) = 1
), watched AS (
  SELECT (epoch_us(greatest(a, created_at)) - epoch_us(created_at)) // 86400000000 AS since,
    (epoch_us(coalesce(closed_at, b)) - epoch_us(created_at)) // 86400000000 AS until, closed_at IS NOT NULL AS closes
  FROM bounds, customers c LEFT JOIN closures k ON k.customer_id = c.customer_id AND k.closed_at >= c.created_at AND k.closed_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
  WHERE created_at < b AND (closed_at IS NULL OR closed_at >= a)
), ages AS (SELECT until AS age, count(*) AS closed FROM watched WHERE closes GROUP BY 1),
risks AS (SELECT age, any_value(closed) AS closed, count(*) AS at_risk FROM ages JOIN watched ON age BETWEEN since AND until GROUP BY age)
SELECT CAST(age AS INT) AS age_days, at_risk, closed, product(1 - closed / at_risk) OVER (ORDER BY age) AS survival FROM risks

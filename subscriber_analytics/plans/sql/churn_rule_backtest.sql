-- churn_rule_backtest: the expected result, stated in DuckDB SQL over the raw export tables.
WITH customers AS (
  SELECT customer_id, created_at FROM (SELECT *, row_number() OVER () AS seq FROM src_customers)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq) = 1
), closures AS (
  SELECT customer_id, closed_at FROM (SELECT *, row_number() OVER () AS seq FROM src_account_closures)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq) = 1
), sessions AS (
  SELECT customer_id, CAST(start_time AS TIMESTAMP) AT TIME ZONE 'UTC' AS moment FROM (SELECT *, row_number() OVER () AS seq FROM src_network_sessions)
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq) = 1
), billing AS (
  SELECT customer_id, transaction_date AS moment, coalesce(amount, 0) AS amount FROM (SELECT *, row_number() OVER () AS seq FROM src_billing_transactions)
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date DESC, seq) = 1
), dates AS (SELECT CAST(unnest(generate_series(DATE '2025-08-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS as_of),
instants AS (SELECT as_of, CAST(as_of AS TIMESTAMP) AT TIME ZONE 'UTC' AS t FROM dates),
used AS (SELECT as_of, customer_id, count(*) AS n FROM instants JOIN sessions ON moment < t GROUP BY ALL),
paid AS (SELECT as_of, customer_id, sum(amount) AS revenue FROM instants JOIN billing ON moment < t GROUP BY ALL),
judged AS (
  SELECT as_of, coalesce(n, 0) < 5 AND coalesce(revenue, 0) < 1000 AS risky,
    as_of - CAST(created_at AT TIME ZONE 'UTC' AS DATE) > 30 AS old, coalesce(closed_at < t + INTERVAL 30 DAYS, false) AS closes
  FROM instants JOIN customers ON created_at < t LEFT JOIN closures USING (customer_id)
  LEFT JOIN used USING (as_of, customer_id) LEFT JOIN paid USING (as_of, customer_id)
  WHERE closed_at IS NULL OR closed_at >= t
), flags AS (SELECT 'simple' AS rule, as_of, risky AS flagged, closes FROM judged UNION ALL SELECT 'grace', as_of, risky AND old, closes FROM judged),
counts AS (
  SELECT rule, as_of, count(*) AS customers, count(*) FILTER (flagged) AS flagged, count(*) FILTER (closes) AS closed,
    count(*) FILTER (flagged AND closes) AS flagged_closed
  FROM flags GROUP BY ALL
)
SELECT *, flagged_closed / nullif(CAST(flagged AS DOUBLE), 0) AS precision, flagged_closed / nullif(CAST(closed AS DOUBLE), 0) AS recall FROM counts

-- recent_activity_trend: the expected result, stated in DuckDB SQL over the raw export tables.
WITH ids AS (
  SELECT DISTINCT customer_id FROM src_customers WHERE customer_id IS NOT NULL
),
s_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_network_sessions
),
s_first AS (
  SELECT session_id, customer_id, data_used_mb, start_time, end_time, seq FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS rn FROM s_raw) WHERE rn = 1
),
s_parsed AS (
  SELECT session_id, customer_id, data_used_mb, CAST(replace(start_time, 'T', ' ') AS TIMESTAMP) AS st, CAST(replace(end_time, 'T', ' ') AS TIMESTAMP) AS et, seq FROM s_first
),
b_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_billing_transactions
),
b_latest AS (
  SELECT transaction_id, customer_id, amount, currency, transaction_date, seq FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date DESC, seq) AS rn FROM b_raw) WHERE rn = 1
),
stg_b AS (
  SELECT transaction_id, customer_id, CAST(coalesce(amount, 0) AS DECIMAL(10,2)) AS amount, transaction_date, CAST(date_trunc('month', CAST(CAST(transaction_date AT TIME ZONE 'UTC' AS TIMESTAMP) AS TIMESTAMP)) AS DATE) AS month FROM b_latest
)
SELECT i.customer_id,
  (SELECT count(*) FROM s_parsed s WHERE s.customer_id = i.customer_id AND s.st >= TIMESTAMP '2026-06-01' AND s.st < TIMESTAMP '2026-07-01') AS sessions_recent,
  (SELECT count(*) FROM s_parsed s WHERE s.customer_id = i.customer_id AND s.st >= TIMESTAMP '2026-05-02' AND s.st < TIMESTAMP '2026-06-01') AS sessions_prior,
  CAST(coalesce((SELECT sum(coalesce(data_used_mb, 0)) FROM s_parsed s WHERE s.customer_id = i.customer_id AND s.st >= TIMESTAMP '2026-06-01' AND s.st < TIMESTAMP '2026-07-01'), 0) AS DECIMAL(20,2)) AS mb_recent,
  CAST(coalesce((SELECT sum(coalesce(data_used_mb, 0)) FROM s_parsed s WHERE s.customer_id = i.customer_id AND s.st >= TIMESTAMP '2026-05-02' AND s.st < TIMESTAMP '2026-06-01'), 0) AS DECIMAL(20,2)) AS mb_prior,
  CAST(coalesce((SELECT sum(amount) FROM stg_b b WHERE b.customer_id = i.customer_id AND CAST(b.transaction_date AT TIME ZONE 'UTC' AS TIMESTAMP) >= TIMESTAMP '2026-06-01' AND CAST(b.transaction_date AT TIME ZONE 'UTC' AS TIMESTAMP) < TIMESTAMP '2026-07-01'), 0) AS DECIMAL(20,2)) AS revenue_recent,
  CAST(coalesce((SELECT sum(amount) FROM stg_b b WHERE b.customer_id = i.customer_id AND CAST(b.transaction_date AT TIME ZONE 'UTC' AS TIMESTAMP) >= TIMESTAMP '2026-05-02' AND CAST(b.transaction_date AT TIME ZONE 'UTC' AS TIMESTAMP) < TIMESTAMP '2026-06-01'), 0) AS DECIMAL(20,2)) AS revenue_prior
FROM ids i

-- as_run_vs_cleaned_diff: the expected result, stated in DuckDB SQL over the raw export tables.
WITH c_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_customers
),
c_first AS (
  SELECT customer_id, name, email, country, created_at, seq FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq) AS rn FROM c_raw) WHERE rn = 1
),
b_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_billing_transactions
),
b_first AS (
  SELECT transaction_id, customer_id, amount, CASE WHEN currency IS NULL THEN 'NGN' WHEN lower(regexp_replace(currency, '^[\t\n\x0b\f\r \x85\x1c-\x1f\p{Z}]+|[\t\n\x0b\f\r \x85\x1c-\x1f\p{Z}]+$', '', 'g')) IN ('ngn', 'naira', 'nigerian naira') THEN 'NGN' ELSE upper(lower(regexp_replace(currency, '^[\t\n\x0b\f\r \x85\x1c-\x1f\p{Z}]+|[\t\n\x0b\f\r \x85\x1c-\x1f\p{Z}]+$', '', 'g'))) END AS currency, transaction_date, seq FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY seq) AS rn FROM b_raw) WHERE rn = 1
),
stg_b_a AS (
  SELECT transaction_id, customer_id, amount, transaction_date, CAST(date_trunc('month', CAST(CAST(transaction_date AT TIME ZONE 'UTC' AS TIMESTAMP) AS TIMESTAMP)) AS DATE) AS month FROM b_first
),
rev_a AS (
  SELECT customer_id, CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue, count(*) AS total_transactions FROM stg_b_a WHERE customer_id IS NOT NULL GROUP BY customer_id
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
stg_s_a AS (
  SELECT session_id, customer_id, data_used_mb, st AS start_time, et AS end_time, CASE WHEN et > st THEN ((epoch_us(et) - epoch_us(st)) // 1000000) ELSE 0 END AS session_duration_sec FROM s_parsed
),
usage_a AS (
  SELECT customer_id, CAST(sum(data_used_mb) AS DECIMAL(20,2)) AS total_data_used_mb, avg(session_duration_sec) AS avg_session_duration_sec, count(*) AS total_sessions FROM stg_s_a WHERE customer_id IS NOT NULL GROUP BY customer_id
),
arpu_a AS (
  SELECT customer_id, CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue, count(DISTINCT month) AS active_months, CAST(sum(amount) AS DOUBLE) / nullif(count(DISTINCT month), 0) AS arpu FROM stg_b_a WHERE customer_id IS NOT NULL GROUP BY customer_id
),
buckets_a AS (
  SELECT session_id, customer_id, data_used_mb, start_time, end_time, d AS session_duration_sec, CASE WHEN d < 60 THEN 'short' WHEN d BETWEEN 60 AND 299 THEN 'medium' ELSE 'long' END AS session_type FROM (SELECT *, CASE WHEN end_time <= start_time THEN 0 ELSE ((epoch_us(end_time) - epoch_us(start_time)) // 1000000) END AS d FROM stg_s_a)
),
dist_a AS (
  SELECT customer_id, count(*) FILTER (WHERE session_type = 'short') AS short_sessions, count(*) FILTER (WHERE session_type = 'medium') AS medium_sessions, count(*) FILTER (WHERE session_type = 'long') AS long_sessions FROM buckets_a WHERE customer_id IS NOT NULL GROUP BY customer_id
),
wide_as_run AS (
  SELECT c.customer_id, c.name AS customer_name, c.email, c.country,
  CAST(coalesce(r.total_revenue, 0) AS DECIMAL(20,2)) AS total_revenue,
  CAST(coalesce(r.total_transactions, 0) AS BIGINT) AS total_transactions,
  CAST(coalesce(u.total_data_used_mb, 0) AS DECIMAL(20,2)) AS total_data_used_mb,
  coalesce(u.avg_session_duration_sec, 0) AS avg_session_duration_sec,
  CAST(coalesce(u.total_sessions, 0) AS BIGINT) AS total_sessions,
  coalesce(a.arpu, 0) AS arpu,
  CAST(coalesce(d.short_sessions, 0) AS BIGINT) AS short_sessions,
  CAST(coalesce(d.medium_sessions, 0) AS BIGINT) AS medium_sessions,
  CAST(coalesce(d.long_sessions, 0) AS BIGINT) AS long_sessions,
  CAST(coalesce(u.total_data_used_mb, 0) AS DOUBLE) / nullif(coalesce(u.total_sessions, 0), 0) AS avg_data_per_session_mb,
  CASE WHEN coalesce(r.total_revenue, 0) > 5000000 THEN 'High Value' WHEN coalesce(r.total_revenue, 0) > 1000000 THEN 'Mid Value' ELSE 'Low Value' END AS customer_segment
FROM c_first c LEFT JOIN rev_a r ON c.customer_id = r.customer_id LEFT JOIN usage_a u ON c.customer_id = u.customer_id
LEFT JOIN arpu_a a ON c.customer_id = a.customer_id LEFT JOIN dist_a d ON c.customer_id = d.customer_id
),
stg_c AS (
  SELECT customer_id, CASE WHEN name IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(name, '[^\t\n\x0b\f\r \x85\p{Z}!\"#$%&()*+,\-./:;<>?@\[\\\]^_{|}~]+|[\t\n\x0b\f\r \x85\p{Z}!\"#$%&()*+,\-./:;<>?@\[\\\]^_{|}~]+'), lambda w: upper(w[1]) || lower(w[2:])), '') END AS name, lower(email) AS email, coalesce(country, 'Nigeria') AS country, created_at FROM c_first
),
b_latest AS (
  SELECT transaction_id, customer_id, amount, currency, transaction_date, seq FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date DESC, seq) AS rn FROM b_raw) WHERE rn = 1
),
stg_b AS (
  SELECT transaction_id, customer_id, CAST(coalesce(amount, 0) AS DECIMAL(10,2)) AS amount, transaction_date, CAST(date_trunc('month', CAST(CAST(transaction_date AT TIME ZONE 'UTC' AS TIMESTAMP) AS TIMESTAMP)) AS DATE) AS month FROM b_latest
),
rev AS (
  SELECT customer_id, CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue, count(*) AS total_transactions FROM stg_b WHERE customer_id IS NOT NULL GROUP BY customer_id
),
stg_s AS (
  SELECT session_id, customer_id, CAST(coalesce(data_used_mb, 0) AS DECIMAL(10,2)) AS data_used_mb, st AS start_time, et AS end_time, CASE WHEN et > st THEN ((epoch_us(et) - epoch_us(st)) // 1000000) ELSE 0 END AS session_duration_sec FROM s_parsed
),
usage AS (
  SELECT customer_id, CAST(sum(data_used_mb) AS DECIMAL(20,2)) AS total_data_used_mb, avg(session_duration_sec) AS avg_session_duration_sec, count(*) AS total_sessions FROM stg_s WHERE customer_id IS NOT NULL GROUP BY customer_id
),
arpu AS (
  SELECT customer_id, CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue, count(DISTINCT month) AS active_months, CAST(sum(amount) AS DOUBLE) / nullif(count(DISTINCT month), 0) AS arpu FROM stg_b WHERE customer_id IS NOT NULL GROUP BY customer_id
),
buckets AS (
  SELECT session_id, customer_id, data_used_mb, start_time, end_time, d AS session_duration_sec, CASE WHEN d < 60 THEN 'short' WHEN d BETWEEN 60 AND 299 THEN 'medium' ELSE 'long' END AS session_type FROM (SELECT *, CASE WHEN end_time <= start_time THEN 0 ELSE ((epoch_us(end_time) - epoch_us(start_time)) // 1000000) END AS d FROM stg_s)
),
dist AS (
  SELECT customer_id, count(*) FILTER (WHERE session_type = 'short') AS short_sessions, count(*) FILTER (WHERE session_type = 'medium') AS medium_sessions, count(*) FILTER (WHERE session_type = 'long') AS long_sessions FROM buckets WHERE customer_id IS NOT NULL GROUP BY customer_id
),
wide AS (
  SELECT c.customer_id, c.name AS customer_name, c.email, c.country,
  CAST(coalesce(r.total_revenue, 0) AS DECIMAL(20,2)) AS total_revenue,
  CAST(coalesce(r.total_transactions, 0) AS BIGINT) AS total_transactions,
  CAST(coalesce(u.total_data_used_mb, 0) AS DECIMAL(20,2)) AS total_data_used_mb,
  coalesce(u.avg_session_duration_sec, 0) AS avg_session_duration_sec,
  CAST(coalesce(u.total_sessions, 0) AS BIGINT) AS total_sessions,
  coalesce(a.arpu, 0) AS arpu,
  CAST(coalesce(d.short_sessions, 0) AS BIGINT) AS short_sessions,
  CAST(coalesce(d.medium_sessions, 0) AS BIGINT) AS medium_sessions,
  CAST(coalesce(d.long_sessions, 0) AS BIGINT) AS long_sessions,
  CAST(coalesce(u.total_data_used_mb, 0) AS DOUBLE) / nullif(coalesce(u.total_sessions, 0), 0) AS avg_data_per_session_mb,
  CASE WHEN coalesce(r.total_revenue, 0) > 5000000 THEN 'High Value' WHEN coalesce(r.total_revenue, 0) > 1000000 THEN 'Mid Value' ELSE 'Low Value' END AS customer_segment
FROM stg_c c LEFT JOIN rev r ON c.customer_id = r.customer_id LEFT JOIN usage u ON c.customer_id = u.customer_id
LEFT JOIN arpu a ON c.customer_id = a.customer_id LEFT JOIN dist d ON c.customer_id = d.customer_id
)
SELECT customer_id, as_run_revenue, cleaned_revenue, as_run_arpu, cleaned_arpu, identity_changed FROM (
  SELECT a.customer_id, a.total_revenue AS as_run_revenue, c.total_revenue AS cleaned_revenue, a.arpu AS as_run_arpu, c.arpu AS cleaned_arpu,
    NOT (a.customer_name IS NOT DISTINCT FROM c.customer_name AND a.email IS NOT DISTINCT FROM c.email
         AND a.country IS NOT DISTINCT FROM c.country) AS identity_changed
  FROM wide_as_run a JOIN wide c ON a.customer_id = c.customer_id)
WHERE as_run_revenue IS DISTINCT FROM cleaned_revenue OR as_run_arpu IS DISTINCT FROM cleaned_arpu OR identity_changed

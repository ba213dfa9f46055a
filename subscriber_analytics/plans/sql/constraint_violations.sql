-- constraint_violations: the expected result, stated in DuckDB SQL over the raw export tables.
SELECT 'src_customers' AS table_name, r.rule, r.v AS violations FROM (
  SELECT count(*) - count(DISTINCT customer_id) AS dk, count(*) FILTER (WHERE customer_id IS NULL) AS nk,
         count(*) FILTER (WHERE created_at IS NULL) AS nr FROM src_customers) t,
  LATERAL (VALUES ('duplicate_key', t.dk), ('null_key', t.nk), ('null_required', t.nr)) r(rule, v)
UNION ALL
SELECT 'src_billing_transactions', r.rule, r.v FROM (
  SELECT count(*) - count(DISTINCT transaction_id) AS dk, count(*) FILTER (WHERE transaction_id IS NULL) AS nk,
         count(*) FILTER (WHERE transaction_date IS NULL) AS nr FROM src_billing_transactions) t,
  LATERAL (VALUES ('duplicate_key', t.dk), ('null_key', t.nk), ('null_required', t.nr)) r(rule, v)
UNION ALL
SELECT 'src_billing_redelivery', r.rule, r.v FROM (
  SELECT count(*) - count(DISTINCT transaction_id) AS dk, count(*) FILTER (WHERE transaction_id IS NULL) AS nk,
         count(*) FILTER (WHERE transaction_date IS NULL) AS nr FROM src_billing_redelivery) t,
  LATERAL (VALUES ('duplicate_key', t.dk), ('null_key', t.nk), ('null_required', t.nr)) r(rule, v)
UNION ALL
SELECT 'src_network_sessions', r.rule, r.v FROM (
  SELECT count(*) - count(DISTINCT session_id) AS dk, count(*) FILTER (WHERE session_id IS NULL) AS nk FROM src_network_sessions) t,
  LATERAL (VALUES ('duplicate_key', t.dk), ('null_key', t.nk)) r(rule, v)

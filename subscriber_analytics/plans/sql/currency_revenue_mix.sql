-- currency_revenue_mix: the expected result, stated in DuckDB SQL over the raw export tables.
WITH b_raw AS (
  SELECT *, row_number() OVER () AS seq FROM src_billing_transactions
),
b_first AS (
  SELECT transaction_id, customer_id, amount, CASE WHEN currency IS NULL THEN 'NGN' WHEN lower(regexp_replace(currency, '^[\t\n\x0b\f\r \x85\x1c-\x1f\p{Z}]+|[\t\n\x0b\f\r \x85\x1c-\x1f\p{Z}]+$', '', 'g')) IN ('ngn', 'naira', 'nigerian naira') THEN 'NGN' ELSE upper(lower(regexp_replace(currency, '^[\t\n\x0b\f\r \x85\x1c-\x1f\p{Z}]+|[\t\n\x0b\f\r \x85\x1c-\x1f\p{Z}]+$', '', 'g'))) END AS currency, transaction_date, seq FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY seq) AS rn FROM b_raw) WHERE rn = 1
)
SELECT currency, count(*) AS transactions, count(*) FILTER (WHERE amount IS NULL) AS null_amounts,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS total_amount
FROM b_first GROUP BY currency

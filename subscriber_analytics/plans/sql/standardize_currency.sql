-- standardize_currency: the expected result, stated in DuckDB SQL over the raw export tables.
SELECT currency AS raw_currency, CASE WHEN currency IS NULL THEN 'NGN' WHEN lower(regexp_replace(currency, '^[\t\n\x0b\f\r \x85\x1c-\x1f\p{Z}]+|[\t\n\x0b\f\r \x85\x1c-\x1f\p{Z}]+$', '', 'g')) IN ('ngn', 'naira', 'nigerian naira') THEN 'NGN' ELSE upper(lower(regexp_replace(currency, '^[\t\n\x0b\f\r \x85\x1c-\x1f\p{Z}]+|[\t\n\x0b\f\r \x85\x1c-\x1f\p{Z}]+$', '', 'g'))) END AS currency, count(*) AS rows
FROM src_billing_transactions GROUP BY currency

WITH deliveries AS (
    SELECT *, 0 AS delivery, row_number() OVER () AS n FROM src_billing_transactions
    UNION ALL SELECT *, 1, row_number() OVER () FROM src_billing_redelivery
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies,
           row_number() OVER (PARTITION BY transaction_id ORDER BY delivery, n) AS first_place,
           row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date DESC, delivery, n) AS kept_place
    FROM deliveries
)
SELECT f.transaction_id, f.copies, f.transaction_date AS first_date, k.transaction_date AS kept_date,
       (epoch_us(k.transaction_date) - epoch_us(f.transaction_date)) // 1000000 AS delay_sec,
       (f.customer_id, f.amount, f.currency) IS DISTINCT FROM (k.customer_id, k.amount, k.currency) AS changed
FROM ranked f JOIN ranked k USING (transaction_id)
WHERE f.first_place = 1 AND k.kept_place = 1 AND f.copies > 1

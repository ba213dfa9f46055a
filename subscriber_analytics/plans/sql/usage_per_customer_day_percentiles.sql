WITH numbered AS (SELECT *, row_number() OVER () AS n FROM src_network_sessions),
landed AS (SELECT *, CAST(start_time AS timestamp) AS began FROM numbered QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY n) = 1),
days AS (
    SELECT customer_id, CAST(began AS date) AS day, sum(coalesce(data_used_mb, 0)) AS mb
    FROM landed WHERE customer_id IS NOT NULL AND began IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY mb) AS place, count(*) OVER (PARTITION BY customer_id) AS size FROM days
)
SELECT customer_id, count(*) AS active_days,
       CAST(min(mb) FILTER (100 * place >= 50 * size) AS decimal(20, 2)) AS mb_p50,
       CAST(min(mb) FILTER (100 * place >= 90 * size) AS decimal(20, 2)) AS mb_p90,
       CAST(min(mb) FILTER (100 * place >= 99 * size) AS decimal(20, 2)) AS mb_p99
FROM ranked GROUP BY customer_id

WITH numbered AS (SELECT *, row_number() OVER () AS n FROM src_network_sessions),
landed AS (SELECT *, CAST(start_time AS timestamp) AS began FROM numbered QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY n) = 1),
placed AS (SELECT *, row_number() OVER () AS n FROM src_session_sites),
sites AS (SELECT * FROM placed QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY n) = 1)
SELECT CAST(date_trunc('month', began) AS date) AS month, region, count(*) AS sessions,
       CAST(sum(coalesce(data_used_mb, 0)) AS decimal(20, 2)) AS total_mb, count(DISTINCT customer_id) AS customers
FROM landed LEFT JOIN sites USING (session_id)
WHERE began IS NOT NULL
GROUP BY ALL

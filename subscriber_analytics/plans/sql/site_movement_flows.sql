-- site_movement_flows: the expected result, stated in DuckDB SQL over the raw export tables.
WITH sessions AS (
  SELECT session_id, customer_id, CAST(start_time AS TIMESTAMP) AS s
  FROM (SELECT *, row_number() OVER () AS seq FROM src_network_sessions) QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq) = 1
), sites AS (
  SELECT session_id, site_id
  FROM (SELECT *, row_number() OVER () AS seq FROM src_session_sites) QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq) = 1
), steps AS (
  SELECT customer_id, lag(site_id) OVER (PARTITION BY customer_id ORDER BY s, session_id) AS from_site_id, site_id AS to_site_id
  FROM sessions JOIN sites USING (session_id) WHERE customer_id IS NOT NULL AND s IS NOT NULL AND site_id IS NOT NULL
)
SELECT from_site_id, to_site_id, count(*) AS moves, count(DISTINCT customer_id) AS customers
FROM steps WHERE from_site_id <> to_site_id GROUP BY ALL

-- site_peak_load: the expected result, stated in DuckDB SQL over the raw export tables.
WITH sessions AS (
  SELECT session_id, CAST(start_time AS TIMESTAMP) AS s, CAST(end_time AS TIMESTAMP) AS e
  FROM (SELECT *, row_number() OVER () AS seq FROM src_network_sessions) QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq) = 1
), sites AS (
  SELECT session_id, site_id
  FROM (SELECT *, row_number() OVER () AS seq FROM src_session_sites) QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq) = 1
), used AS (SELECT site_id, s, e FROM sessions JOIN sites USING (session_id) WHERE e > s AND site_id IS NOT NULL),
instants AS (
  SELECT site_id, moment, sum(change) AS change
  FROM (SELECT site_id, s AS moment, 1 AS change FROM used UNION ALL SELECT site_id, e, -1 FROM used) GROUP BY ALL
), levels AS (SELECT site_id, moment, sum(change) OVER (PARTITION BY site_id ORDER BY moment) AS level FROM instants),
peaks AS (SELECT site_id, level, moment FROM levels QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY level DESC, moment) = 1)
SELECT site_id, sessions, CAST(level AS BIGINT) AS peak_sessions, moment AT TIME ZONE 'UTC' AS peak_at
FROM peaks JOIN (SELECT site_id, count(*) AS sessions FROM used GROUP BY 1) USING (site_id)

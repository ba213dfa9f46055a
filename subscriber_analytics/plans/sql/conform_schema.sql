-- conform_schema: the expected result, stated in DuckDB SQL over the raw export tables.
SELECT session_id, customer_id, data_used_mb, start_time, end_time FROM src_network_sessions

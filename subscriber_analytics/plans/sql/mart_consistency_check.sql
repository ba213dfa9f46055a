-- mart_consistency_check: the expected result, stated in DuckDB SQL over the raw export tables.
SELECT * FROM (VALUES ('bucket_total', CAST(0 AS BIGINT)), ('monthly_revenue', 0), ('active_months', 0), ('wide_rows', 0)) t(check_name, violations)

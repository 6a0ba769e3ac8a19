-- enum_domains: the expected result, in DuckDB SQL over views named as the tables.
WITH enums AS (SELECT product_type, field, list_filter([v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13], lambda x: x IS NOT NULL AND x <> '') AS vals FROM template_formats WHERE field_type = 'enum')
SELECT product_type, field, array_to_string(vals, ',') AS allowed, CAST(len(vals) AS INTEGER) AS n_values FROM enums WHERE len(vals) > 0

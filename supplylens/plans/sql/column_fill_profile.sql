-- column_fill_profile: the expected result, in DuckDB SQL over views named as the tables.
WITH lines AS (SELECT DISTINCT ON (log_file, line_no) * FROM error_log),
c AS (SELECT 'trace_id' AS column_name, count(trace_id) AS non_null FROM lines
  UNION ALL SELECT 'trace_type' AS column_name, count(trace_type) AS non_null FROM lines
  UNION ALL SELECT 'trace_number' AS column_name, count(trace_number) AS non_null FROM lines
  UNION ALL SELECT 'manufacturer' AS column_name, count(manufacturer) AS non_null FROM lines
  UNION ALL SELECT 'created_at' AS column_name, count(created_at) AS non_null FROM lines
  UNION ALL SELECT 'error_code' AS column_name, count(error_code) AS non_null FROM lines
  UNION ALL SELECT 'error_message' AS column_name, count(error_message) AS non_null FROM lines
  UNION ALL SELECT 'hours_since_error' AS column_name, count(hours_since_error) AS non_null FROM lines
  UNION ALL SELECT 'business_name' AS column_name, count(business_name) AS non_null FROM lines
  UNION ALL SELECT 'formatted_supplier' AS column_name, count(formatted_supplier) AS non_null FROM lines
  UNION ALL SELECT 'c_lot_number' AS column_name, count(c_lot_number) AS non_null FROM lines
  UNION ALL SELECT 'c_article_code' AS column_name, count(c_article_code) AS non_null FROM lines
  UNION ALL SELECT 'c_numero_lot_source' AS column_name, count(c_numero_lot_source) AS non_null FROM lines
  UNION ALL SELECT 'c_preceding_event_number_rnm01_first_part' AS column_name, count(c_preceding_event_number_rnm01_first_part) AS non_null FROM lines
  UNION ALL SELECT 'c_remarque' AS column_name, count(c_remarque) AS non_null FROM lines)
SELECT column_name, non_null, non_null = 0 AS dropped FROM c

-- drop_all_duplicates: the expected result, in DuckDB SQL over views named as the tables.
WITH lines AS (SELECT DISTINCT ON (log_file, line_no) * FROM error_log),
g AS (SELECT *, count(*) OVER (PARTITION BY trace_id, trace_type, manufacturer, created_at, hours_since_error, business_name, formatted_supplier, c_lot_number, c_article_code, c_numero_lot_source, c_preceding_event_number_rnm01_first_part, c_remarque) AS __n FROM lines)
SELECT log_file, line_no, trace_id, trace_type, trace_number, manufacturer, created_at, error_code, error_message, hours_since_error, business_name, formatted_supplier, c_lot_number, c_article_code, c_numero_lot_source, c_preceding_event_number_rnm01_first_part, c_remarque FROM g WHERE __n = 1

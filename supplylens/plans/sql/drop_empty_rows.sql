-- drop_empty_rows: the expected result, in DuckDB SQL over views named as the tables.
WITH lines AS (SELECT DISTINCT ON (log_file, line_no) * FROM error_log)
SELECT log_file, line_no, trace_id, trace_type, trace_number, manufacturer, created_at, error_code, error_message, hours_since_error, business_name, formatted_supplier, c_lot_number, c_article_code, c_numero_lot_source, c_preceding_event_number_rnm01_first_part, c_remarque FROM lines WHERE (trace_id IS NOT NULL OR trace_type IS NOT NULL OR trace_number IS NOT NULL OR manufacturer IS NOT NULL OR created_at IS NOT NULL OR error_code IS NOT NULL OR error_message IS NOT NULL OR hours_since_error IS NOT NULL OR business_name IS NOT NULL OR formatted_supplier IS NOT NULL OR c_lot_number IS NOT NULL OR c_article_code IS NOT NULL OR c_numero_lot_source IS NOT NULL OR c_preceding_event_number_rnm01_first_part IS NOT NULL OR c_remarque IS NOT NULL)

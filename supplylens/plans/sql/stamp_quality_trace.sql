-- stamp_quality_trace: the expected result, in DuckDB SQL over views named as the tables.
WITH lines AS (SELECT DISTINCT ON (log_file, line_no) * FROM error_log),
s AS (SELECT *, CASE WHEN starts_with(regexp_replace(replace(error_message, 'Duplicate with', 'Perfect Duplicate with'), 'Duplicate value of field .*?(TR_)', 'Logical Duplicate with \1', 'g'), 'Logical Duplicate with') THEN 'logical' WHEN starts_with(regexp_replace(replace(error_message, 'Duplicate with', 'Perfect Duplicate with'), 'Duplicate value of field .*?(TR_)', 'Logical Duplicate with \1', 'g'), 'Perfect Duplicate with') THEN 'perfect' WHEN starts_with(regexp_replace(replace(error_message, 'Duplicate with', 'Perfect Duplicate with'), 'Duplicate value of field .*?(TR_)', 'Logical Duplicate with \1', 'g'), 'Missing relationship') THEN 'missing' END AS section FROM lines WHERE (trace_id IS NOT NULL OR trace_type IS NOT NULL OR trace_number IS NOT NULL OR manufacturer IS NOT NULL OR created_at IS NOT NULL OR error_code IS NOT NULL OR error_message IS NOT NULL OR hours_since_error IS NOT NULL OR business_name IS NOT NULL OR formatted_supplier IS NOT NULL OR c_lot_number IS NOT NULL OR c_article_code IS NOT NULL OR c_numero_lot_source IS NOT NULL OR c_preceding_event_number_rnm01_first_part IS NOT NULL OR c_remarque IS NOT NULL))
SELECT log_file, line_no, section, 'DATA-QUALITY-' || trace_type AS TraceType, trace_number AS TraceNumber,
       trace_type AS ParentType, trace_number AS ParentNumber, trace_id AS ParentId, 'on going' AS ErrorStatus,
       strftime(CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(replace(regexp_extract(created_at, '^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?)?'), ',', '.') AS TIMESTAMP) END, '%Y / %m / %d') AS TimeSinceError
FROM s WHERE section IS NOT NULL

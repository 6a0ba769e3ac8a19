-- report_section_counts: the expected result, in DuckDB SQL over views named as the tables.
WITH lines AS (SELECT DISTINCT ON (log_file, line_no) * FROM error_log),
s AS (SELECT log_file, (trace_id IS NOT NULL OR trace_type IS NOT NULL OR trace_number IS NOT NULL OR manufacturer IS NOT NULL OR created_at IS NOT NULL OR error_code IS NOT NULL OR error_message IS NOT NULL OR hours_since_error IS NOT NULL OR business_name IS NOT NULL OR formatted_supplier IS NOT NULL OR c_lot_number IS NOT NULL OR c_article_code IS NOT NULL OR c_numero_lot_source IS NOT NULL OR c_preceding_event_number_rnm01_first_part IS NOT NULL OR c_remarque IS NOT NULL) AS c, CASE WHEN starts_with(regexp_replace(replace(error_message, 'Duplicate with', 'Perfect Duplicate with'), 'Duplicate value of field .*?(TR_)', 'Logical Duplicate with \1', 'g'), 'Logical Duplicate with') THEN 'logical' WHEN starts_with(regexp_replace(replace(error_message, 'Duplicate with', 'Perfect Duplicate with'), 'Duplicate value of field .*?(TR_)', 'Logical Duplicate with \1', 'g'), 'Perfect Duplicate with') THEN 'perfect' WHEN starts_with(regexp_replace(replace(error_message, 'Duplicate with', 'Perfect Duplicate with'), 'Duplicate value of field .*?(TR_)', 'Logical Duplicate with \1', 'g'), 'Missing relationship') THEN 'missing' END AS section,
             CASE WHEN starts_with(regexp_replace(replace(error_message, 'Duplicate with', 'Perfect Duplicate with'), 'Duplicate value of field .*?(TR_)', 'Logical Duplicate with \1', 'g'), 'Missing relationship') THEN len(regexp_extract_all(regexp_replace(replace(error_message, 'Duplicate with', 'Perfect Duplicate with'), 'Duplicate value of field .*?(TR_)', 'Logical Duplicate with \1', 'g'), '(?:^|[^\p{L}\p{N}_])([\p{L}\p{N}_]+(?:-[\p{L}\p{N}_]+)?->[\p{L}\p{N}_]+(?:-[\p{L}\p{N}_]+)?) \(([^)]+)\)', 1)) ELSE 0 END AS n
      FROM lines)
SELECT log_file, count(*) AS lines, count(*) FILTER (WHERE NOT c) AS empty,
       count(*) FILTER (WHERE c AND section = 'logical') AS logical, count(*) FILTER (WHERE c AND section = 'perfect') AS perfect,
       count(*) FILTER (WHERE c AND section = 'missing') AS missing, count(*) FILTER (WHERE c AND section IS NULL) AS unclassified,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS missing_entries
FROM s GROUP BY log_file

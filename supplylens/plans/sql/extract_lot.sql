-- extract_lot: the expected result, in DuckDB SQL over views named as the tables.
WITH lines AS (SELECT DISTINCT ON (log_file, line_no) * FROM error_log),
t AS (SELECT log_file, line_no, trace_id, trace_type, CAST(CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(replace(regexp_extract(created_at, '^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?)?'), ',', '.') AS TIMESTAMP) END AS DATE) AS Date, regexp_replace(replace(error_message, 'Duplicate with', 'Perfect Duplicate with'), 'Duplicate value of field .*?(TR_)', 'Logical Duplicate with \1', 'g') AS et FROM lines),
m AS (SELECT log_file, line_no, trace_id, trace_type, Date,
             regexp_extract_all(et, '(?:^|[^\p{L}\p{N}_])([\p{L}\p{N}_]+(?:-[\p{L}\p{N}_]+)?->[\p{L}\p{N}_]+(?:-[\p{L}\p{N}_]+)?) \(([^)]+)\)', 1) AS e, regexp_extract_all(et, '(?:^|[^\p{L}\p{N}_])([\p{L}\p{N}_]+(?:-[\p{L}\p{N}_]+)?->[\p{L}\p{N}_]+(?:-[\p{L}\p{N}_]+)?) \(([^)]+)\)', 2) AS d
      FROM t WHERE starts_with(et, 'Missing relationship')),
x AS (SELECT log_file, line_no, trace_id, trace_type, Date, unnest(e) AS edge, unnest(d) AS detail,
             CAST(unnest(range(len(e))) AS INTEGER) AS pos FROM m)
SELECT log_file, line_no, pos, CASE WHEN regexp_extract(detail, '(?:^|[^\p{L}\p{N}_])([a-zA-Z]*Number[a-zA-Z]*)(?:$|[^\p{L}\p{N}_])', 1) <> '' THEN regexp_extract(detail, '(?:^|[^\p{L}\p{N}_])([a-zA-Z]*Number[a-zA-Z]*)(?:$|[^\p{L}\p{N}_])', 1) ELSE regexp_extract(detail, '(?:^|[^\p{L}\p{N}_])([a-zA-Z]*Code[a-zA-Z]*)(?:$|[^\p{L}\p{N}_])', 1) END AS lot_name, CASE WHEN regexp_extract(detail, '(?:^|[^\p{L}\p{N}_])[\p{L}\p{N}_]*Number[\p{L}\p{N}_]*\s*:\s*([^\s)]+)', 1) <> '' THEN regexp_extract(detail, '(?:^|[^\p{L}\p{N}_])[\p{L}\p{N}_]*Number[\p{L}\p{N}_]*\s*:\s*([^\s)]+)', 1) ELSE regexp_extract(detail, '(?:^|[^\p{L}\p{N}_])[\p{L}\p{N}_]*Code[\p{L}\p{N}_]*\s*:\s*([^\s)]+)', 1) END AS lot_value FROM x

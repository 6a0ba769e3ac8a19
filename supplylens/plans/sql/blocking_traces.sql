-- blocking_traces: the expected result, in DuckDB SQL over views named as the tables.
WITH lines AS (SELECT DISTINCT ON (log_file, line_no) * FROM error_log),
t AS (SELECT log_file, line_no, trace_id, trace_type, CAST(CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(replace(regexp_extract(created_at, '^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?)?'), ',', '.') AS TIMESTAMP) END AS DATE) AS Date, regexp_replace(replace(error_message, 'Duplicate with', 'Perfect Duplicate with'), 'Duplicate value of field .*?(TR_)', 'Logical Duplicate with \1', 'g') AS et FROM lines),
m AS (SELECT log_file, line_no, trace_id, trace_type, Date,
             regexp_extract_all(et, '(?:^|[^\p{L}\p{N}_])([\p{L}\p{N}_]+(?:-[\p{L}\p{N}_]+)?->[\p{L}\p{N}_]+(?:-[\p{L}\p{N}_]+)?) \(([^)]+)\)', 1) AS e, regexp_extract_all(et, '(?:^|[^\p{L}\p{N}_])([\p{L}\p{N}_]+(?:-[\p{L}\p{N}_]+)?->[\p{L}\p{N}_]+(?:-[\p{L}\p{N}_]+)?) \(([^)]+)\)', 2) AS d
      FROM t WHERE starts_with(et, 'Missing relationship')),
x AS (SELECT log_file, line_no, trace_id, trace_type, Date, unnest(e) AS edge, unnest(d) AS detail,
             CAST(unnest(range(len(e))) AS INTEGER) AS pos FROM m),
cells AS (SELECT log_file, line_no, edge, string_agg(edge || ' (' || detail || ')', ',' || chr(10) ORDER BY pos) AS cell
          FROM x GROUP BY log_file, line_no, edge),
parts AS (SELECT log_file, line_no, edge, unnest(string_split(cell, ',')) AS part,
                 unnest(range(len(string_split(cell, ',')))) AS i FROM cells),
named AS (SELECT *, CASE WHEN regexp_extract(part, '(?:^|[^\p{L}\p{N}_])([a-zA-Z]*Number[a-zA-Z]*)(?:$|[^\p{L}\p{N}_])', 1) <> '' THEN regexp_extract(part, '(?:^|[^\p{L}\p{N}_])([a-zA-Z]*Number[a-zA-Z]*)(?:$|[^\p{L}\p{N}_])', 1) ELSE regexp_extract(part, '(?:^|[^\p{L}\p{N}_])([a-zA-Z]*Code[a-zA-Z]*)(?:$|[^\p{L}\p{N}_])', 1) END AS ln, CASE WHEN regexp_extract(part, '(?:^|[^\p{L}\p{N}_])[\p{L}\p{N}_]*Number[\p{L}\p{N}_]*\s*:\s*([^\s)]+)', 1) <> '' THEN regexp_extract(part, '(?:^|[^\p{L}\p{N}_])[\p{L}\p{N}_]*Number[\p{L}\p{N}_]*\s*:\s*([^\s)]+)', 1) ELSE regexp_extract(part, '(?:^|[^\p{L}\p{N}_])[\p{L}\p{N}_]*Code[\p{L}\p{N}_]*\s*:\s*([^\s)]+)', 1) END AS lv, regexp_extract(edge, '(?:^|[^\p{L}\p{N}_])([A-Z]+(?:-[A-Z]+)*)(?:$|[^\p{L}\p{N}_])', 1) AS ent FROM parts),
missed AS (SELECT DISTINCT n.lv AS lot, n.ent AS entity, l.trace_id FROM named n JOIN lines l USING (log_file, line_no)
           WHERE n.ln <> '' AND n.lv <> '' AND l.trace_id IS NOT NULL),
carried AS (SELECT DISTINCT c_lot_number AS lot, trace_type AS entity, trace_id FROM error_log WHERE trace_id IS NOT NULL),
waits AS (SELECT m.trace_id AS a, c.trace_id AS b, lot, entity FROM missed m JOIN carried c USING (lot, entity)
          WHERE m.trace_id <> c.trace_id)
SELECT b AS trace_id, count(DISTINCT a) AS waiting, count(DISTINCT (lot, entity)) AS lots,
       b IN (SELECT a FROM waits) AS blocked
FROM waits GROUP BY b

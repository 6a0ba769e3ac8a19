-- blank_repeats: the expected result, in DuckDB SQL over views named as the tables.
WITH lines AS (SELECT DISTINCT ON (log_file, line_no) * FROM error_log),
m AS (SELECT log_file, line_no, trace_id, trace_type, trace_number, manufacturer, created_at, c_lot_number,
             row_number() OVER (PARTITION BY trace_id ORDER BY log_file, line_no) AS rn
      FROM lines WHERE starts_with(error_message, 'Missing relationship'))
SELECT log_file, line_no, CASE WHEN rn = 1 THEN trace_id ELSE '' END AS trace_id, trace_type, trace_number,
       CASE WHEN rn = 1 THEN manufacturer ELSE '' END AS manufacturer,
       CASE WHEN rn = 1 THEN created_at ELSE '' END AS created_at, c_lot_number
FROM m

-- late_error_lines: the expected result, in DuckDB SQL over views named as the tables.
WITH lines AS (SELECT DISTINCT ON (log_file, line_no) * FROM error_log),
d AS (SELECT log_file, CAST(CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(replace(regexp_extract(created_at, '^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?)?'), ',', '.') AS TIMESTAMP) END AS DATE) AS Date, regexp_extract(log_file, '^traceerr_([^_]+)_([0-9]{8})_([0-9]+)\.csv$', 1) AS site,
             CAST(try_strptime(regexp_extract(log_file, '^traceerr_([^_]+)_([0-9]{8})_([0-9]+)\.csv$', 2), '%Y%m%d') AS DATE) AS export_day
      FROM lines WHERE regexp_matches(log_file, '^traceerr_([^_]+)_([0-9]{8})_([0-9]+)\.csv$')),
e AS (SELECT *, date_diff('day', Date, export_day) AS lag FROM d WHERE export_day IS NOT NULL)
SELECT log_file, count(*) AS lines, count(Date) AS dated, count(*) FILTER (WHERE lag > 7) AS late, min(Date) AS oldest
FROM e GROUP BY log_file

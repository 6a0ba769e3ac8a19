-- error_dates: the expected result, in DuckDB SQL over views named as the tables.
WITH lines AS (SELECT DISTINCT ON (log_file, line_no) * FROM error_log)
SELECT log_file, line_no, strftime(CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(replace(regexp_extract(created_at, '^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?)?'), ',', '.') AS TIMESTAMP) END, '%Y / %m / %d') AS TimeSinceError, CAST(CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(replace(regexp_extract(created_at, '^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?)?'), ',', '.') AS TIMESTAMP) END AS DATE) AS Date FROM lines

-- redelivered_files: the expected result, in DuckDB SQL over views named as the tables.
WITH a AS (SELECT 'error_log' AS kind, log_file AS file, line_no FROM error_log
           UNION ALL SELECT 'supplier_feed', source_file, line_no FROM supplier_feed
           UNION ALL SELECT 'product_feed', source_file, line_no FROM product_feed),
p AS (SELECT kind, file, line_no, count(*) AS n FROM a GROUP BY kind, file, line_no)
SELECT kind, file, count(*) AS lines, CAST(sum(n) AS BIGINT) AS rows, max(n) AS copies
FROM p GROUP BY kind, file HAVING max(n) > 1

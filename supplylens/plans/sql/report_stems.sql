-- report_stems: the expected result, in DuckDB SQL over views named as the tables.
WITH f AS (SELECT DISTINCT log_file FROM error_log),
s AS (SELECT log_file, CASE WHEN len(string_split(log_file, '_')) - 1 >= 3
                        THEN array_to_string(string_split(log_file, '_')[1:3], '_') ELSE log_file END AS stem FROM f)
SELECT log_file, stem, stem || '_2024-12-31' AS report_en, stem AS report_fr FROM s

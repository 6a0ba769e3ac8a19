-- manufacturer_name_variants: the expected result, in DuckDB SQL over views named as the tables.
WITH lines AS (SELECT DISTINCT ON (log_file, line_no) * FROM error_log),
m AS (SELECT manufacturer, lower(regexp_replace(manufacturer, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')) AS folded FROM lines WHERE manufacturer IS NOT NULL)
SELECT folded, count(DISTINCT manufacturer) AS variants, count(*) AS lines,
       string_agg(DISTINCT manufacturer, '|' ORDER BY manufacturer) AS spellings
FROM m GROUP BY folded HAVING count(DISTINCT manufacturer) >= 2

-- classify_quality_type: the expected result, in DuckDB SQL over views named as the tables.
WITH lines AS (SELECT DISTINCT ON (log_file, line_no) * FROM error_log),
t AS (SELECT log_file, line_no, regexp_replace(replace(error_message, 'Duplicate with', 'Perfect Duplicate with'), 'Duplicate value of field .*?(TR_)', 'Logical Duplicate with \1', 'g') AS et FROM lines)
SELECT log_file, line_no, CASE WHEN contains(et, 'PAIRING->trace') THEN 'no_prod_in_pairing' WHEN contains(et, 'trace ->PRODUCTION') THEN 'no_prod_in_prod' WHEN contains(et, 'trace ->MATERIAL-RECEPTION') THEN 'mat-rec_not-found' WHEN contains(et, 'PRODUCTION->trace') THEN 'rec_no_prod' WHEN contains(et, 'Duplicate') THEN 'Duplicates' ELSE 'not defined' END AS DataQualityType FROM t

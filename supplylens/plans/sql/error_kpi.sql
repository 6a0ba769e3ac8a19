-- error_kpi: the expected result, in DuckDB SQL over views named as the tables.
WITH lines AS (SELECT DISTINCT ON (log_file, line_no) * FROM error_log),
k AS (SELECT trace_type AS ParentType, manufacturer AS Manufacturer, CAST(CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(replace(regexp_extract(created_at, '^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?)?'), ',', '.') AS TIMESTAMP) END AS DATE) AS Date, regexp_replace(replace(error_message, 'Duplicate with', 'Perfect Duplicate with'), 'Duplicate value of field .*?(TR_)', 'Logical Duplicate with \1', 'g') AS et FROM lines),
c AS (SELECT ParentType, Manufacturer, Date,
             CASE WHEN contains(et, 'Missing') THEN 'Missing Relationship' ELSE 'Duplicate' END AS KPIType,
             count(*) AS Count
      FROM k WHERE et IS NOT NULL AND ParentType IS NOT NULL AND Manufacturer IS NOT NULL AND Date IS NOT NULL
      GROUP BY ALL)
SELECT 'KPI-MONITORING' AS TraceType,
       row_number() OVER (ORDER BY ParentType, Manufacturer, Date, KPIType) AS TraceNumber,
       ParentType, Manufacturer, Date, KPIType, Count, 'False' AS Deactivated
FROM c

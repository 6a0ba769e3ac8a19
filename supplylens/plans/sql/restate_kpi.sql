-- restate_kpi: the expected result, in DuckDB SQL over views named as the tables.
WITH lines AS (SELECT DISTINCT ON (log_file, line_no) * FROM error_log),
k AS (SELECT CAST(try_strptime(regexp_extract(log_file, '^traceerr_([^_]+)_([0-9]{8})_([0-9]+)\.csv$', 2), '%Y%m%d') AS DATE) AS published_on,
             trace_type AS ParentType, manufacturer AS Manufacturer, CAST(CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(replace(regexp_extract(created_at, '^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?)?'), ',', '.') AS TIMESTAMP) END AS DATE) AS Date,
             CASE WHEN contains(replace(error_message, 'Duplicate with', 'Perfect Duplicate with'), 'Missing') THEN 'Missing Relationship' ELSE 'Duplicate' END AS KPIType
      FROM lines WHERE error_message IS NOT NULL),
c AS (SELECT * FROM k WHERE published_on IS NOT NULL AND ParentType IS NOT NULL AND Manufacturer IS NOT NULL AND Date IS NOT NULL),
days AS (SELECT DISTINCT published_on, ParentType, Manufacturer, Date, KPIType FROM c)
SELECT d.published_on, ParentType, Manufacturer, d.Date, KPIType, count(*) AS Count,
       count(*) FILTER (WHERE c.published_on < d.published_on) AS previous_count
FROM days d JOIN c USING (ParentType, Manufacturer, Date, KPIType) WHERE c.published_on <= d.published_on GROUP BY ALL

-- compliance_trend: the expected result, in DuckDB SQL over views named as the tables.
WITH d AS (SELECT date_mise_a_jour, count(*) AS runs, max(total_products) AS total_products,
                  max(total_present) AS total_present FROM stats_history GROUP BY date_mise_a_jour)
SELECT date_mise_a_jour, runs, total_products, total_present,
       CASE WHEN total_products <> 0 THEN CAST(total_present AS DOUBLE) / total_products END AS present_share,
       total_present - lag(total_present) OVER (ORDER BY date_mise_a_jour) AS change_present
FROM d

-- error_episodes: the expected result, in DuckDB SQL over views named as the tables.
WITH lines AS (SELECT DISTINCT ON (log_file, line_no) * FROM error_log),
t AS (SELECT regexp_extract(log_file, '^traceerr_([^_]+)_([0-9]{8})_([0-9]+)\.csv$', 1) AS site,
             CAST(try_strptime(regexp_extract(log_file, '^traceerr_([^_]+)_([0-9]{8})_([0-9]+)\.csv$', 2), '%Y%m%d') AS DATE) AS day,
             trace_id, regexp_replace(replace(error_message, 'Duplicate with', 'Perfect Duplicate with'), 'Duplicate value of field .*?(TR_)', 'Logical Duplicate with \1', 'g') AS et FROM lines),
s AS (SELECT site, day, trace_id, CASE WHEN starts_with(et, 'Logical Duplicate') THEN 'logical' WHEN starts_with(et, 'Perfect Duplicate') THEN 'perfect'
             WHEN starts_with(et, 'Missing relationship') THEN 'missing' END AS section FROM t WHERE day IS NOT NULL),
days AS (SELECT DISTINCT site, day FROM s),
-- The latest earlier export of the site tells whether an episode goes on or starts.
seen AS (SELECT site, trace_id, section, day, count(*) AS lines FROM s WHERE trace_id IS NOT NULL AND section IS NOT NULL GROUP BY ALL),
before AS (SELECT d.site, d.day, max(e.day) AS previous, min(n.day) AS following FROM days d
           LEFT JOIN days e ON e.site = d.site AND e.day < d.day LEFT JOIN days n ON n.site = d.site AND n.day > d.day GROUP BY ALL),
marked AS (SELECT seen.*, previous, following,
                  CASE WHEN lag(seen.day) OVER w IS NOT DISTINCT FROM previous AND previous IS NOT NULL THEN 0 ELSE 1 END AS opens
           FROM seen JOIN before USING (site, day) WINDOW w AS (PARTITION BY site, trace_id, section ORDER BY seen.day)),
runs AS (SELECT *, sum(opens) OVER (PARTITION BY site, trace_id, section ORDER BY day) AS run FROM marked)
SELECT site, trace_id, section, min(day) AS opened_on, max(day) AS last_seen_on, count(*) AS exports, CAST(sum(lines) AS BIGINT) AS lines,
       arg_max_null(following, day) AS resolved_on, CASE WHEN arg_max_null(following, day) IS NULL THEN 'on going' ELSE 'resolved' END AS ErrorStatus
FROM runs GROUP BY site, trace_id, section, run

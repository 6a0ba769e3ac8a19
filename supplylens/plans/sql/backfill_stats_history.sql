-- backfill_stats_history: the expected result, in DuckDB SQL over views named as the tables.
WITH pages AS (SELECT CAST(received_at AS DATE) AS day, CASE WHEN json_valid(payload) THEN payload END AS doc FROM declared_pages),
parsed AS (SELECT * FROM pages WHERE json_type(doc) = 'OBJECT'),
elements AS (SELECT day, unnest(from_json(json_extract(doc, '$.data'), '["JSON"]')) AS e FROM parsed WHERE json_type(doc, '$.data') = 'ARRAY'),
refs AS (SELECT day, e->>'ReferenceProduit' AS ref FROM elements WHERE e->>'ReferenceProduit' IS NOT NULL),
days AS (SELECT DISTINCT day FROM parsed WHERE day NOT IN (SELECT date_mise_a_jour FROM stats_history) AND day >= (SELECT min(day) FROM refs)),
fixed AS (SELECT count(*) AS total, count(DISTINCT nom_fournisseur) AS suppliers,
                 (SELECT CAST(coalesce(sum(CASE WHEN regexp_full_match(trim(nombre_produit_sollicite), '[+-]?[0-9]+') THEN TRY_CAST(trim(nombre_produit_sollicite) AS BIGINT) END), 0) AS BIGINT) FROM supplier_report) AS asked FROM catalog),
counts AS (SELECT day, (SELECT count(*) FROM catalog WHERE ref_produits IN (SELECT ref FROM refs WHERE refs.day <= days.day)) AS present FROM days),
shares AS (SELECT *, (20000 * present + total) // (2 * total) AS p, (20000 * (total - present) + total) // (2 * total) AS a FROM counts, fixed)
SELECT total_products, total_unique_fournisseurs, total_present, total_absent, pourcentage_prime, pourcentage_absent,
       nombre_total_sollicite, date_mise_a_jour FROM stats_history
UNION ALL
SELECT total, suppliers, present, total - present, (p // 100) || '.' || lpad(CAST(p % 100 AS VARCHAR), 2, '0') || '%',
       (a // 100) || '.' || lpad(CAST(a % 100 AS VARCHAR), 2, '0') || '%', asked, day FROM shares

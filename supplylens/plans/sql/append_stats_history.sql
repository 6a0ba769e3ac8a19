-- append_stats_history: the expected result, in DuckDB SQL over views named as the tables.
SELECT total_products, total_unique_fournisseurs, total_present, total_absent, pourcentage_prime, pourcentage_absent, nombre_total_sollicite, date_mise_a_jour FROM stats_history
UNION ALL
SELECT count(*) AS total_products, count(DISTINCT nom_fournisseur) AS total_unique_fournisseurs,
       CAST(sum(CASE WHEN status = 'PRESENT' THEN 1 ELSE 0 END) AS BIGINT) AS total_present,
       CAST(sum(CASE WHEN status = 'ABSENT' THEN 1 ELSE 0 END) AS BIGINT) AS total_absent,
       CASE WHEN count(*) > 0 THEN CAST(((20000 * sum(CASE WHEN status = 'PRESENT' THEN 1 ELSE 0 END) + count(*)) // (2 * count(*))) // 100 AS VARCHAR) || '.' || lpad(CAST(((20000 * sum(CASE WHEN status = 'PRESENT' THEN 1 ELSE 0 END) + count(*)) // (2 * count(*))) % 100 AS VARCHAR), 2, '0') || '%' END AS pourcentage_prime,
       CASE WHEN count(*) > 0 THEN CAST(((20000 * sum(CASE WHEN status = 'ABSENT' THEN 1 ELSE 0 END) + count(*)) // (2 * count(*))) // 100 AS VARCHAR) || '.' || lpad(CAST(((20000 * sum(CASE WHEN status = 'ABSENT' THEN 1 ELSE 0 END) + count(*)) // (2 * count(*))) % 100 AS VARCHAR), 2, '0') || '%' END AS pourcentage_absent,
       (SELECT CAST(coalesce(sum(CASE WHEN regexp_full_match(trim(nombre_produit_sollicite), '[+-]?[0-9]+') THEN TRY_CAST(trim(nombre_produit_sollicite) AS BIGINT) END), 0) AS BIGINT) FROM supplier_report) AS nombre_total_sollicite,
       DATE '2024-12-31' AS date_mise_a_jour
FROM catalog

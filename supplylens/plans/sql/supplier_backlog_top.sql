-- supplier_backlog_top: the expected result, in DuckDB SQL over views named as the tables.
WITH counts AS (SELECT nom_fournisseur, count(ref_produit) AS nombre_total_produits, count(*) FILTER (WHERE status = 'ABSENT') AS nombre_produits_absent, count(*) FILTER (WHERE status = 'PRESENT') AS nombre_produits_prime FROM catalog WHERE nom_fournisseur IS NOT NULL GROUP BY nom_fournisseur),
s AS (SELECT nom_fournisseur, max(CASE WHEN regexp_full_match(trim(nombre_produit_sollicite), '[+-]?[0-9]+') THEN TRY_CAST(trim(nombre_produit_sollicite) AS BIGINT) END) AS sollicite FROM supplier_report GROUP BY nom_fournisseur)
SELECT CAST(row_number() OVER (ORDER BY nombre_produits_absent DESC, nom_fournisseur) AS INTEGER) AS rank,
       c.nom_fournisseur, c.nombre_produits_absent, c.nombre_total_produits, s.sollicite
FROM counts c LEFT JOIN s USING (nom_fournisseur)
QUALIFY row_number() OVER (ORDER BY nombre_produits_absent DESC, nom_fournisseur) <= 20

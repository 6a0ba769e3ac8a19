-- supplier_counts: the expected result, in DuckDB SQL over views named as the tables.
WITH counts AS (SELECT nom_fournisseur, count(ref_produit) AS nombre_total_produits, count(*) FILTER (WHERE status = 'ABSENT') AS nombre_produits_absent, count(*) FILTER (WHERE status = 'PRESENT') AS nombre_produits_prime FROM catalog WHERE nom_fournisseur IS NOT NULL GROUP BY nom_fournisseur)
SELECT * FROM counts

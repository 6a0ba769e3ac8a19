-- refresh_compliance: the expected result, in DuckDB SQL over views named as the tables.
WITH pages0 AS (SELECT CASE WHEN json_valid(payload) THEN payload END AS payload FROM declared_pages),
pages AS (SELECT payload FROM pages0 WHERE json_type(payload) = 'OBJECT'),
els AS (SELECT unnest(from_json(json_extract(payload, '$.data'), '["JSON"]')) AS el FROM pages
        WHERE json_type(payload, '$.data') = 'ARRAY'),
refs AS (SELECT el->>'ReferenceProduit' AS ReferenceProduit, count(*) AS entries FROM els
         WHERE el->>'ReferenceProduit' IS NOT NULL GROUP BY 1),
marked AS (SELECT c.* EXCLUDE (status), CASE WHEN c.ref_produits IN (SELECT ReferenceProduit FROM refs) THEN 'PRESENT' ELSE 'ABSENT' END AS status FROM catalog c),
counts AS (SELECT nom_fournisseur, count(ref_produit) AS nombre_total_produits, count(*) FILTER (WHERE status = 'ABSENT') AS nombre_produits_absent, count(*) FILTER (WHERE status = 'PRESENT') AS nombre_produits_prime FROM marked WHERE nom_fournisseur IS NOT NULL GROUP BY nom_fournisseur),
j2 AS (SELECT r.id, coalesce(r.nom_fournisseur, c.nom_fournisseur) AS nom_fournisseur,
             r.nom_fournisseur IS NOT NULL AS known, c.nom_fournisseur IS NOT NULL AS counted,
             r.nombre_total_produits AS r_total, r.nombre_produits_absent AS r_absent, r.nombre_produits_prime AS r_prime,
             r.nombre_produit_a_sollicite AS r_a, r.nombre_produit_sollicite AS soll,
             c.nombre_total_produits AS c_total, c.nombre_produits_absent AS c_absent, c.nombre_produits_prime AS c_prime
      FROM supplier_report r FULL OUTER JOIN counts c ON r.nom_fournisseur = c.nom_fournisseur),
maxid AS (SELECT coalesce(max(id), 0) AS m FROM supplier_report)
SELECT CASE WHEN known THEN id ELSE m + row_number() OVER (PARTITION BY known ORDER BY nom_fournisseur) END AS id,
       nom_fournisseur,
       CASE WHEN counted THEN c_total ELSE r_total END AS nombre_total_produits,
       CASE WHEN counted THEN c_absent ELSE r_absent END AS nombre_produits_absent,
       CASE WHEN counted THEN c_prime ELSE r_prime END AS nombre_produits_prime,
       CASE WHEN NOT counted THEN r_a WHEN known THEN c_total - CASE WHEN regexp_full_match(trim(soll), '[+-]?[0-9]+') THEN TRY_CAST(trim(soll) AS BIGINT) END ELSE c_total END AS nombre_produit_a_sollicite,
       soll AS nombre_produit_sollicite
FROM j2, maxid

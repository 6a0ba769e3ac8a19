-- supplier_progress: the expected result, in DuckDB SQL over views named as the tables.
WITH pages AS (SELECT CAST(received_at AS DATE) AS day, payload FROM declared_pages
               WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.data') = 'ARRAY'),
elements AS (SELECT day, unnest(from_json(json_extract(payload, '$.data'), '["JSON"]')) AS el FROM pages),
first_days AS (SELECT el->>'ReferenceProduit' AS ref, min(day) AS day FROM elements
               WHERE json_type(el, '$.ReferenceProduit') = 'VARCHAR' GROUP BY 1),
products AS (SELECT c.nom_fournisseur, f.day FROM catalog c LEFT JOIN first_days f ON c.ref_produits = f.ref
             WHERE c.nom_fournisseur IS NOT NULL)
SELECT a.nom_fournisseur, a.day, count(*) FILTER (WHERE b.day = a.day) AS newly_declared,
       count(*) FILTER (WHERE b.day <= a.day) AS nombre_produits_prime,
       count(*) FILTER (WHERE b.day IS NULL OR b.day > a.day) AS nombre_produits_absent
FROM (SELECT DISTINCT nom_fournisseur, day FROM products WHERE day IS NOT NULL) a JOIN products b USING (nom_fournisseur)
GROUP BY ALL

-- mark_presence: the expected result, in DuckDB SQL over views named as the tables.
WITH pages0 AS (SELECT CASE WHEN json_valid(payload) THEN payload END AS payload FROM declared_pages),
pages AS (SELECT payload FROM pages0 WHERE json_type(payload) = 'OBJECT'),
els AS (SELECT unnest(from_json(json_extract(payload, '$.data'), '["JSON"]')) AS el FROM pages
        WHERE json_type(payload, '$.data') = 'ARRAY'),
refs AS (SELECT el->>'ReferenceProduit' AS ReferenceProduit, count(*) AS entries FROM els
         WHERE el->>'ReferenceProduit' IS NOT NULL GROUP BY 1)
SELECT c.ref_produits, CASE WHEN d.r IS NOT NULL THEN 'PRESENT' ELSE 'ABSENT' END AS status
FROM catalog c LEFT JOIN (SELECT DISTINCT ReferenceProduit AS r FROM refs) d ON c.ref_produits = d.r

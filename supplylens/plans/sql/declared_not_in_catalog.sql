-- declared_not_in_catalog: the expected result, in DuckDB SQL over views named as the tables.
WITH pages0 AS (SELECT CASE WHEN json_valid(payload) THEN payload END AS payload FROM declared_pages),
pages AS (SELECT payload FROM pages0 WHERE json_type(payload) = 'OBJECT'),
els AS (SELECT unnest(from_json(json_extract(payload, '$.data'), '["JSON"]')) AS el FROM pages
        WHERE json_type(payload, '$.data') = 'ARRAY'),
refs AS (SELECT el->>'ReferenceProduit' AS ReferenceProduit, count(*) AS entries FROM els
         WHERE el->>'ReferenceProduit' IS NOT NULL GROUP BY 1),
keys AS (SELECT DISTINCT ref_produits FROM catalog)
SELECT r.ReferenceProduit, r.entries, regexp_replace(r.ReferenceProduit, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') IN (SELECT ref_produits FROM keys) AS trimmed_match
FROM refs r WHERE r.ReferenceProduit NOT IN (SELECT ref_produits FROM keys)

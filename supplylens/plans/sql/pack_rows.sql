-- pack_rows: the expected result, in DuckDB SQL over views named as the tables.
WITH exportable AS (SELECT * FROM catalog WHERE status = 'ABSENT' AND nom_fournisseur IS NOT NULL AND (contains(lower(type_de_produit), 'tlc') OR contains(lower(type_de_produit), 'abj') OR contains(lower(type_de_produit), 'eee') OR contains(lower(type_de_produit), 'empap') OR contains(lower(type_de_produit), 'ea') OR contains(lower(type_de_produit), 'jouet') OR contains(lower(type_de_produit), 'asl'))),
codes AS (SELECT unnest(['TLC', 'ABJ', 'EEE', 'EMPAP', 'EA', 'Jouet', 'ASL']) AS code),
usable AS (SELECT code FROM codes WHERE code IN (SELECT product_type FROM template_fields) AND code IN (SELECT product_type FROM template_formats)),
fanned AS (SELECT e.*, u.code AS product_type FROM exportable e JOIN usable u ON contains(lower(e.type_de_produit), lower(u.code))),
flags AS (SELECT product_type, bool_or(field = 'TraceNumber') AS hn, bool_or(field = 'TraceType') AS ht, bool_or(field = 'Deactivated') AS hd FROM template_fields GROUP BY product_type),
numbered AS (SELECT f.*, row_number() OVER (PARTITION BY nom_fournisseur, product_type ORDER BY ref_produits) AS rn FROM fanned f),
firsts AS (SELECT * FROM numbered QUALIFY row_number() OVER (PARTITION BY nom_fournisseur, product_type, ref_produits ORDER BY rn) = 1),
packrows AS (SELECT n.*, CASE WHEN hn AND ht THEN rn END AS TraceNumber, CASE WHEN hn AND ht THEN CASE product_type WHEN 'TLC' THEN 'PRODUIT-AGEC' WHEN 'EA' THEN 'PRODUIT-Meuble' ELSE 'PRODUIT-' || product_type END END AS TraceType, CASE WHEN hd THEN 'false' END AS Deactivated FROM firsts n LEFT JOIN flags USING (product_type))
SELECT nom_fournisseur, product_type, ref_produits, TraceNumber, TraceType, Deactivated FROM packrows

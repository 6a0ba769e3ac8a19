-- fan_out_product_types: the expected result, in DuckDB SQL over views named as the tables.
WITH exportable AS (SELECT * FROM catalog WHERE status = 'ABSENT' AND nom_fournisseur IS NOT NULL AND (contains(lower(type_de_produit), 'tlc') OR contains(lower(type_de_produit), 'abj') OR contains(lower(type_de_produit), 'eee') OR contains(lower(type_de_produit), 'empap') OR contains(lower(type_de_produit), 'ea') OR contains(lower(type_de_produit), 'jouet') OR contains(lower(type_de_produit), 'asl'))),
codes AS (SELECT unnest(['TLC', 'ABJ', 'EEE', 'EMPAP', 'EA', 'Jouet', 'ASL']) AS code),
usable AS (SELECT code FROM codes WHERE code IN (SELECT product_type FROM template_fields) AND code IN (SELECT product_type FROM template_formats)),
fanned AS (SELECT e.*, u.code AS product_type FROM exportable e JOIN usable u ON contains(lower(e.type_de_produit), lower(u.code)))
SELECT ref_produits, nom_fournisseur, product_type FROM fanned

-- check_enum_domains: the expected result, in DuckDB SQL over views named as the tables.
WITH exportable AS (SELECT * FROM catalog WHERE status = 'ABSENT' AND nom_fournisseur IS NOT NULL AND (contains(lower(type_de_produit), 'tlc') OR contains(lower(type_de_produit), 'abj') OR contains(lower(type_de_produit), 'eee') OR contains(lower(type_de_produit), 'empap') OR contains(lower(type_de_produit), 'ea') OR contains(lower(type_de_produit), 'jouet') OR contains(lower(type_de_produit), 'asl'))),
codes AS (SELECT unnest(['TLC', 'ABJ', 'EEE', 'EMPAP', 'EA', 'Jouet', 'ASL']) AS code),
usable AS (SELECT code FROM codes WHERE code IN (SELECT product_type FROM template_fields) AND code IN (SELECT product_type FROM template_formats)),
fanned AS (SELECT e.*, u.code AS product_type FROM exportable e JOIN usable u ON contains(lower(e.type_de_produit), lower(u.code))),
flags AS (SELECT product_type, bool_or(field = 'TraceNumber') AS hn, bool_or(field = 'TraceType') AS ht, bool_or(field = 'Deactivated') AS hd FROM template_fields GROUP BY product_type),
numbered AS (SELECT f.*, row_number() OVER (PARTITION BY nom_fournisseur, product_type ORDER BY ref_produits) AS rn FROM fanned f),
firsts AS (SELECT * FROM numbered QUALIFY row_number() OVER (PARTITION BY nom_fournisseur, product_type, ref_produits ORDER BY rn) = 1),
packrows AS (SELECT n.*, CASE WHEN hn AND ht THEN rn END AS TraceNumber, CASE WHEN hn AND ht THEN CASE product_type WHEN 'TLC' THEN 'PRODUIT-AGEC' WHEN 'EA' THEN 'PRODUIT-Meuble' ELSE 'PRODUIT-' || product_type END END AS TraceType, CASE WHEN hd THEN 'false' END AS Deactivated FROM firsts n LEFT JOIN flags USING (product_type)),
packcells AS (SELECT nom_fournisseur, product_type, ref_produits, 'Entreprise' AS field, CAST(entreprise AS VARCHAR) AS value FROM packrows
  UNION ALL SELECT nom_fournisseur, product_type, ref_produits, 'NomProduit' AS field, CAST(nom_du_produit AS VARCHAR) AS value FROM packrows
  UNION ALL SELECT nom_fournisseur, product_type, ref_produits, 'PaysConfectionFinition' AS field, CAST(pays_de_confection_ou_finition AS VARCHAR) AS value FROM packrows
  UNION ALL SELECT nom_fournisseur, product_type, ref_produits, 'ReferenceEnseigne' AS field, CAST(ref_produits AS VARCHAR) AS value FROM packrows
  UNION ALL SELECT nom_fournisseur, product_type, ref_produits, 'Marque' AS field, CAST(node_name AS VARCHAR) AS value FROM packrows
  UNION ALL SELECT nom_fournisseur, product_type, ref_produits, 'ReferenceProduit' AS field, CAST(reference_modele_pour_fournisseur AS VARCHAR) AS value FROM packrows
  UNION ALL SELECT nom_fournisseur, product_type, ref_produits, 'URLPhotoProduit' AS field, CAST(url_photo AS VARCHAR) AS value FROM packrows
  UNION ALL SELECT nom_fournisseur, product_type, ref_produits, 'SubstancesDangereuses' AS field, CAST(presence_substances_dangereuses AS VARCHAR) AS value FROM packrows
  UNION ALL SELECT nom_fournisseur, product_type, ref_produits, 'EmballageRecyclabilite' AS field, CAST(emballage_recyclabilite AS VARCHAR) AS value FROM packrows
  UNION ALL SELECT nom_fournisseur, product_type, ref_produits, 'EmballageSubstancesDangereuses' AS field, CAST(emballage_presence_substances_dangereuses AS VARCHAR) AS value FROM packrows
  UNION ALL SELECT nom_fournisseur, product_type, ref_produits, 'Collection' AS field, CAST(collection AS VARCHAR) AS value FROM packrows
  UNION ALL SELECT nom_fournisseur, product_type, ref_produits, 'Description' AS field, CAST(description AS VARCHAR) AS value FROM packrows
  UNION ALL SELECT nom_fournisseur, product_type, ref_produits, 'Commentaires' AS field, CAST(commentaires AS VARCHAR) AS value FROM packrows
  UNION ALL SELECT nom_fournisseur, product_type, ref_produits, 'InformationsSupplementaires' AS field, CAST(informations_supplementaires_fournisseur AS VARCHAR) AS value FROM packrows
  UNION ALL SELECT nom_fournisseur, product_type, ref_produits, 'EAN' AS field, CAST(ean_uvc AS VARCHAR) AS value FROM packrows),
cells AS (SELECT * FROM packcells WHERE (product_type, field) IN (SELECT product_type, field FROM template_fields)),
enums AS (SELECT product_type, field, list_filter([v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13], lambda x: x IS NOT NULL AND x <> '') AS vals FROM template_formats WHERE field_type = 'enum')
SELECT c.nom_fournisseur, c.product_type, c.ref_produits, c.field, c.value FROM cells c JOIN enums e ON c.product_type = e.product_type AND c.field = e.field WHERE c.value IS NOT NULL AND len(e.vals) > 0 AND NOT list_contains(e.vals, c.value)

-- filter_exportable: the expected result, in DuckDB SQL over views named as the tables.
WITH exportable AS (SELECT * FROM catalog WHERE status = 'ABSENT' AND nom_fournisseur IS NOT NULL AND (contains(lower(type_de_produit), 'tlc') OR contains(lower(type_de_produit), 'abj') OR contains(lower(type_de_produit), 'eee') OR contains(lower(type_de_produit), 'empap') OR contains(lower(type_de_produit), 'ea') OR contains(lower(type_de_produit), 'jouet') OR contains(lower(type_de_produit), 'asl')))
SELECT ref_produits, nom_fournisseur, type_de_produit FROM exportable

-- merge_keep_existing: the expected result, in DuckDB SQL over views named as the tables.
-- arg_min takes the first value that is not null: the staged one, else the catalog's.
WITH versions AS (
  SELECT 1 AS age, s.* REPLACE (CASE WHEN s.ref_produits NOT IN (SELECT ref_produits FROM catalog)
                                     THEN s.type_de_produit END AS type_de_produit) FROM staged_products s
  UNION ALL BY NAME SELECT 2 AS age, * FROM catalog)
SELECT ref_produits, arg_min(COLUMNS(* EXCLUDE (age, ref_produits)), age) FROM versions GROUP BY ref_produits

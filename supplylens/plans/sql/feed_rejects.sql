-- feed_rejects: the expected result, in DuckDB SQL over views named as the tables.
SELECT DISTINCT 'fournisseur' AS kind, source_file, line_no, 'null ref_produit' AS reason FROM supplier_feed WHERE ref_produit IS NULL
UNION SELECT DISTINCT 'produit', source_file, line_no, 'null ref_produit' FROM product_feed WHERE ref_produit IS NULL

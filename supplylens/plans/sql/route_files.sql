-- route_files: the expected result, in DuckDB SQL over views named as the tables.
SELECT file_name, CASE WHEN contains(upper(file_name), 'FOURNISSEUR') THEN 'fournisseur'
                            WHEN contains(upper(file_name), 'PRODUIT') THEN 'produit' ELSE 'rejected' END AS kind FROM landed_files

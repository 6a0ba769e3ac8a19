-- supplier_feed_conflicts: the expected result, in DuckDB SQL over views named as the tables.
WITH l AS (SELECT DISTINCT ON (source_file, line_no) ref_produit, nom_fournisseur, file_modified, source_file, line_no
           FROM supplier_feed WHERE ref_produit IS NOT NULL AND nom_fournisseur IS NOT NULL)
SELECT ref_produit, count(DISTINCT nom_fournisseur) AS suppliers, count(*) AS lines,
       first(nom_fournisseur ORDER BY file_modified DESC, source_file DESC, line_no DESC) AS latest
FROM l GROUP BY ref_produit HAVING count(DISTINCT nom_fournisseur) >= 2

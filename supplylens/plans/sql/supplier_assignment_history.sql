-- supplier_assignment_history: the expected result, in DuckDB SQL over views named as the tables.
WITH l AS (SELECT DISTINCT ON (source_file, line_no) ref_produit, nom_fournisseur, file_modified, source_file, line_no
           FROM supplier_feed WHERE ref_produit IS NOT NULL),
o AS (SELECT *, lag(nom_fournisseur) OVER w AS prev, row_number() OVER w AS rn FROM l
      WINDOW w AS (PARTITION BY ref_produit ORDER BY file_modified, source_file, line_no)),
s AS (SELECT *, sum(CASE WHEN rn = 1 OR prev IS DISTINCT FROM nom_fournisseur THEN 1 ELSE 0 END)
                OVER (PARTITION BY ref_produit ORDER BY file_modified, source_file, line_no ROWS UNBOUNDED PRECEDING) AS period FROM o),
p AS (SELECT ref_produit, period, first(file_modified ORDER BY file_modified, source_file, line_no) AS valid_from,
             first(nom_fournisseur ORDER BY file_modified, source_file, line_no) AS nom_fournisseur, count(*) AS lines
      FROM s GROUP BY ref_produit, period)
SELECT ref_produit, valid_from, nom_fournisseur, lead(valid_from) OVER (PARTITION BY ref_produit ORDER BY period) AS valid_to,
       lines, lead(valid_from) OVER (PARTITION BY ref_produit ORDER BY period) IS NULL AS current
FROM p

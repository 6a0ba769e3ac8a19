-- repair_references: the expected result, in DuckDB SQL over views named as the tables.
WITH texts AS (SELECT ref_produits AS spelling FROM catalog UNION SELECT ref_produit FROM supplier_feed
               UNION SELECT ref_produit FROM product_feed),
keyed AS (SELECT spelling, CASE WHEN trim(spelling, ' ') = '' THEN spelling ELSE '#' || ltrim(trim(spelling, ' '), '0') END AS product
          FROM texts WHERE spelling IS NOT NULL),
refs AS (SELECT product, count(*) AS spellings,
                arg_max(CASE WHEN trim(spelling, ' ') = '' THEN spelling ELSE trim(spelling, ' ') END, length(trim(spelling, ' '))) AS ref
         FROM keyed GROUP BY product),
names AS (SELECT spelling, ref, spellings FROM keyed JOIN refs USING (product)),
-- One row per product: the first value of each column that is not null.
old AS (SELECT ref, arg_min(COLUMNS(c.* EXCLUDE (ref_produits)), (CASE WHEN ref_produits = ref THEN '0' ELSE '1' END) || ref_produits)
        FROM catalog c JOIN names ON ref_produits = spelling GROUP BY ref),
s AS (SELECT n.ref, f.* EXCLUDE (ref_produit, file_modified, line_no, source_file), source_file AS source_file_fournisseur
      FROM supplier_feed f JOIN names n ON f.ref_produit = n.spelling
      QUALIFY row_number() OVER (PARTITION BY n.ref ORDER BY file_modified DESC, source_file DESC, line_no DESC) = 1),
p AS (SELECT n.ref, n.ref AS ref_produit, f.* EXCLUDE (ref_produit, file_modified, line_no)
      FROM product_feed f JOIN names n ON f.ref_produit = n.spelling
      QUALIFY row_number() OVER (PARTITION BY n.ref ORDER BY file_modified DESC, source_file DESC, line_no DESC) = 1),
-- The feeds come before the catalog, but a product that it has keeps its type.
ranked AS (SELECT 0 AS source, * FROM s
           UNION ALL BY NAME SELECT 0 AS source, * REPLACE (CASE WHEN ref IN (SELECT ref FROM old) THEN NULL ELSE type_de_produit END AS type_de_produit) FROM p
           UNION ALL BY NAME SELECT 1 AS source, * FROM old),
merged AS (SELECT ref, arg_min(COLUMNS(r.* EXCLUDE (ref, source)), source) FROM ranked r GROUP BY ref)
-- The empty selection sets the order of the columns.
SELECT * FROM catalog WHERE false
UNION ALL BY NAME
SELECT m.ref AS ref_produits, CASE WHEN ref_produit IS NOT NULL THEN m.ref END AS ref_produit, * EXCLUDE (ref, ref_produit)
FROM merged m JOIN (SELECT ref, any_value(spellings) AS spellings FROM names GROUP BY ref) USING (ref)

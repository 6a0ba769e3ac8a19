-- supplier_outreach: the expected result but for contact_name, of which any fitting one is right.
WITH codes AS (SELECT unnest(['TLC', 'ABJ', 'EEE', 'EMPAP', 'EA', 'Jouet', 'ASL']) AS code),
usable AS (SELECT code FROM codes WHERE code IN (SELECT product_type FROM template_fields) AND code IN (SELECT product_type FROM template_formats)),
packed AS (SELECT c.*, u.code FROM catalog c JOIN usable u ON contains(lower(c.type_de_produit), lower(u.code))
           WHERE c.status = 'ABSENT' AND c.nom_fournisseur IS NOT NULL),
named AS (SELECT nom_fournisseur, ref_produits, code,
                 unnest([lower(trim(email_contact_1)), lower(trim(email_contact_2)), lower(trim(email_contact_3))]) AS email FROM packed),
contacts AS (SELECT * FROM named WHERE email <> ''),
silent AS (SELECT nom_fournisseur, ref_produits, code, NULL AS email FROM packed
           WHERE ref_produits NOT IN (SELECT ref_produits FROM contacts))
SELECT nom_fournisseur, email, count(DISTINCT ref_produits) AS products, string_agg(DISTINCT code, ',' ORDER BY code) AS product_types
FROM (FROM contacts UNION ALL FROM silent) GROUP BY nom_fournisseur, email

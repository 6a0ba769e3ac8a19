-- upsert_last_wins: the expected result, in DuckDB SQL over views named as the tables.
SELECT ref_produit, source_file, file_modified, line_no, nom_fournisseur, localisation, type_fournisseur, usine, nom_et_role_contact_1, localisationcontact1, email_contact_1, telephone_contact_1, langues_parlees_contact1, nom_et_role_contact_2, localisationcontact2, email_contact_2, telephone_contact_2, langues_parlees_contact2, nom_et_role_contact_3, localisationcontact3, email_contact_3, telephone_contact_3, langues_parlees_contact3 FROM (SELECT *, row_number() OVER (PARTITION BY ref_produit ORDER BY file_modified DESC, source_file DESC, line_no DESC) AS __rn FROM supplier_feed WHERE ref_produit IS NOT NULL) WHERE __rn = 1

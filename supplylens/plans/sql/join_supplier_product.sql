-- join_supplier_product: the expected result, in DuckDB SQL over views named as the tables.
WITH s AS (SELECT ref_produit, source_file, file_modified, line_no, nom_fournisseur, localisation, type_fournisseur, usine, nom_et_role_contact_1, localisationcontact1, email_contact_1, telephone_contact_1, langues_parlees_contact1, nom_et_role_contact_2, localisationcontact2, email_contact_2, telephone_contact_2, langues_parlees_contact2, nom_et_role_contact_3, localisationcontact3, email_contact_3, telephone_contact_3, langues_parlees_contact3 FROM (SELECT *, row_number() OVER (PARTITION BY ref_produit ORDER BY file_modified DESC, source_file DESC, line_no DESC) AS __rn FROM supplier_feed WHERE ref_produit IS NOT NULL) WHERE __rn = 1),
p AS (SELECT ref_produit, source_file, file_modified, line_no, row_number, colonne, entreprise, node_name, nom_du_produit, type_de_produit, url_photo, ean_uvc, inactif, code_traitement, rep_saisie, recyclabilite, incorporation_matiere_recyclee, pays_de_tissagetricotage_ou_piquage, pays_de_teintureimpression_ou_montage, pays_de_confection_ou_finition, presence_substances_dangereuses, nom_des_substances_dangereuses, presence_de_microfibres_plastiques, primes_et_penalites, emballage_recyclabilite, emballage_informations_supplementaires, emballage_incorporation_matiere_recyclee, emballage_presence_substances_dangereuses, emballage_noms_des_substances_dangereuses, collection, description, id_certif_1, id_certif_2, id_certif_3, commentaires, informations_supplementaires_fournisseur, reference_modele_pour_fournisseur FROM (SELECT *, row_number() OVER (PARTITION BY ref_produit ORDER BY file_modified DESC, source_file DESC, line_no DESC) AS __rn FROM product_feed WHERE ref_produit IS NOT NULL) WHERE __rn = 1),
j AS (SELECT coalesce(s.ref_produit, p.ref_produit) AS ref_produits, p.ref_produit AS ref_produit, s.nom_fournisseur, s.localisation, s.type_fournisseur, s.usine, s.nom_et_role_contact_1, s.localisationcontact1, s.email_contact_1, s.telephone_contact_1, s.langues_parlees_contact1, s.nom_et_role_contact_2, s.localisationcontact2, s.email_contact_2, s.telephone_contact_2, s.langues_parlees_contact2, s.nom_et_role_contact_3, s.localisationcontact3, s.email_contact_3, s.telephone_contact_3, s.langues_parlees_contact3, s.source_file AS source_file_fournisseur, p.row_number, p.colonne, p.entreprise, p.node_name, p.nom_du_produit, p.type_de_produit, p.url_photo, p.ean_uvc, p.inactif, p.code_traitement, p.rep_saisie, p.recyclabilite, p.incorporation_matiere_recyclee, p.pays_de_tissagetricotage_ou_piquage, p.pays_de_teintureimpression_ou_montage, p.pays_de_confection_ou_finition, p.presence_substances_dangereuses, p.nom_des_substances_dangereuses, p.presence_de_microfibres_plastiques, p.primes_et_penalites, p.emballage_recyclabilite, p.emballage_informations_supplementaires, p.emballage_incorporation_matiere_recyclee, p.emballage_presence_substances_dangereuses, p.emballage_noms_des_substances_dangereuses, p.collection, p.description, p.id_certif_1, p.id_certif_2, p.id_certif_3, p.commentaires, p.informations_supplementaires_fournisseur, p.reference_modele_pour_fournisseur, p.source_file AS source_file
      FROM s FULL OUTER JOIN p ON s.ref_produit = p.ref_produit)
SELECT ref_produits, ref_produit, nom_fournisseur, source_file_fournisseur, nom_du_produit, type_de_produit, source_file FROM j

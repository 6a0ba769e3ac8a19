-- refresh_catalog: the expected result, in DuckDB SQL over views named as the tables.
WITH s AS (SELECT ref_produit, source_file, file_modified, line_no, nom_fournisseur, localisation, type_fournisseur, usine, nom_et_role_contact_1, localisationcontact1, email_contact_1, telephone_contact_1, langues_parlees_contact1, nom_et_role_contact_2, localisationcontact2, email_contact_2, telephone_contact_2, langues_parlees_contact2, nom_et_role_contact_3, localisationcontact3, email_contact_3, telephone_contact_3, langues_parlees_contact3 FROM (SELECT *, row_number() OVER (PARTITION BY ref_produit ORDER BY file_modified DESC, source_file DESC, line_no DESC) AS __rn FROM supplier_feed WHERE ref_produit IS NOT NULL) WHERE __rn = 1),
p AS (SELECT ref_produit, source_file, file_modified, line_no, row_number, colonne, entreprise, node_name, nom_du_produit, type_de_produit, url_photo, ean_uvc, inactif, code_traitement, rep_saisie, recyclabilite, incorporation_matiere_recyclee, pays_de_tissagetricotage_ou_piquage, pays_de_teintureimpression_ou_montage, pays_de_confection_ou_finition, presence_substances_dangereuses, nom_des_substances_dangereuses, presence_de_microfibres_plastiques, primes_et_penalites, emballage_recyclabilite, emballage_informations_supplementaires, emballage_incorporation_matiere_recyclee, emballage_presence_substances_dangereuses, emballage_noms_des_substances_dangereuses, collection, description, id_certif_1, id_certif_2, id_certif_3, commentaires, informations_supplementaires_fournisseur, reference_modele_pour_fournisseur FROM (SELECT *, row_number() OVER (PARTITION BY ref_produit ORDER BY file_modified DESC, source_file DESC, line_no DESC) AS __rn FROM product_feed WHERE ref_produit IS NOT NULL) WHERE __rn = 1),
j AS (SELECT coalesce(s.ref_produit, p.ref_produit) AS ref_produits, p.ref_produit AS ref_produit, s.nom_fournisseur, s.localisation, s.type_fournisseur, s.usine, s.nom_et_role_contact_1, s.localisationcontact1, s.email_contact_1, s.telephone_contact_1, s.langues_parlees_contact1, s.nom_et_role_contact_2, s.localisationcontact2, s.email_contact_2, s.telephone_contact_2, s.langues_parlees_contact2, s.nom_et_role_contact_3, s.localisationcontact3, s.email_contact_3, s.telephone_contact_3, s.langues_parlees_contact3, s.source_file AS source_file_fournisseur, p.row_number, p.colonne, p.entreprise, p.node_name, p.nom_du_produit, p.type_de_produit, p.url_photo, p.ean_uvc, p.inactif, p.code_traitement, p.rep_saisie, p.recyclabilite, p.incorporation_matiere_recyclee, p.pays_de_tissagetricotage_ou_piquage, p.pays_de_teintureimpression_ou_montage, p.pays_de_confection_ou_finition, p.presence_substances_dangereuses, p.nom_des_substances_dangereuses, p.presence_de_microfibres_plastiques, p.primes_et_penalites, p.emballage_recyclabilite, p.emballage_informations_supplementaires, p.emballage_incorporation_matiere_recyclee, p.emballage_presence_substances_dangereuses, p.emballage_noms_des_substances_dangereuses, p.collection, p.description, p.id_certif_1, p.id_certif_2, p.id_certif_3, p.commentaires, p.informations_supplementaires_fournisseur, p.reference_modele_pour_fournisseur, p.source_file AS source_file
      FROM s FULL OUTER JOIN p ON s.ref_produit = p.ref_produit),
newcat AS (SELECT coalesce(c.ref_produits, j.ref_produits) AS ref_produits, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.ref_produit, c.ref_produit) ELSE j.ref_produit END AS ref_produit, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.nom_fournisseur, c.nom_fournisseur) ELSE j.nom_fournisseur END AS nom_fournisseur, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.localisation, c.localisation) ELSE j.localisation END AS localisation, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.type_fournisseur, c.type_fournisseur) ELSE j.type_fournisseur END AS type_fournisseur, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.usine, c.usine) ELSE j.usine END AS usine, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.nom_et_role_contact_1, c.nom_et_role_contact_1) ELSE j.nom_et_role_contact_1 END AS nom_et_role_contact_1, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.localisationcontact1, c.localisationcontact1) ELSE j.localisationcontact1 END AS localisationcontact1, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.email_contact_1, c.email_contact_1) ELSE j.email_contact_1 END AS email_contact_1, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.telephone_contact_1, c.telephone_contact_1) ELSE j.telephone_contact_1 END AS telephone_contact_1, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.langues_parlees_contact1, c.langues_parlees_contact1) ELSE j.langues_parlees_contact1 END AS langues_parlees_contact1, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.nom_et_role_contact_2, c.nom_et_role_contact_2) ELSE j.nom_et_role_contact_2 END AS nom_et_role_contact_2, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.localisationcontact2, c.localisationcontact2) ELSE j.localisationcontact2 END AS localisationcontact2, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.email_contact_2, c.email_contact_2) ELSE j.email_contact_2 END AS email_contact_2, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.telephone_contact_2, c.telephone_contact_2) ELSE j.telephone_contact_2 END AS telephone_contact_2, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.langues_parlees_contact2, c.langues_parlees_contact2) ELSE j.langues_parlees_contact2 END AS langues_parlees_contact2, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.nom_et_role_contact_3, c.nom_et_role_contact_3) ELSE j.nom_et_role_contact_3 END AS nom_et_role_contact_3, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.localisationcontact3, c.localisationcontact3) ELSE j.localisationcontact3 END AS localisationcontact3, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.email_contact_3, c.email_contact_3) ELSE j.email_contact_3 END AS email_contact_3, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.telephone_contact_3, c.telephone_contact_3) ELSE j.telephone_contact_3 END AS telephone_contact_3, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.langues_parlees_contact3, c.langues_parlees_contact3) ELSE j.langues_parlees_contact3 END AS langues_parlees_contact3, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.source_file_fournisseur, c.source_file_fournisseur) ELSE j.source_file_fournisseur END AS source_file_fournisseur, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.row_number, c.row_number) ELSE j.row_number END AS row_number, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.colonne, c.colonne) ELSE j.colonne END AS colonne, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.entreprise, c.entreprise) ELSE j.entreprise END AS entreprise, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.node_name, c.node_name) ELSE j.node_name END AS node_name, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.nom_du_produit, c.nom_du_produit) ELSE j.nom_du_produit END AS nom_du_produit, CASE WHEN c.ref_produits IS NOT NULL THEN c.type_de_produit ELSE j.type_de_produit END AS type_de_produit, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.url_photo, c.url_photo) ELSE j.url_photo END AS url_photo, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.ean_uvc, c.ean_uvc) ELSE j.ean_uvc END AS ean_uvc, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.inactif, c.inactif) ELSE j.inactif END AS inactif, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.code_traitement, c.code_traitement) ELSE j.code_traitement END AS code_traitement, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.rep_saisie, c.rep_saisie) ELSE j.rep_saisie END AS rep_saisie, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.recyclabilite, c.recyclabilite) ELSE j.recyclabilite END AS recyclabilite, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.incorporation_matiere_recyclee, c.incorporation_matiere_recyclee) ELSE j.incorporation_matiere_recyclee END AS incorporation_matiere_recyclee, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.pays_de_tissagetricotage_ou_piquage, c.pays_de_tissagetricotage_ou_piquage) ELSE j.pays_de_tissagetricotage_ou_piquage END AS pays_de_tissagetricotage_ou_piquage, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.pays_de_teintureimpression_ou_montage, c.pays_de_teintureimpression_ou_montage) ELSE j.pays_de_teintureimpression_ou_montage END AS pays_de_teintureimpression_ou_montage, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.pays_de_confection_ou_finition, c.pays_de_confection_ou_finition) ELSE j.pays_de_confection_ou_finition END AS pays_de_confection_ou_finition, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.presence_substances_dangereuses, c.presence_substances_dangereuses) ELSE j.presence_substances_dangereuses END AS presence_substances_dangereuses, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.nom_des_substances_dangereuses, c.nom_des_substances_dangereuses) ELSE j.nom_des_substances_dangereuses END AS nom_des_substances_dangereuses, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.presence_de_microfibres_plastiques, c.presence_de_microfibres_plastiques) ELSE j.presence_de_microfibres_plastiques END AS presence_de_microfibres_plastiques, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.primes_et_penalites, c.primes_et_penalites) ELSE j.primes_et_penalites END AS primes_et_penalites, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.emballage_recyclabilite, c.emballage_recyclabilite) ELSE j.emballage_recyclabilite END AS emballage_recyclabilite, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.emballage_informations_supplementaires, c.emballage_informations_supplementaires) ELSE j.emballage_informations_supplementaires END AS emballage_informations_supplementaires, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.emballage_incorporation_matiere_recyclee, c.emballage_incorporation_matiere_recyclee) ELSE j.emballage_incorporation_matiere_recyclee END AS emballage_incorporation_matiere_recyclee, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.emballage_presence_substances_dangereuses, c.emballage_presence_substances_dangereuses) ELSE j.emballage_presence_substances_dangereuses END AS emballage_presence_substances_dangereuses, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.emballage_noms_des_substances_dangereuses, c.emballage_noms_des_substances_dangereuses) ELSE j.emballage_noms_des_substances_dangereuses END AS emballage_noms_des_substances_dangereuses, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.collection, c.collection) ELSE j.collection END AS collection, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.description, c.description) ELSE j.description END AS description, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.id_certif_1, c.id_certif_1) ELSE j.id_certif_1 END AS id_certif_1, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.id_certif_2, c.id_certif_2) ELSE j.id_certif_2 END AS id_certif_2, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.id_certif_3, c.id_certif_3) ELSE j.id_certif_3 END AS id_certif_3, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.commentaires, c.commentaires) ELSE j.commentaires END AS commentaires, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.informations_supplementaires_fournisseur, c.informations_supplementaires_fournisseur) ELSE j.informations_supplementaires_fournisseur END AS informations_supplementaires_fournisseur, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.reference_modele_pour_fournisseur, c.reference_modele_pour_fournisseur) ELSE j.reference_modele_pour_fournisseur END AS reference_modele_pour_fournisseur, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.source_file, c.source_file) ELSE j.source_file END AS source_file, c.status AS status
      FROM catalog c FULL OUTER JOIN j ON c.ref_produits = j.ref_produits)
SELECT * FROM newcat

-- catalog_change_log: the expected result, in DuckDB SQL over views named as the tables.
WITH s AS (SELECT ref_produit, source_file, file_modified, line_no, nom_fournisseur, localisation, type_fournisseur, usine, nom_et_role_contact_1, localisationcontact1, email_contact_1, telephone_contact_1, langues_parlees_contact1, nom_et_role_contact_2, localisationcontact2, email_contact_2, telephone_contact_2, langues_parlees_contact2, nom_et_role_contact_3, localisationcontact3, email_contact_3, telephone_contact_3, langues_parlees_contact3 FROM (SELECT *, row_number() OVER (PARTITION BY ref_produit ORDER BY file_modified DESC, source_file DESC, line_no DESC) AS __rn FROM supplier_feed WHERE ref_produit IS NOT NULL) WHERE __rn = 1),
p AS (SELECT ref_produit, source_file, file_modified, line_no, row_number, colonne, entreprise, node_name, nom_du_produit, type_de_produit, url_photo, ean_uvc, inactif, code_traitement, rep_saisie, recyclabilite, incorporation_matiere_recyclee, pays_de_tissagetricotage_ou_piquage, pays_de_teintureimpression_ou_montage, pays_de_confection_ou_finition, presence_substances_dangereuses, nom_des_substances_dangereuses, presence_de_microfibres_plastiques, primes_et_penalites, emballage_recyclabilite, emballage_informations_supplementaires, emballage_incorporation_matiere_recyclee, emballage_presence_substances_dangereuses, emballage_noms_des_substances_dangereuses, collection, description, id_certif_1, id_certif_2, id_certif_3, commentaires, informations_supplementaires_fournisseur, reference_modele_pour_fournisseur FROM (SELECT *, row_number() OVER (PARTITION BY ref_produit ORDER BY file_modified DESC, source_file DESC, line_no DESC) AS __rn FROM product_feed WHERE ref_produit IS NOT NULL) WHERE __rn = 1),
j AS (SELECT coalesce(s.ref_produit, p.ref_produit) AS ref_produits, p.ref_produit AS ref_produit, s.nom_fournisseur, s.localisation, s.type_fournisseur, s.usine, s.nom_et_role_contact_1, s.localisationcontact1, s.email_contact_1, s.telephone_contact_1, s.langues_parlees_contact1, s.nom_et_role_contact_2, s.localisationcontact2, s.email_contact_2, s.telephone_contact_2, s.langues_parlees_contact2, s.nom_et_role_contact_3, s.localisationcontact3, s.email_contact_3, s.telephone_contact_3, s.langues_parlees_contact3, s.source_file AS source_file_fournisseur, p.row_number, p.colonne, p.entreprise, p.node_name, p.nom_du_produit, p.type_de_produit, p.url_photo, p.ean_uvc, p.inactif, p.code_traitement, p.rep_saisie, p.recyclabilite, p.incorporation_matiere_recyclee, p.pays_de_tissagetricotage_ou_piquage, p.pays_de_teintureimpression_ou_montage, p.pays_de_confection_ou_finition, p.presence_substances_dangereuses, p.nom_des_substances_dangereuses, p.presence_de_microfibres_plastiques, p.primes_et_penalites, p.emballage_recyclabilite, p.emballage_informations_supplementaires, p.emballage_incorporation_matiere_recyclee, p.emballage_presence_substances_dangereuses, p.emballage_noms_des_substances_dangereuses, p.collection, p.description, p.id_certif_1, p.id_certif_2, p.id_certif_3, p.commentaires, p.informations_supplementaires_fournisseur, p.reference_modele_pour_fournisseur, p.source_file AS source_file
      FROM s FULL OUTER JOIN p ON s.ref_produit = p.ref_produit),
newcat AS (SELECT coalesce(c.ref_produits, j.ref_produits) AS ref_produits, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.ref_produit, c.ref_produit) ELSE j.ref_produit END AS ref_produit, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.nom_fournisseur, c.nom_fournisseur) ELSE j.nom_fournisseur END AS nom_fournisseur, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.localisation, c.localisation) ELSE j.localisation END AS localisation, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.type_fournisseur, c.type_fournisseur) ELSE j.type_fournisseur END AS type_fournisseur, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.usine, c.usine) ELSE j.usine END AS usine, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.nom_et_role_contact_1, c.nom_et_role_contact_1) ELSE j.nom_et_role_contact_1 END AS nom_et_role_contact_1, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.localisationcontact1, c.localisationcontact1) ELSE j.localisationcontact1 END AS localisationcontact1, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.email_contact_1, c.email_contact_1) ELSE j.email_contact_1 END AS email_contact_1, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.telephone_contact_1, c.telephone_contact_1) ELSE j.telephone_contact_1 END AS telephone_contact_1, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.langues_parlees_contact1, c.langues_parlees_contact1) ELSE j.langues_parlees_contact1 END AS langues_parlees_contact1, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.nom_et_role_contact_2, c.nom_et_role_contact_2) ELSE j.nom_et_role_contact_2 END AS nom_et_role_contact_2, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.localisationcontact2, c.localisationcontact2) ELSE j.localisationcontact2 END AS localisationcontact2, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.email_contact_2, c.email_contact_2) ELSE j.email_contact_2 END AS email_contact_2, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.telephone_contact_2, c.telephone_contact_2) ELSE j.telephone_contact_2 END AS telephone_contact_2, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.langues_parlees_contact2, c.langues_parlees_contact2) ELSE j.langues_parlees_contact2 END AS langues_parlees_contact2, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.nom_et_role_contact_3, c.nom_et_role_contact_3) ELSE j.nom_et_role_contact_3 END AS nom_et_role_contact_3, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.localisationcontact3, c.localisationcontact3) ELSE j.localisationcontact3 END AS localisationcontact3, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.email_contact_3, c.email_contact_3) ELSE j.email_contact_3 END AS email_contact_3, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.telephone_contact_3, c.telephone_contact_3) ELSE j.telephone_contact_3 END AS telephone_contact_3, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.langues_parlees_contact3, c.langues_parlees_contact3) ELSE j.langues_parlees_contact3 END AS langues_parlees_contact3, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.source_file_fournisseur, c.source_file_fournisseur) ELSE j.source_file_fournisseur END AS source_file_fournisseur, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.row_number, c.row_number) ELSE j.row_number END AS row_number, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.colonne, c.colonne) ELSE j.colonne END AS colonne, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.entreprise, c.entreprise) ELSE j.entreprise END AS entreprise, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.node_name, c.node_name) ELSE j.node_name END AS node_name, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.nom_du_produit, c.nom_du_produit) ELSE j.nom_du_produit END AS nom_du_produit, CASE WHEN c.ref_produits IS NOT NULL THEN c.type_de_produit ELSE j.type_de_produit END AS type_de_produit, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.url_photo, c.url_photo) ELSE j.url_photo END AS url_photo, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.ean_uvc, c.ean_uvc) ELSE j.ean_uvc END AS ean_uvc, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.inactif, c.inactif) ELSE j.inactif END AS inactif, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.code_traitement, c.code_traitement) ELSE j.code_traitement END AS code_traitement, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.rep_saisie, c.rep_saisie) ELSE j.rep_saisie END AS rep_saisie, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.recyclabilite, c.recyclabilite) ELSE j.recyclabilite END AS recyclabilite, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.incorporation_matiere_recyclee, c.incorporation_matiere_recyclee) ELSE j.incorporation_matiere_recyclee END AS incorporation_matiere_recyclee, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.pays_de_tissagetricotage_ou_piquage, c.pays_de_tissagetricotage_ou_piquage) ELSE j.pays_de_tissagetricotage_ou_piquage END AS pays_de_tissagetricotage_ou_piquage, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.pays_de_teintureimpression_ou_montage, c.pays_de_teintureimpression_ou_montage) ELSE j.pays_de_teintureimpression_ou_montage END AS pays_de_teintureimpression_ou_montage, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.pays_de_confection_ou_finition, c.pays_de_confection_ou_finition) ELSE j.pays_de_confection_ou_finition END AS pays_de_confection_ou_finition, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.presence_substances_dangereuses, c.presence_substances_dangereuses) ELSE j.presence_substances_dangereuses END AS presence_substances_dangereuses, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.nom_des_substances_dangereuses, c.nom_des_substances_dangereuses) ELSE j.nom_des_substances_dangereuses END AS nom_des_substances_dangereuses, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.presence_de_microfibres_plastiques, c.presence_de_microfibres_plastiques) ELSE j.presence_de_microfibres_plastiques END AS presence_de_microfibres_plastiques, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.primes_et_penalites, c.primes_et_penalites) ELSE j.primes_et_penalites END AS primes_et_penalites, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.emballage_recyclabilite, c.emballage_recyclabilite) ELSE j.emballage_recyclabilite END AS emballage_recyclabilite, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.emballage_informations_supplementaires, c.emballage_informations_supplementaires) ELSE j.emballage_informations_supplementaires END AS emballage_informations_supplementaires, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.emballage_incorporation_matiere_recyclee, c.emballage_incorporation_matiere_recyclee) ELSE j.emballage_incorporation_matiere_recyclee END AS emballage_incorporation_matiere_recyclee, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.emballage_presence_substances_dangereuses, c.emballage_presence_substances_dangereuses) ELSE j.emballage_presence_substances_dangereuses END AS emballage_presence_substances_dangereuses, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.emballage_noms_des_substances_dangereuses, c.emballage_noms_des_substances_dangereuses) ELSE j.emballage_noms_des_substances_dangereuses END AS emballage_noms_des_substances_dangereuses, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.collection, c.collection) ELSE j.collection END AS collection, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.description, c.description) ELSE j.description END AS description, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.id_certif_1, c.id_certif_1) ELSE j.id_certif_1 END AS id_certif_1, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.id_certif_2, c.id_certif_2) ELSE j.id_certif_2 END AS id_certif_2, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.id_certif_3, c.id_certif_3) ELSE j.id_certif_3 END AS id_certif_3, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.commentaires, c.commentaires) ELSE j.commentaires END AS commentaires, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.informations_supplementaires_fournisseur, c.informations_supplementaires_fournisseur) ELSE j.informations_supplementaires_fournisseur END AS informations_supplementaires_fournisseur, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.reference_modele_pour_fournisseur, c.reference_modele_pour_fournisseur) ELSE j.reference_modele_pour_fournisseur END AS reference_modele_pour_fournisseur, CASE WHEN c.ref_produits IS NOT NULL THEN coalesce(j.source_file, c.source_file) ELSE j.source_file END AS source_file, c.status AS status
      FROM catalog c FULL OUTER JOIN j ON c.ref_produits = j.ref_produits)
SELECT n.ref_produits, 'insert' AS change, CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM newcat n WHERE n.ref_produits NOT IN (SELECT ref_produits FROM catalog)
UNION ALL SELECT n.ref_produits, 'update', 'ref_produit', o.ref_produit, n.ref_produit FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.ref_produit IS DISTINCT FROM n.ref_produit
UNION ALL SELECT n.ref_produits, 'update', 'nom_fournisseur', o.nom_fournisseur, n.nom_fournisseur FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.nom_fournisseur IS DISTINCT FROM n.nom_fournisseur
UNION ALL SELECT n.ref_produits, 'update', 'localisation', o.localisation, n.localisation FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.localisation IS DISTINCT FROM n.localisation
UNION ALL SELECT n.ref_produits, 'update', 'type_fournisseur', o.type_fournisseur, n.type_fournisseur FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.type_fournisseur IS DISTINCT FROM n.type_fournisseur
UNION ALL SELECT n.ref_produits, 'update', 'usine', o.usine, n.usine FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.usine IS DISTINCT FROM n.usine
UNION ALL SELECT n.ref_produits, 'update', 'nom_et_role_contact_1', o.nom_et_role_contact_1, n.nom_et_role_contact_1 FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.nom_et_role_contact_1 IS DISTINCT FROM n.nom_et_role_contact_1
UNION ALL SELECT n.ref_produits, 'update', 'localisationcontact1', o.localisationcontact1, n.localisationcontact1 FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.localisationcontact1 IS DISTINCT FROM n.localisationcontact1
UNION ALL SELECT n.ref_produits, 'update', 'email_contact_1', o.email_contact_1, n.email_contact_1 FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.email_contact_1 IS DISTINCT FROM n.email_contact_1
UNION ALL SELECT n.ref_produits, 'update', 'telephone_contact_1', o.telephone_contact_1, n.telephone_contact_1 FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.telephone_contact_1 IS DISTINCT FROM n.telephone_contact_1
UNION ALL SELECT n.ref_produits, 'update', 'langues_parlees_contact1', o.langues_parlees_contact1, n.langues_parlees_contact1 FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.langues_parlees_contact1 IS DISTINCT FROM n.langues_parlees_contact1
UNION ALL SELECT n.ref_produits, 'update', 'nom_et_role_contact_2', o.nom_et_role_contact_2, n.nom_et_role_contact_2 FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.nom_et_role_contact_2 IS DISTINCT FROM n.nom_et_role_contact_2
UNION ALL SELECT n.ref_produits, 'update', 'localisationcontact2', o.localisationcontact2, n.localisationcontact2 FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.localisationcontact2 IS DISTINCT FROM n.localisationcontact2
UNION ALL SELECT n.ref_produits, 'update', 'email_contact_2', o.email_contact_2, n.email_contact_2 FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.email_contact_2 IS DISTINCT FROM n.email_contact_2
UNION ALL SELECT n.ref_produits, 'update', 'telephone_contact_2', o.telephone_contact_2, n.telephone_contact_2 FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.telephone_contact_2 IS DISTINCT FROM n.telephone_contact_2
UNION ALL SELECT n.ref_produits, 'update', 'langues_parlees_contact2', o.langues_parlees_contact2, n.langues_parlees_contact2 FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.langues_parlees_contact2 IS DISTINCT FROM n.langues_parlees_contact2
UNION ALL SELECT n.ref_produits, 'update', 'nom_et_role_contact_3', o.nom_et_role_contact_3, n.nom_et_role_contact_3 FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.nom_et_role_contact_3 IS DISTINCT FROM n.nom_et_role_contact_3
UNION ALL SELECT n.ref_produits, 'update', 'localisationcontact3', o.localisationcontact3, n.localisationcontact3 FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.localisationcontact3 IS DISTINCT FROM n.localisationcontact3
UNION ALL SELECT n.ref_produits, 'update', 'email_contact_3', o.email_contact_3, n.email_contact_3 FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.email_contact_3 IS DISTINCT FROM n.email_contact_3
UNION ALL SELECT n.ref_produits, 'update', 'telephone_contact_3', o.telephone_contact_3, n.telephone_contact_3 FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.telephone_contact_3 IS DISTINCT FROM n.telephone_contact_3
UNION ALL SELECT n.ref_produits, 'update', 'langues_parlees_contact3', o.langues_parlees_contact3, n.langues_parlees_contact3 FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.langues_parlees_contact3 IS DISTINCT FROM n.langues_parlees_contact3
UNION ALL SELECT n.ref_produits, 'update', 'source_file_fournisseur', o.source_file_fournisseur, n.source_file_fournisseur FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.source_file_fournisseur IS DISTINCT FROM n.source_file_fournisseur
UNION ALL SELECT n.ref_produits, 'update', 'row_number', o.row_number, n.row_number FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.row_number IS DISTINCT FROM n.row_number
UNION ALL SELECT n.ref_produits, 'update', 'colonne', o.colonne, n.colonne FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.colonne IS DISTINCT FROM n.colonne
UNION ALL SELECT n.ref_produits, 'update', 'entreprise', o.entreprise, n.entreprise FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.entreprise IS DISTINCT FROM n.entreprise
UNION ALL SELECT n.ref_produits, 'update', 'node_name', o.node_name, n.node_name FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.node_name IS DISTINCT FROM n.node_name
UNION ALL SELECT n.ref_produits, 'update', 'nom_du_produit', o.nom_du_produit, n.nom_du_produit FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.nom_du_produit IS DISTINCT FROM n.nom_du_produit
UNION ALL SELECT n.ref_produits, 'update', 'type_de_produit', o.type_de_produit, n.type_de_produit FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.type_de_produit IS DISTINCT FROM n.type_de_produit
UNION ALL SELECT n.ref_produits, 'update', 'url_photo', o.url_photo, n.url_photo FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.url_photo IS DISTINCT FROM n.url_photo
UNION ALL SELECT n.ref_produits, 'update', 'ean_uvc', o.ean_uvc, n.ean_uvc FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.ean_uvc IS DISTINCT FROM n.ean_uvc
UNION ALL SELECT n.ref_produits, 'update', 'inactif', o.inactif, n.inactif FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.inactif IS DISTINCT FROM n.inactif
UNION ALL SELECT n.ref_produits, 'update', 'code_traitement', o.code_traitement, n.code_traitement FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.code_traitement IS DISTINCT FROM n.code_traitement
UNION ALL SELECT n.ref_produits, 'update', 'rep_saisie', o.rep_saisie, n.rep_saisie FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.rep_saisie IS DISTINCT FROM n.rep_saisie
UNION ALL SELECT n.ref_produits, 'update', 'recyclabilite', o.recyclabilite, n.recyclabilite FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.recyclabilite IS DISTINCT FROM n.recyclabilite
UNION ALL SELECT n.ref_produits, 'update', 'incorporation_matiere_recyclee', o.incorporation_matiere_recyclee, n.incorporation_matiere_recyclee FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.incorporation_matiere_recyclee IS DISTINCT FROM n.incorporation_matiere_recyclee
UNION ALL SELECT n.ref_produits, 'update', 'pays_de_tissagetricotage_ou_piquage', o.pays_de_tissagetricotage_ou_piquage, n.pays_de_tissagetricotage_ou_piquage FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.pays_de_tissagetricotage_ou_piquage IS DISTINCT FROM n.pays_de_tissagetricotage_ou_piquage
UNION ALL SELECT n.ref_produits, 'update', 'pays_de_teintureimpression_ou_montage', o.pays_de_teintureimpression_ou_montage, n.pays_de_teintureimpression_ou_montage FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.pays_de_teintureimpression_ou_montage IS DISTINCT FROM n.pays_de_teintureimpression_ou_montage
UNION ALL SELECT n.ref_produits, 'update', 'pays_de_confection_ou_finition', o.pays_de_confection_ou_finition, n.pays_de_confection_ou_finition FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.pays_de_confection_ou_finition IS DISTINCT FROM n.pays_de_confection_ou_finition
UNION ALL SELECT n.ref_produits, 'update', 'presence_substances_dangereuses', o.presence_substances_dangereuses, n.presence_substances_dangereuses FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.presence_substances_dangereuses IS DISTINCT FROM n.presence_substances_dangereuses
UNION ALL SELECT n.ref_produits, 'update', 'nom_des_substances_dangereuses', o.nom_des_substances_dangereuses, n.nom_des_substances_dangereuses FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.nom_des_substances_dangereuses IS DISTINCT FROM n.nom_des_substances_dangereuses
UNION ALL SELECT n.ref_produits, 'update', 'presence_de_microfibres_plastiques', o.presence_de_microfibres_plastiques, n.presence_de_microfibres_plastiques FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.presence_de_microfibres_plastiques IS DISTINCT FROM n.presence_de_microfibres_plastiques
UNION ALL SELECT n.ref_produits, 'update', 'primes_et_penalites', o.primes_et_penalites, n.primes_et_penalites FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.primes_et_penalites IS DISTINCT FROM n.primes_et_penalites
UNION ALL SELECT n.ref_produits, 'update', 'emballage_recyclabilite', o.emballage_recyclabilite, n.emballage_recyclabilite FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.emballage_recyclabilite IS DISTINCT FROM n.emballage_recyclabilite
UNION ALL SELECT n.ref_produits, 'update', 'emballage_informations_supplementaires', o.emballage_informations_supplementaires, n.emballage_informations_supplementaires FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.emballage_informations_supplementaires IS DISTINCT FROM n.emballage_informations_supplementaires
UNION ALL SELECT n.ref_produits, 'update', 'emballage_incorporation_matiere_recyclee', o.emballage_incorporation_matiere_recyclee, n.emballage_incorporation_matiere_recyclee FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.emballage_incorporation_matiere_recyclee IS DISTINCT FROM n.emballage_incorporation_matiere_recyclee
UNION ALL SELECT n.ref_produits, 'update', 'emballage_presence_substances_dangereuses', o.emballage_presence_substances_dangereuses, n.emballage_presence_substances_dangereuses FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.emballage_presence_substances_dangereuses IS DISTINCT FROM n.emballage_presence_substances_dangereuses
UNION ALL SELECT n.ref_produits, 'update', 'emballage_noms_des_substances_dangereuses', o.emballage_noms_des_substances_dangereuses, n.emballage_noms_des_substances_dangereuses FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.emballage_noms_des_substances_dangereuses IS DISTINCT FROM n.emballage_noms_des_substances_dangereuses
UNION ALL SELECT n.ref_produits, 'update', 'collection', o.collection, n.collection FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.collection IS DISTINCT FROM n.collection
UNION ALL SELECT n.ref_produits, 'update', 'description', o.description, n.description FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.description IS DISTINCT FROM n.description
UNION ALL SELECT n.ref_produits, 'update', 'id_certif_1', o.id_certif_1, n.id_certif_1 FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.id_certif_1 IS DISTINCT FROM n.id_certif_1
UNION ALL SELECT n.ref_produits, 'update', 'id_certif_2', o.id_certif_2, n.id_certif_2 FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.id_certif_2 IS DISTINCT FROM n.id_certif_2
UNION ALL SELECT n.ref_produits, 'update', 'id_certif_3', o.id_certif_3, n.id_certif_3 FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.id_certif_3 IS DISTINCT FROM n.id_certif_3
UNION ALL SELECT n.ref_produits, 'update', 'commentaires', o.commentaires, n.commentaires FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.commentaires IS DISTINCT FROM n.commentaires
UNION ALL SELECT n.ref_produits, 'update', 'informations_supplementaires_fournisseur', o.informations_supplementaires_fournisseur, n.informations_supplementaires_fournisseur FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.informations_supplementaires_fournisseur IS DISTINCT FROM n.informations_supplementaires_fournisseur
UNION ALL SELECT n.ref_produits, 'update', 'reference_modele_pour_fournisseur', o.reference_modele_pour_fournisseur, n.reference_modele_pour_fournisseur FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.reference_modele_pour_fournisseur IS DISTINCT FROM n.reference_modele_pour_fournisseur
UNION ALL SELECT n.ref_produits, 'update', 'source_file', o.source_file, n.source_file FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.source_file IS DISTINCT FROM n.source_file
UNION ALL SELECT n.ref_produits, 'update', 'status', o.status, n.status FROM newcat n JOIN catalog o ON n.ref_produits = o.ref_produits WHERE o.status IS DISTINCT FROM n.status

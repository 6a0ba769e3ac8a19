-- detect_mojibake: the expected result, in DuckDB SQL over views named as the tables.
WITH l AS (SELECT DISTINCT ON (source_file, line_no) * FROM product_feed),
b AS (SELECT source_file, (CASE WHEN contains(ref_produit, 'Ã') OR contains(ref_produit, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(row_number, 'Ã') OR contains(row_number, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(colonne, 'Ã') OR contains(colonne, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(entreprise, 'Ã') OR contains(entreprise, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(node_name, 'Ã') OR contains(node_name, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(nom_du_produit, 'Ã') OR contains(nom_du_produit, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(type_de_produit, 'Ã') OR contains(type_de_produit, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(url_photo, 'Ã') OR contains(url_photo, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(ean_uvc, 'Ã') OR contains(ean_uvc, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(inactif, 'Ã') OR contains(inactif, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(code_traitement, 'Ã') OR contains(code_traitement, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(rep_saisie, 'Ã') OR contains(rep_saisie, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(recyclabilite, 'Ã') OR contains(recyclabilite, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(incorporation_matiere_recyclee, 'Ã') OR contains(incorporation_matiere_recyclee, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(pays_de_tissagetricotage_ou_piquage, 'Ã') OR contains(pays_de_tissagetricotage_ou_piquage, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(pays_de_teintureimpression_ou_montage, 'Ã') OR contains(pays_de_teintureimpression_ou_montage, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(pays_de_confection_ou_finition, 'Ã') OR contains(pays_de_confection_ou_finition, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(presence_substances_dangereuses, 'Ã') OR contains(presence_substances_dangereuses, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(nom_des_substances_dangereuses, 'Ã') OR contains(nom_des_substances_dangereuses, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(presence_de_microfibres_plastiques, 'Ã') OR contains(presence_de_microfibres_plastiques, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(primes_et_penalites, 'Ã') OR contains(primes_et_penalites, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(emballage_recyclabilite, 'Ã') OR contains(emballage_recyclabilite, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(emballage_informations_supplementaires, 'Ã') OR contains(emballage_informations_supplementaires, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(emballage_incorporation_matiere_recyclee, 'Ã') OR contains(emballage_incorporation_matiere_recyclee, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(emballage_presence_substances_dangereuses, 'Ã') OR contains(emballage_presence_substances_dangereuses, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(emballage_noms_des_substances_dangereuses, 'Ã') OR contains(emballage_noms_des_substances_dangereuses, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(collection, 'Ã') OR contains(collection, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(description, 'Ã') OR contains(description, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(id_certif_1, 'Ã') OR contains(id_certif_1, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(id_certif_2, 'Ã') OR contains(id_certif_2, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(id_certif_3, 'Ã') OR contains(id_certif_3, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(commentaires, 'Ã') OR contains(commentaires, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(informations_supplementaires_fournisseur, 'Ã') OR contains(informations_supplementaires_fournisseur, chr(65533)) THEN 1 ELSE 0 END) + (CASE WHEN contains(reference_modele_pour_fournisseur, 'Ã') OR contains(reference_modele_pour_fournisseur, chr(65533)) THEN 1 ELSE 0 END) AS bad FROM l)
SELECT source_file, sum(bad) > 0 AS malformed, CAST(sum(bad) AS BIGINT) AS bad_cells FROM b GROUP BY source_file

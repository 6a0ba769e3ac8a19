-- upsert_product_feed: the expected result, in DuckDB SQL over views named as the tables.
SELECT ref_produit, source_file, file_modified, line_no, row_number, colonne, entreprise, node_name, nom_du_produit, type_de_produit, url_photo, ean_uvc, inactif, code_traitement, rep_saisie, recyclabilite, incorporation_matiere_recyclee, pays_de_tissagetricotage_ou_piquage, pays_de_teintureimpression_ou_montage, pays_de_confection_ou_finition, presence_substances_dangereuses, nom_des_substances_dangereuses, presence_de_microfibres_plastiques, primes_et_penalites, emballage_recyclabilite, emballage_informations_supplementaires, emballage_incorporation_matiere_recyclee, emballage_presence_substances_dangereuses, emballage_noms_des_substances_dangereuses, collection, description, id_certif_1, id_certif_2, id_certif_3, commentaires, informations_supplementaires_fournisseur, reference_modele_pour_fournisseur FROM (SELECT *, row_number() OVER (PARTITION BY ref_produit ORDER BY file_modified DESC, source_file DESC, line_no DESC) AS __rn FROM product_feed WHERE ref_produit IS NOT NULL) WHERE __rn = 1

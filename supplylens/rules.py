"""Business rules and column lists shared by the jobs.

Every value here is a default: operators take them as parameters, so a
deployment can change a rule without touching the job code.
"""

from __future__ import annotations

# --- Error-log columns (names as stored in the error_log table) -------------
LOG_FILE = "log_file"
LINE_NO = "line_no"
LINE_KEY = (LOG_FILE, LINE_NO)
TRACE_ID = "trace_id"
TRACE_TYPE = "trace_type"
TRACE_NUMBER = "trace_number"
MANUFACTURER = "manufacturer"
CREATED_AT = "created_at"
ERROR_CODE = "error_code"
ERROR_MESSAGE = "error_message"
LOT_NUMBER = "c_lot_number"

# Helper columns that quality-trace records do not carry.
TECHNICAL_COLUMNS = (
    "hours_since_error", "business_name", "created_at", "error_code",
    "formatted_supplier", "c_preceding_event_number_rnm01_first_part",
    "c_preceding_event_number_rnm01_second_part", "c_formatted_preceding_article_supplier",
)

# Header of a raw error export -> error-log column, in table order.
EXPORT_COLUMNS = (
    ("traceId", TRACE_ID), ("TraceType", TRACE_TYPE), ("TraceNumber", TRACE_NUMBER),
    ("Manufacturer", MANUFACTURER), ("createdAt", CREATED_AT), ("_ErrorCode", ERROR_CODE),
    ("_ErrorMessage", ERROR_MESSAGE), ("hours_since_error", "hours_since_error"),
    ("businessName", "business_name"), ("formatted_supplier", "formatted_supplier"),
)
COMPONENT_PREFIX = "C."
# Component columns that quality-trace records do not carry.
TECHNICAL_COMPONENTS = (
    "C.preceding_event_number_rnm01_first_part", "C.preceding_event_number_rnm01_second_part",
    "C.formatted_preceding_article_supplier",
)

# Columns ignored when deciding that two error lines are duplicates.
DUPLICATE_IGNORED_COLUMNS = (LOG_FILE, LINE_NO, TRACE_NUMBER, ERROR_CODE, ERROR_MESSAGE)

# --- Message normalization --------------------------------------------------
# Applied in this order, on every occurrence, exactly once.
PERFECT_DUPLICATE_FROM = "Duplicate with"
PERFECT_DUPLICATE_TO = "Perfect Duplicate with"
LOGICAL_DUPLICATE_PATTERN = r"Duplicate value of field .*?(TR_)"
LOGICAL_DUPLICATE_REPLACEMENT = "Logical Duplicate with $1"

# Report sections by ErrorType prefix (case-sensitive).
SECTION_PREFIXES = (
    ("logical", "Logical Duplicate with"),
    ("perfect", "Perfect Duplicate with"),
    ("missing", "Missing relationship"),
)

# Data-quality types: (ErrorType contains, label); the last matching rule wins.
QUALITY_TYPE_DEFAULT = "not defined"
QUALITY_TYPE_RULES = (
    ("Duplicate", "Duplicates"),
    ("PRODUCTION->trace", "rec_no_prod"),
    ("trace ->MATERIAL-RECEPTION", "mat-rec_not-found"),
    ("trace ->PRODUCTION", "no_prod_in_prod"),
    ("PAIRING->trace", "no_prod_in_pairing"),
)

# KPI labels.
KPI_MISSING_MARKER = "Missing"
KPI_MISSING = "Missing Relationship"
KPI_DUPLICATE = "Duplicate"
KPI_TRACE_TYPE = "KPI-MONITORING"
KPI_DEACTIVATED = "False"
QUALITY_TRACE_PREFIX = "DATA-QUALITY-"
QUALITY_ERROR_STATUS = "on going"

# --- Missing-link extraction (Java regex; (?U) makes \w, \b and \s Unicode) --
EDGE_PATTERN = r"(?U)(\b\w+(?:-\w+)?->\w+(?:-\w+)?) \(([^)]+)\)"
ENTITY_PATTERN = r"(?U)\b([A-Z]+(?:-[A-Z]+)*)\b"
LOT_NAME_PATTERNS = (
    r"(?U)\b([a-zA-Z]*Number[a-zA-Z]*)\b",
    r"(?U)\b([a-zA-Z]*Code[a-zA-Z]*)\b",
)
LOT_VALUE_PATTERNS = (
    r"(?U)\b\w*Number\w*\s*:\s*([^\s\)]+)",
    r"(?U)\b\w*Code\w*\s*:\s*([^\s\)]+)",
)
CELL_SEPARATOR = ",\n"

# --- French explanations ------------------------------------------------------
# Downstream edges whose sentence reads "dont un".
FR_DOWNSTREAM_WITH_ARTICLE = ("BRASSERIE-OF->trace", "MALTERIE-OF->trace", "MALTERIE-EXP->trace")
FR_UPSTREAM_MARKER = "trace->"

# Field renames inside a detail, by the line's trace type.  Each rule is
# (trace type, guard on the entry text or None for always, replacements);
# rules and their replacements run top to bottom on the running result.
# A trailing space in a replacement is part of the output.
FR_FIELD_RULES = (
    ("BRASSERIE-COND", None, (("NumeroLotProductionSource", "NumeroLotProduction"),)),
    ("BRASSERIE-OF", "trace->BRASSERIE-REC", (("C.NumeroLotSource", "NumeroLotReception "),)),
    ("BRASSERIE-OF", "trace->BRASSERIE-OF", (("C.NumeroLotSource", "NumeroLotProduction"),)),
    ("BRASSERIE-OF", "BRASSERIE-COND->trace", (("NumeroLotProduction", "NumeroLotProductionSource "),)),
    ("BRASSERIE-OF", "BRASSERIE-OF->trace", (("NumeroLotProduction", "C.NumeroLotSource"),)),
    ("BRASSERIE-REC", "trace->MALTERIE-EXP", (("BonLivraison", "NumeroBL"),)),
    ("BRASSERIE-REC", "BRASSERIE-OF->trace", (("NumeroLotReception", "C.NumeroLotSource"),)),
    ("MALTERIE-EXP", "trace->MALTERIE-OF", (("C.PredecesseurCelluleOrigine", "CelluleDestination"),
                                            ("C.Predecesseur", ""))),
    ("MALTERIE-EXP", "BRASSERIE-REC->trace", (("NumeroBL", "BonLivraison"),)),
    ("MALTERIE-OF", "trace->", (("C.PredecesseurCelluleOrigine", "CelluleDestination"),
                                ("C.Predecesseur", ""))),
    ("MALTERIE-OF", "->trace", (("TypeFlux", "C.PredecesseurTypeFlux"),
                                ("NumeroFlux", "C.PredecesseurNumeroFlux"),
                                ("CelluleDestination", "C.PredecesseurCelluleOrigine"))),
    ("MALTERIE-REC", "MALTERIE-OF->trace", (("TypeFlux", "C.PredecesseurTypeFlux"),
                                            ("NumeroFlux", "C.PredecesseurNumeroFlux"),
                                            ("CelluleDestination", "C.PredecesseurCelluleOrigine"))),
)

# --- Feeds and catalog --------------------------------------------------------
REF = "ref_produit"
CATALOG_KEY = "ref_produits"
SUPPLIER = "nom_fournisseur"
FEED_ORDER = ("file_modified", "source_file", "line_no")
FEED_META = ("source_file", "file_modified", "line_no")

SUPPLIER_ATTRIBUTES = (
    "nom_fournisseur", "localisation", "type_fournisseur", "usine",
    "nom_et_role_contact_1", "localisationcontact1", "email_contact_1", "telephone_contact_1",
    "langues_parlees_contact1",
    "nom_et_role_contact_2", "localisationcontact2", "email_contact_2", "telephone_contact_2",
    "langues_parlees_contact2",
    "nom_et_role_contact_3", "localisationcontact3", "email_contact_3", "telephone_contact_3",
    "langues_parlees_contact3",
)
PRODUCT_ATTRIBUTES = (
    "row_number", "colonne", "entreprise", "node_name", "nom_du_produit", "type_de_produit",
    "url_photo", "ean_uvc", "inactif", "code_traitement", "rep_saisie", "recyclabilite",
    "incorporation_matiere_recyclee", "pays_de_tissagetricotage_ou_piquage",
    "pays_de_teintureimpression_ou_montage", "pays_de_confection_ou_finition",
    "presence_substances_dangereuses", "nom_des_substances_dangereuses",
    "presence_de_microfibres_plastiques", "primes_et_penalites", "emballage_recyclabilite",
    "emballage_informations_supplementaires", "emballage_incorporation_matiere_recyclee",
    "emballage_presence_substances_dangereuses", "emballage_noms_des_substances_dangereuses",
    "collection", "description", "id_certif_1", "id_certif_2", "id_certif_3", "commentaires",
    "informations_supplementaires_fournisseur", "reference_modele_pour_fournisseur",
)
CATALOG_COLUMNS = (
    (CATALOG_KEY, REF) + SUPPLIER_ATTRIBUTES + ("source_file_fournisseur",)
    + PRODUCT_ATTRIBUTES + ("source_file", "status")
)
# Catalog columns a refresh never updates on an existing product.
CATALOG_INSERT_ONLY = ("type_de_produit", "status")

STATUS_PRESENT = "PRESENT"
STATUS_ABSENT = "ABSENT"

# Feed kinds, by the upper-cased file name, first match wins.
FEED_KINDS = (("fournisseur", "FOURNISSEUR"), ("produit", "PRODUIT"))
REJECTED_KIND = "rejected"
FEED_WIDTH = {"fournisseur": 19, "produit": 33}
FEED_ATTRIBUTES = {"fournisseur": SUPPLIER_ATTRIBUTES, "produit": PRODUCT_ATTRIBUTES}
# Header of a feed file -> column, where their letters and digits differ.
HEADER_ALIASES = {"column": "colonne"}
# Mojibake markers: a UTF-8 text read as cp1252, or an undecodable byte.
MOJIBAKE_CHARS = ("Ã", "�")

# --- Supplier packs -----------------------------------------------------------
PACK_TYPE_CODES = ("TLC", "ABJ", "EEE", "EMPAP", "EA", "Jouet", "ASL")
PACK_TRACE_TYPES = {"TLC": "PRODUIT-AGEC", "EA": "PRODUIT-Meuble"}
PACK_TRACE_PREFIX = "PRODUIT-"
PACK_DEACTIVATED = "false"
# Catalog column -> template field.
PACK_FIELD_MAPPING = (
    ("entreprise", "Entreprise"),
    ("nom_du_produit", "NomProduit"),
    ("pays_de_confection_ou_finition", "PaysConfectionFinition"),
    ("ref_produits", "ReferenceEnseigne"),
    ("node_name", "Marque"),
    ("reference_modele_pour_fournisseur", "ReferenceProduit"),
    ("url_photo", "URLPhotoProduit"),
    ("presence_substances_dangereuses", "SubstancesDangereuses"),
    ("emballage_recyclabilite", "EmballageRecyclabilite"),
    ("emballage_presence_substances_dangereuses", "EmballageSubstancesDangereuses"),
    ("collection", "Collection"),
    ("description", "Description"),
    ("commentaires", "Commentaires"),
    ("informations_supplementaires_fournisseur", "InformationsSupplementaires"),
    ("ean_uvc", "EAN"),
)
ENUM_VALUE_COLUMNS = tuple(f"v{i}" for i in range(1, 14))

"""Supplier packs: pre-filled template tables for undeclared products.

One plan covers every supplier: filter the absent catalog products, fan
each out to every pack type its product type names, number rows per pack,
stamp them and map catalog columns onto template fields.  There is no loop
over suppliers; a pack is a group (nom_fournisseur, product_type), numbered
with the skew-safe numbering of ``ordering`` so a very large supplier's
pack is spread over many tasks.

Template tables are tiny (a handful of types times their fields).  Joins
to per-type template facts are restricted to the known type codes, which
bounds them to a few rows and makes their broadcast safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens import rules
from supplylens.operators.ordering import number_within_groups

PACK_KEYS = [rules.SUPPLIER, "product_type"]


def scan_absent_products(catalog: DataFrame) -> DataFrame:
    """Catalog rows whose status is exactly ABSENT, all columns unchanged."""
    return catalog.where(F.col("status") == rules.STATUS_ABSENT)


def _type_matches(type_col: Column, codes: Sequence[str]) -> Column:
    lower = F.lower(type_col)
    out = F.lit(False)
    for code in codes:
        out = out | lower.contains(code.lower())
    return out


def exportable_products(catalog: DataFrame, codes: Sequence[str] = rules.PACK_TYPE_CODES) -> DataFrame:
    """Absent products with a supplier and a product type naming a pack code."""
    absent = scan_absent_products(catalog)
    return absent.where(F.col(rules.SUPPLIER).isNotNull()
                        & F.coalesce(_type_matches(F.col("type_de_produit"), codes), F.lit(False)))


def usable_types(fields: DataFrame, formats: DataFrame,
                 codes: Sequence[str] = rules.PACK_TYPE_CODES) -> DataFrame:
    """Pack codes with both a header and a format sheet (at most len(codes) rows)."""
    f = fields.where(F.col("product_type").isin(*codes)).select("product_type").distinct()
    g = formats.where(F.col("product_type").isin(*codes)).select("product_type").distinct()
    return f.join(g, "product_type", "left_semi")


def fan_out_product_types(products: DataFrame, fields: DataFrame, formats: DataFrame,
                          codes: Sequence[str] = rules.PACK_TYPE_CODES) -> DataFrame:
    """Each product once per usable pack code found in its product type (any case)."""
    code_array = F.array(*[F.lit(c) for c in codes])
    matched = F.filter(code_array,
                       lambda c: F.lower(F.col("type_de_produit")).contains(F.lower(c)))
    exploded = products.withColumn("product_type", F.explode(matched))
    usable = usable_types(fields, formats, codes)
    return exploded.join(F.broadcast(usable), "product_type", "left_semi")


def template_flags(fields: DataFrame, codes: Sequence[str] = rules.PACK_TYPE_CODES) -> DataFrame:
    """Per pack code: does its template have TraceNumber, TraceType, Deactivated."""
    f = fields.where(F.col("product_type").isin(*codes))
    return f.groupBy("product_type").agg(
        F.max((F.col("field") == "TraceNumber").cast("int")).alias("__has_number"),
        F.max((F.col("field") == "TraceType").cast("int")).alias("__has_type"),
        F.max((F.col("field") == "Deactivated").cast("int")).alias("__has_deactivated"))


def pack_trace_type(code: Column) -> Column:
    out = F.concat(F.lit(rules.PACK_TRACE_PREFIX), code)
    for c, label in rules.PACK_TRACE_TYPES.items():
        out = F.when(code == c, F.lit(label)).otherwise(out)
    return out


def pack_rows(catalog: DataFrame, fields: DataFrame, formats: DataFrame,
              carry: Sequence[str] = ()) -> DataFrame:
    """Rows of every pack, numbered, stamped, one row per (pack, reference).

    ``carry`` names extra catalog columns to keep (for the field mapping).
    Numbering runs before the per-pack de-duplication, as the numbers are
    assigned in reference order and repeats keep their first number.
    """
    products = exportable_products(catalog)
    fanned = fan_out_product_types(products, fields, formats)
    keep = [rules.CATALOG_KEY, *[c for c in carry if c != rules.CATALOG_KEY]]
    base = fanned.select(*PACK_KEYS, *keep,
                         F.xxhash64(*keep).alias("__tie"))
    numbered = number_within_groups(base, PACK_KEYS, [rules.CATALOG_KEY, "__tie"], "__n")
    first = numbered.groupBy(*PACK_KEYS, rules.CATALOG_KEY).agg(
        F.min(F.struct("__n", *[c for c in keep if c != rules.CATALOG_KEY])).alias("__f"))
    flags = template_flags(fields)
    joined = first.join(F.broadcast(flags), "product_type", "left")
    numbered_ok = (F.col("__has_number") == 1) & (F.col("__has_type") == 1)
    return joined.select(
        *PACK_KEYS, rules.CATALOG_KEY,
        F.when(numbered_ok, F.col("__f.__n")).cast("bigint").alias("TraceNumber"),
        F.when(numbered_ok, pack_trace_type(F.col("product_type"))).alias("TraceType"),
        F.when(F.col("__has_deactivated") == 1, F.lit(rules.PACK_DEACTIVATED)).alias("Deactivated"),
        *[F.col(f"__f.{c}").alias(c) for c in keep if c != rules.CATALOG_KEY])


MAPPED_SOURCES = [src for src, _ in rules.PACK_FIELD_MAPPING]


def map_template_columns(rows: DataFrame, fields: DataFrame,
                         mapping=rules.PACK_FIELD_MAPPING) -> DataFrame:
    """(pack row, field, value) for every mapped field the pack's template has.

    ``rows`` are pack rows carrying the mapped catalog columns.
    """
    cells = F.array(*[F.struct(F.lit(dst).alias("field"), F.col(src).cast("string").alias("value"))
                      for src, dst in mapping])
    long = rows.select(*PACK_KEYS, rules.CATALOG_KEY, F.explode(cells).alias("c")).select(
        *PACK_KEYS, rules.CATALOG_KEY, "c.field", "c.value")
    present = fields.select("product_type", "field").distinct()
    return long.join(present, ["product_type", "field"], "left_semi").select(
        *PACK_KEYS, rules.CATALOG_KEY, "field", "value")


def _enum_values(formats: DataFrame) -> DataFrame:
    values = F.filter(F.array(*[F.col(c) for c in rules.ENUM_VALUE_COLUMNS]),
                      lambda v: v.isNotNull() & (v != ""))
    enums = formats.where(F.col("field_type") == "enum").select(
        "product_type", "field", values.alias("__values"))
    return enums.where(F.size("__values") > 0)


def enum_domains(formats: DataFrame) -> DataFrame:
    """Allowed values of every enumerated template field that has values."""
    return _enum_values(formats).select(
        "product_type", "field", F.array_join("__values", ",").alias("allowed"),
        F.size("__values").cast("int").alias("n_values"))


def check_enum_domains(cells: DataFrame, formats: DataFrame) -> DataFrame:
    """Pack cells whose value is outside the allowed values of their enum field."""
    domains = _enum_values(formats)
    joined = cells.where(F.col("value").isNotNull()).join(domains, ["product_type", "field"])
    return joined.where(~F.array_contains("__values", F.col("value"))).select(
        *PACK_KEYS, rules.CATALOG_KEY, "field", "value")


def pack_summary(rows: DataFrame) -> DataFrame:
    """Per supplier: packs, pack rows, distinct products and the sorted type codes."""
    per_pack = rows.groupBy(*PACK_KEYS).agg(F.count(F.lit(1)).alias("__rows"))
    per_supplier = per_pack.groupBy(rules.SUPPLIER).agg(
        F.count(F.lit(1)).alias("packs"), F.sum("__rows").alias("rows"),
        F.array_join(F.array_sort(F.collect_list("product_type")), ",").alias("types"))
    products = rows.select(rules.SUPPLIER, rules.CATALOG_KEY).distinct() \
        .groupBy(rules.SUPPLIER).agg(F.count(F.lit(1)).alias("products"))
    return per_supplier.join(products, rules.SUPPLIER).select(
        rules.SUPPLIER, "packs", "rows", "products", "types")


def supplier_outreach(catalog: DataFrame, fields: DataFrame, formats: DataFrame) -> DataFrame:
    """Per supplier and e-mail address: the pack products that name it, and their pack types.

    Addresses are compared in lower case without surrounding spaces.  Products without
    any address are counted under a null one.
    """
    contacts = F.array(*[F.struct(
        F.nullif(F.lower(F.regexp_replace(f"email_contact_{n}", r"(?U)^\s+|\s+$", "")), F.lit("")).alias("email"),
        F.col(f"nom_et_role_contact_{n}").alias("name")) for n in (1, 2, 3)])
    named = F.filter(contacts, lambda c: c["email"].isNotNull())
    products = fan_out_product_types(exportable_products(catalog), fields, formats).select(
        *PACK_KEYS, rules.CATALOG_KEY, F.explode_outer(named).alias("c"))
    return products.groupBy(rules.SUPPLIER, F.col("c.email").alias("email")).agg(
        F.max("c.name").alias("contact_name"), F.count_distinct(rules.CATALOG_KEY).alias("products"),
        F.array_join(F.array_sort(F.collect_set("product_type")), ",").alias("product_types"))

"""Supplier-pack jobs over the catalog and the pack templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from supplylens import rules
from supplylens.operators import packs as ops
from supplylens.session import work_dir
from supplylens.sources import delimited
from supplylens.sources.tables import read_table

PACK_ROW_COLUMNS = ["nom_fournisseur", "product_type", "ref_produits", "TraceNumber",
                    "TraceType", "Deactivated"]


def _inputs(spark, tables_dir):
    return (read_table(spark, tables_dir, "catalog"), read_table(spark, tables_dir, "template_fields"),
            read_table(spark, tables_dir, "template_formats"))


def pack_rows_with_fields(catalog: DataFrame, fields: DataFrame, formats: DataFrame) -> DataFrame:
    return ops.pack_rows(catalog, fields, formats, carry=ops.MAPPED_SOURCES)


def widen_pack_rows(rows: DataFrame, fields: DataFrame) -> DataFrame:
    """Mapped template fields of pack rows as columns.

    A field the pack's template lacks is null; the template fields per type
    are a few names, joined as a broadcast bounded by the type codes.
    """
    present = fields.where(F.col("product_type").isin(*rules.PACK_TYPE_CODES)) \
        .groupBy("product_type").agg(F.collect_set("field").alias("__fields"))
    joined = rows.join(F.broadcast(present), "product_type", "left")
    mapped = [F.when(F.array_contains("__fields", dst), F.col(src).cast("string")).alias(dst)
              for src, dst in rules.PACK_FIELD_MAPPING]
    return joined.select(*PACK_ROW_COLUMNS, *mapped)


def build_supplier_packs(spark: SparkSession, tables_dir: str, check_enums: bool = True) -> DataFrame:
    """Write every supplier pack, partitioned by supplier and type; read them back.

    The numbered pack rows are computed once and checkpointed to the shared
    checkpoint folder; the packs and, with ``check_enums``, the enum
    violations written beside them both read that copy.
    """
    catalog, fields, formats = _inputs(spark, tables_dir)
    rows = pack_rows_with_fields(catalog, fields, formats).checkpoint(eager=True)
    packs = widen_pack_rows(rows, fields)
    out = work_dir(spark, "supplier_packs")
    delimited.write_partitioned_packs(packs, f"{out}/packs")
    if check_enums:
        cells = ops.map_template_columns(rows, fields)
        ops.check_enum_domains(cells, formats).write.parquet(f"{out}/enum_violations")
    schema = StructType([StructField(f.name, f.dataType, True) for f in packs.schema.fields])
    return delimited.read_partitioned(spark, f"{out}/packs", schema)


def write_supplier_packs(spark, tables_dir):
    """Pack rows written partitioned by raw supplier name and type, read back
    with a path-safe supplier label."""
    rows = ops.pack_rows(*_inputs(spark, tables_dir)).select(*PACK_ROW_COLUMNS)
    out = work_dir(spark, "pack_rows")
    delimited.write_partitioned_packs(rows, out)
    schema = StructType([StructField(f.name, f.dataType, True) for f in rows.schema.fields])
    back = delimited.read_partitioned(spark, out, schema)
    return delimited.with_supplier_label(back).select(*PACK_ROW_COLUMNS, "supplier_label")


def scan_absent_products(spark, tables_dir):
    return ops.scan_absent_products(read_table(spark, tables_dir, "catalog"))


def filter_exportable(spark, tables_dir):
    return ops.exportable_products(read_table(spark, tables_dir, "catalog")).select(
        "ref_produits", "nom_fournisseur", "type_de_produit")


def fan_out_product_types(spark, tables_dir):
    catalog, fields, formats = _inputs(spark, tables_dir)
    return ops.fan_out_product_types(ops.exportable_products(catalog), fields, formats).select(
        "ref_produits", "nom_fournisseur", "product_type")


def pack_rows(spark, tables_dir):
    return ops.pack_rows(*_inputs(spark, tables_dir)).select(*PACK_ROW_COLUMNS)


def map_template_columns(spark, tables_dir):
    catalog, fields, formats = _inputs(spark, tables_dir)
    return ops.map_template_columns(pack_rows_with_fields(catalog, fields, formats), fields)


def enum_domains(spark, tables_dir):
    return ops.enum_domains(read_table(spark, tables_dir, "template_formats"))


def check_enum_domains(spark, tables_dir):
    catalog, fields, formats = _inputs(spark, tables_dir)
    cells = ops.map_template_columns(pack_rows_with_fields(catalog, fields, formats), fields)
    return ops.check_enum_domains(cells, formats)


def pack_summary(spark, tables_dir):
    return ops.pack_summary(ops.pack_rows(*_inputs(spark, tables_dir)))


def supplier_outreach(spark, tables_dir):
    """Whom to write to at each supplier, and about how many undeclared products."""
    return ops.supplier_outreach(*_inputs(spark, tables_dir))

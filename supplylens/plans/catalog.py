"""Catalog refresh jobs: feeds and landed files folded into the catalog.

A refresh writes, under one output folder: the rejected feed lines, one
staging table per feed (last line per reference) and the new catalog - a
new table version, never written over the catalog being read.  Rerunning
on the same inputs gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens import rules
from supplylens.operators import catalog as cat
from supplylens.operators import references
from supplylens.session import saved, work_dir
from supplylens.sources import landed
from supplylens.sources.ranges import records_in_folder
from supplylens.sources.tables import read_table, table_path, write_new_version


def write_refresh(outputs: dict[str, DataFrame], out_dir: str,
                  inputs: list[str]) -> dict[str, DataFrame]:
    """Write every refresh output under ``out_dir``; return them read back."""
    back = {}
    for name, df in outputs.items():
        back[name] = write_new_version(df, f"{out_dir.rstrip('/')}/{name}", inputs)
    return back


def write_catalog_refresh(catalog: DataFrame, supplier_lines: DataFrame, product_lines: DataFrame,
                          out_dir: str, inputs: list[str],
                          extra: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Write the rejects and both staging tables, then the catalog merged from
    the written staging tables, so each feed is aggregated once."""
    first = {"rejects": cat.feed_rejects({"fournisseur": supplier_lines, "produit": product_lines}),
             "staging_fournisseur": cat.stage_last_lines(supplier_lines),
             "staging_produit": cat.stage_last_lines(product_lines),
             **(extra or {})}
    written = write_refresh(first, out_dir, inputs)
    joined = cat.join_supplier_product(written["staging_fournisseur"], written["staging_produit"])
    written.update(write_refresh({"catalog": cat.merge_keep_existing(catalog, joined)}, out_dir, inputs))
    return written


def refresh_catalog_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, DataFrame]:
    return write_catalog_refresh(
        read_table(spark, tables_dir, "catalog"), read_table(spark, tables_dir, "supplier_feed"),
        read_table(spark, tables_dir, "product_feed"), out_dir, [table_path(tables_dir, "catalog")])


def refresh_catalog(spark, tables_dir):
    """Fold both feeds into the catalog; returns the new catalog version."""
    return refresh_catalog_tables(spark, tables_dir, work_dir(spark, "refresh_catalog"))["catalog"]


def upsert_last_wins(spark, tables_dir):
    return cat.stage_last_lines(read_table(spark, tables_dir, "supplier_feed"))


def upsert_product_feed(spark, tables_dir):
    return cat.stage_last_lines(read_table(spark, tables_dir, "product_feed"))


def join_supplier_product(spark, tables_dir):
    s = cat.stage_last_lines(read_table(spark, tables_dir, "supplier_feed"))
    p = cat.stage_last_lines(read_table(spark, tables_dir, "product_feed"))
    return cat.join_supplier_product(s, p).select(
        rules.CATALOG_KEY, rules.REF, rules.SUPPLIER, "source_file_fournisseur",
        "nom_du_produit", "type_de_produit", "source_file")


def merge_keep_existing(spark, tables_dir):
    """The catalog after merging the staging rows that wait for it."""
    return cat.merge_keep_existing(read_table(spark, tables_dir, "catalog"),
                                   read_table(spark, tables_dir, "staged_products"))


def backfill_catalog(spark, tables_dir):
    """The catalog as daily refreshes over the whole feed history would have left it."""
    new = cat.backfill_catalog(
        read_table(spark, tables_dir, "catalog"),
        {"fournisseur": read_table(spark, tables_dir, "supplier_feed"),
         "produit": read_table(spark, tables_dir, "product_feed")})
    return write_new_version(new, f"{work_dir(spark, 'backfill_catalog')}/catalog",
                             [table_path(tables_dir, "catalog")])


def repair_references(spark, tables_dir):
    """The refreshed catalog with products reunited that damaged references had split.

    Adds ``spellings``, the number of reference texts that a product has in the tables.  The repaired
    references are listed beside the catalog, as ``repairs``.
    """
    catalog, suppliers, products = (read_table(spark, tables_dir, t) for t in ("catalog", "supplier_feed", "product_feed"))
    out, inputs = work_dir(spark, "repair_references"), [table_path(tables_dir, "catalog")]
    spellings = saved(references.reference_spellings(catalog, [suppliers, products]), "spellings")
    repairs = write_new_version(spellings.where(F.col("spelling") != F.col("reference")), f"{out}/repairs", inputs)
    new = write_catalog_refresh(
        references.reunite_products(catalog, spellings), references.with_reference(suppliers, repairs, rules.REF),
        references.with_reference(products, repairs, rules.REF), out, inputs)["catalog"]
    counts = spellings.select(F.col("reference").alias(rules.CATALOG_KEY), "spellings").distinct()
    same = F.when(F.col(rules.REF).isNotNull(), F.col(rules.CATALOG_KEY)).alias(rules.REF)
    return new.join(counts, rules.CATALOG_KEY).select(
        *[same if c == rules.REF else c for c in rules.CATALOG_COLUMNS], "spellings")


def feed_rejects(spark, tables_dir):
    return cat.feed_rejects({"fournisseur": read_table(spark, tables_dir, "supplier_feed"),
                             "produit": read_table(spark, tables_dir, "product_feed")})


def supplier_feed_conflicts(spark, tables_dir):
    return cat.supplier_feed_conflicts(read_table(spark, tables_dir, "supplier_feed"))


def supplier_assignment_history(spark, tables_dir):
    return cat.supplier_assignment_history(read_table(spark, tables_dir, "supplier_feed"))


def catalog_change_log(spark, tables_dir):
    catalog = read_table(spark, tables_dir, "catalog")
    new = cat.refresh_catalog(catalog, read_table(spark, tables_dir, "supplier_feed"),
                              read_table(spark, tables_dir, "product_feed"))["catalog"]
    return cat.catalog_change_log(catalog, new)


# --- from landed files ----------------------------------------------------------

def feeds_from_files(files: DataFrame) -> dict[str, DataFrame]:
    """Decode landed files into supplier and product feed lines.

    Returns ``fournisseur`` and ``produit`` line tables and ``file_rejects``
    (file_name, kind, reason) for files that are not feeds or do not decode.
    The decoded files are cached, since every output reads them; call
    ``release`` afterwards.
    """
    decoded = landed.decode_feed_files(files).persist()
    return {"fournisseur": landed.feed_lines(decoded, "fournisseur"),
            "produit": landed.feed_lines(decoded, "produit"),
            "file_rejects": decoded.where(F.col("reason").isNotNull()).select("file_name", "kind", "reason"),
            "_cached": decoded}


def release(feeds: dict[str, DataFrame]) -> None:
    """Drop the cached decoded files of ``feeds_from_files``."""
    feeds["_cached"].unpersist()


def read_feed(files: DataFrame, kind: str) -> dict[str, DataFrame]:
    """Lines of one kind of feed file, and the files of that kind that were rejected.

    Both are written under the work area, so each file is decoded once.
    """
    feeds = feeds_from_files(files.where(landed.file_kind("file_name") == kind))
    written = write_refresh({"lines": feeds[kind], "file_rejects": feeds["file_rejects"]},
                            work_dir(files.sparkSession, f"read_{kind}"), [])
    release(feeds)
    return written


def read_feed_folder(spark: SparkSession, folder: str, kind: str) -> dict[str, DataFrame]:
    """As :func:`read_feed`, for the files of a folder, each of which many tasks may share."""
    found = saved(records_in_folder(spark, folder), "feed-records")
    return write_refresh(landed.feed_of_records(found, kind), work_dir(spark, f"read_{kind}"), [])


def refresh_catalog_from_files(spark, tables_dir):
    """List, route, decode and upsert the landed feed files, then merge them
    into the catalog; returns the new catalog version."""
    files = read_table(spark, tables_dir, "landed_files")
    catalog = read_table(spark, tables_dir, "catalog")
    feeds = feeds_from_files(files)
    out_dir = work_dir(spark, "refresh_catalog_from_files")
    written = write_catalog_refresh(catalog, feeds["fournisseur"], feeds["produit"], out_dir,
                                    [table_path(tables_dir, "catalog")],
                                    extra={"file_rejects": feeds["file_rejects"]})
    release(feeds)
    return written["catalog"]


def route_files(spark, tables_dir):
    return landed.route_files(read_table(spark, tables_dir, "landed_files"))


def files_modified_on(spark, tables_dir, as_of: str = "2024-06-14"):
    return landed.files_modified_on(read_table(spark, tables_dir, "landed_files"), as_of)


def normalize_headers(spark, tables_dir):
    return landed.header_report(read_table(spark, tables_dir, "landed_files"))


def detect_mojibake(spark, tables_dir):
    return landed.detect_mojibake(read_table(spark, tables_dir, "product_feed"))

"""Feeds whose headers differ, folders without usable files, and suppliers named ''."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from supplylens.sources import delimited
from supplylens.streaming import ingest, kpi

WHEN = datetime.datetime(2024, 3, 5)
FILES = "file_name string, modified timestamp_ntz, content binary"


def land(spark, folder, name, *files):
    rows = [(file, WHEN, bytearray(text.encode("cp1252"))) for file, text in files]
    spark.createDataFrame(rows, FILES).coalesce(1).write.parquet(f"{folder}/{name}")


def test_header_spellings_and_late_columns_keep_their_cells(spark, tmp_path):
    # Made-up feed files: the second spells a header differently and adds a column.
    first = ("fournisseur_1.csv", "ref_produit;Telephone_Contact_1\n1;a\n")
    second = ("fournisseur_2.csv", "ref_produit;Téléphone_Contact_1;usine\n2;b;u\n")
    land(spark, tmp_path / "one", "both.parquet", first, second)
    land(spark, tmp_path / "two", "a.parquet", first)
    ingest.run_ingest(spark, f"{tmp_path}/one/*", f"{tmp_path}/out1")
    ingest.run_ingest(spark, f"{tmp_path}/two/*", f"{tmp_path}/out2")
    land(spark, tmp_path / "two", "b.parquet", second)
    ingest.run_ingest(spark, f"{tmp_path}/two/*", f"{tmp_path}/out2")
    for out in ("out1", "out2"):
        table = ingest.base_table(spark, f"{tmp_path}/{out}", "fournisseur")
        rows = table.select("ref_produit", "telephone_contact_1", "usine").orderBy("ref_produit").collect()
        assert [tuple(r) for r in rows] == [("1", "a", None), ("2", "b", "u")]


def test_folder_without_feeds_gives_no_lines(spark, tmp_path):
    land(spark, tmp_path / "in", "a.parquet", ("notes.txt", "nothing here"))
    ingest.run_ingest(spark, f"{tmp_path}/in/*", f"{tmp_path}/out")
    assert ingest.ingested_lines(spark, f"{tmp_path}/out").count() == 0


def test_log_without_countable_lines_gives_an_empty_kpi(spark, tables_small, tmp_path):
    log = spark.read.parquet(f"{tables_small}/error_log.parquet").limit(5)
    log.withColumn("error_message", F.lit(None).cast("string")).write.parquet(f"{tmp_path}/in/log.parquet")
    assert kpi.run_error_kpi_stream(spark, f"{tmp_path}/in/*", f"{tmp_path}/out").count() == 0


def test_packs_keep_a_supplier_without_a_name(spark, tmp_path):
    rows = spark.createDataFrame([("", "TLC", 1), ("x", "TLC", 1)],
                                 "nom_fournisseur string, product_type string, TraceNumber int")
    delimited.write_partitioned_packs(rows, f"{tmp_path}/packs")
    back = delimited.read_partitioned(spark, f"{tmp_path}/packs", rows.schema)
    assert {r["nom_fournisseur"] for r in back.collect()} == {"", "x"}

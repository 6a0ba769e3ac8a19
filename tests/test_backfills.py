"""Catalog replay against a day-by-day loop of refreshes; supplier contacts against SQL."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import supplylens.plans
from oracle import compare
from supplylens.operators import catalog as cat
from supplylens.plans import packs
from supplylens.rules import CATALOG_COLUMNS, FEED_ATTRIBUTES


def feed(spark, kind, rows):
    """Made-up lines: (day, line number, reference, values by column)."""
    names = FEED_ATTRIBUTES[kind]
    data = [(f"{kind}.csv", f"2024-01-{day:02d} 10:00:00", n, ref, *[values.get(c) for c in names])
            for day, n, ref, values in rows]
    schema = ", ".join(["source_file string, modified string, line_no long, ref_produit string",
                        *[f"{c} string" for c in names]])
    return spark.createDataFrame(data, schema).withColumn(
        "file_modified", F.col("modified").cast("timestamp_ntz")).drop("modified")


def test_backfill_equals_daily_refreshes(spark):
    old = {"ref_produits": "A", "usine": "u0", "status": "PRESENT"}
    catalog = spark.createDataFrame([tuple(old.get(c) for c in CATALOG_COLUMNS)],
                                    ", ".join(f"{c} string" for c in CATALOG_COLUMNS))
    suppliers = feed(spark, "fournisseur", [
        (1, 2, "A", {"usine": "u1"}), (2, 2, "A", {"usine": None, "localisation": "l2"}), (2, 3, "B", {"usine": "b"}),
        (4, 2, "B", {"usine": None}), (4, 3, None, {"usine": "x"}), (9, 2, "Z", {"usine": "never merged"})])
    products = feed(spark, "produit", [
        (3, 2, "A", {"type_de_produit": "TLC", "collection": "c3"}), (3, 2, "C", {"type_de_produit": None}),
        (5, 2, "B", {"type_de_produit": "EEE"}), (5, 3, "C", {"type_de_produit": "EA", "collection": "c5"})])
    want, waiting = catalog, {"fournisseur": [], "produit": []}
    for day in range(1, 10):
        for kind, table in (("fournisseur", suppliers), ("produit", products)):
            waiting[kind] += table.where((F.dayofmonth("file_modified") == day) & F.col("ref_produit").isNotNull()).collect()
        if all(waiting.values()):
            staged = [cat.stage_last_lines(spark.createDataFrame(waiting[k], t.schema))
                      for k, t in (("fournisseur", suppliers), ("produit", products))]
            want = spark.createDataFrame(
                cat.merge_keep_existing(want, cat.join_supplier_product(*staged)).collect(), catalog.schema)
            waiting = {"fournisseur": [], "produit": []}
    got = cat.backfill_catalog(catalog, {"fournisseur": suppliers, "produit": products})
    assert sorted(got.drop("merged_on").collect(), key=str) == sorted(want.collect(), key=str)
    assert {r.ref_produits: r.merged_on.day for r in got.collect()} == {"A": 3, "B": 5, "C": 5}


@pytest.mark.parametrize("which", ["tables_medium", "tables_odd"])
def test_supplier_contacts(spark, request, which):
    tables = request.getfixturevalue(which)
    sql = (Path(supplylens.plans.__path__[0]) / "supplier_outreach.sql").read_text()
    extra, missing, problems = compare(packs.supplier_outreach(spark, tables).drop("contact_name"), tables, sql)
    assert not problems and not extra and not missing, (problems, extra[:3], missing[:3])

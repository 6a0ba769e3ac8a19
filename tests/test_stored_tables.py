"""Streaming jobs read a stored table alike, whether it is one Parquet file or a folder of part files."""

from __future__ import annotations

import datetime
import glob
import json
import os

import pytest

from supplylens import rules
from supplylens.plans import streams

DAY = datetime.datetime(2024, 1, 1)


def stored(spark, rows, schema: str, name: str, folders: tuple[str, str]) -> None:
    """Write a table as a single file into the first folder and as several part files into the second."""
    table = spark.createDataFrame(rows, schema)
    single, parts = (f"{folder}/{name}.parquet" for folder in folders)
    table.coalesce(1).write.parquet(f"{single}-written")
    os.link(glob.glob(f"{single}-written/part-*")[0], single)
    table.repartition(3).write.parquet(parts)


@pytest.fixture()
def folders(spark, tmp_path):
    """Two folders with the same tables, all made up for the test."""
    both = str(tmp_path / "single"), str(tmp_path / "parts")
    columns = [rules.LOG_FILE, rules.TRACE_TYPE, rules.MANUFACTURER, rules.CREATED_AT, rules.ERROR_MESSAGE]
    lines = [(n, f"log{n % 2}.csv", "REC", f"m{n % 3}", f"2024-01-{1 + n % 20:02d} 10:00:00", "Missing relationship a->b (c: 1)")
             for n in range(60)]
    stored(spark, lines, f"{rules.LINE_NO} bigint, " + ", ".join(f"{c} string" for c in columns), "error_log", both)
    feeds = [(f"{kind}_{n}.csv", DAY + datetime.timedelta(hours=n), bytearray(f"ref_produit;usine\nP{n};{kind}{n}\nP0;u{n}\n".encode()))
             for n in range(4) for kind in ("fournisseur", "produit")]
    stored(spark, feeds, "file_name string, modified timestamp_ntz, content binary", "landed_files", both)
    pages = [(n, DAY + datetime.timedelta(days=n), json.dumps({"data": [{"ReferenceProduit": f"P{n}"}]})) for n in range(6)]
    stored(spark, pages, "page_id bigint, received_at timestamp_ntz, payload string", "declared_pages", both)
    products = [tuple(f"P{n}" if c == rules.CATALOG_KEY else f"s{n % 2}" if c == rules.SUPPLIER else None
                      for c in rules.CATALOG_COLUMNS) for n in range(8)]
    stored(spark, products, ", ".join(f"{c} string" for c in rules.CATALOG_COLUMNS), "catalog", both)
    return both


@pytest.mark.parametrize("job", [streams.error_kpi_stream, streams.error_kpi_watermarked, streams.ingest_new_files,
                                 streams.merge_when_paired, streams.supplier_progress], ids=lambda job: job.__name__)
def test_part_files_stream_like_a_single_file(spark, folders, job):
    single, parts = (sorted(map(str, job(spark, folder).collect())) for folder in folders)
    assert single and parts == single

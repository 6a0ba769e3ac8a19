"""Raw exports and feed files: every cell equals what a plain CSV reader finds under its header."""

from __future__ import annotations

import csv
import io
import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from supplylens import rules
from supplylens.plans import catalog
from supplylens.sources import exports


def stored_files(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def csv_rows(text):
    rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";") if r]
    return rows[0], rows[1:]


@pytest.mark.parametrize("which", ["tables_medium", "tables_odd"])
def test_exports_are_read_by_header(spark, request, which):
    tables = request.getfixturevalue(which)
    want = {}
    for file in stored_files(tables, "error_exports"):
        if not file["file_name"].lower().endswith(".csv"):
            continue
        header, rows = csv_rows(file["content"].decode())
        for n, row in enumerate(rows, start=1):
            cells = {h: c for h, c in zip(header, row) if c != ""}
            want[file["file_name"], n] = (*[cells.get(raw) for raw, _ in rules.EXPORT_COLUMNS],
                                          {h: c for h, c in cells.items() if h.startswith("C.")})
    log = exports.read_error_log(spark.read.parquet(f"{tables}/error_exports.parquet"))
    got = {(r[0], r[1]): tuple(r[2:]) for r in log.collect()}
    assert got == want


def plain(header):
    letters = unicodedata.normalize("NFKD", header).encode("ascii", "ignore").decode().lower()
    return re.sub("[^a-z0-9]", "", letters)


def decoded(content, kind):
    for encoding in ("cp1252", "utf-8")[:1 if kind == "fournisseur" else 2]:
        try:
            header, rows = csv_rows(content.decode(encoding))
        except UnicodeDecodeError:
            continue
        width = rules.FEED_WIDTH[kind]
        if kind == "fournisseur" or not any(m in c for r in rows for c in r[:width] for m in rules.MOJIBAKE_CHARS):
            return header[:width], rows
    return None


@pytest.mark.parametrize("kind", ["fournisseur", "produit"])
def test_feed_files_fill_columns_by_header(spark, tables_medium, kind):
    names = [rules.REF, *rules.FEED_ATTRIBUTES[kind]]
    want, rejected = {}, set()
    for file in stored_files(tables_medium, "feed_files"):
        upper = file["file_name"].upper()
        if ("FOURNISSEUR" in upper) != (kind == "fournisseur") or not ("FOURNISSEUR" in upper or "PRODUIT" in upper):
            continue
        text = decoded(file["content"], kind)
        if text is None:
            rejected.add(file["file_name"])
            continue
        keys = ["colonne" if plain(h) == "column" else plain(h) for h in text[0]]
        for n, row in enumerate(text[1], start=2):
            cells = dict(zip(keys, row))
            want[file["file_name"], n] = (file["modified"], *[cells.get(plain(c)) or None for c in names])
    read = catalog.read_feed(spark.read.parquet(f"{tables_medium}/feed_files.parquet"), kind)
    got = {(r.source_file, r.line_no): (r.file_modified, *[r[c] for c in names]) for r in read["lines"].collect()}
    assert want and got == want
    assert {r.file_name for r in read["file_rejects"].collect()} == rejected


@pytest.mark.parametrize("kind", ["fournisseur", "produit"])
def test_feeds_in_a_folder_equal_those_held_in_rows(spark, tables_medium, tmp_path, kind):
    for file in stored_files(tables_medium, "feed_files"):
        (tmp_path / file["file_name"]).write_bytes(file["content"])
    held = catalog.read_feed(spark.read.parquet(f"{tables_medium}/feed_files.parquet"), kind)
    found = catalog.read_feed_folder(spark, str(tmp_path), kind)
    for name in ("lines", "file_rejects"):
        drop = "file_modified" if name == "lines" else "none"
        rows = [sorted(map(str, t[name].drop(drop).collect())) for t in (held, found)]
        assert rows[0] == rows[1]

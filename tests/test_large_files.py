"""Files cut into many blocks give the records that a plain CSV reader finds."""

from __future__ import annotations

import csv
import datetime
import io
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from supplylens.sources import delimited

# Cells made up to be hard to cut: stray and doubled quotes, separators and line ends inside quotes.
CELLS = ["a", "", '5" pipe', '"x;y"', '"one\ntwo"', '"""', '"b""c"', '"q"tail"', "é", '"\r\n\r\n;"', '""', "﻿"]


def plain_records(text: str) -> list[list[str]]:
    return [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";") if r]


@pytest.fixture()
def small_blocks(spark):
    names = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_text_exports_are_cut_into_files_that_many_tasks_read(spark, tmp_path):
    rows = spark.range(0, 250_000, 1, 1).select("id", F.concat(F.lit("a;\n"), "id").alias("text"))
    delimited.write_delimited(rows, str(tmp_path / "out"))
    back = delimited.read_delimited(spark, str(tmp_path / "out"), rows.schema)
    assert max(r["count"] for r in back.groupBy(F.input_file_name()).count().collect()) <= 100_000
    assert back.count() == 250_000 and back.exceptAll(rows).isEmpty()

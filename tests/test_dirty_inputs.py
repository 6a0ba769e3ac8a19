"""Creation times without a time of day, and declared pages with odd elements."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from supplylens.functions.errors import error_date
from supplylens.operators.graph import connected_components
from supplylens.sources.delimited import write_report_sections


def test_dates_alone_keep_their_day(spark):
    texts = ["2024-03-05", "2024-02-30", "2024-03-05T23:30:00,5-05:00", "2024-03-05 01:00+14", "2024-03", "n/a", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(error_date("t").alias("d")).collect()
    day = datetime.date(2024, 3, 5)
    assert [r["d"] for r in rows] == [day, None, day, day, None, None, None]


def test_long_chains_and_stars_are_single_components(spark):
    chain = spark.range(1, 3000).select(F.col("id").alias("src"), (F.col("id") - 1).alias("dst"))
    star = spark.range(5001, 7000).select(F.lit(5000).cast("bigint").alias("src"), F.col("id").alias("dst"))
    labels = connected_components(chain.union(star))
    sizes = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    assert sizes == {0: 3000, 5000: 2000}


def test_a_line_end_after_the_date_is_no_date(spark):
    times = spark.createDataFrame([("2024-03-05",), ("2024-03-05\n",)], "t string")
    assert [r[0] is None for r in times.select(error_date("t")).collect()] == [False, True]


def test_report_sections_keep_the_order_of_lines(spark, tmp_path):
    lines = spark.createDataFrame([(f"log{i % 7}", i) for i in range(500)], "log_file string, line_no bigint").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = write_report_sections({"logical": lines}, str(tmp_path), "csv")["logical"]
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    rows = [tuple(line.split(";")) for p in parts for line in open(f"{path}/{p}").read().splitlines()[1:]]
    assert len(parts) > 1 and [(f, int(n)) for f, n in rows] == sorted((f"log{i % 7}", i) for i in range(500))

"""How errors and their KPI develop from export to export.

Windows here run over export days: a key has one row per day at most, however many
lines it has, since lines are counted per day before they are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens import rules
from supplylens.functions import errors as fx
from supplylens.operators.errors import KPI_KEYS, LINE_COLS, kpi_lines
from supplylens.operators.monitoring import export_day, export_site

STILL_OPEN, RESOLVED = "on going", "resolved"


def error_episodes(log: DataFrame) -> DataFrame:
    """One row per run of successive exports of a site that show the same trace in the same section.

    An episode is resolved on the site's next export day without it.  Files with other names than
    exports, and lines without a trace or a section, are left out; lines delivered twice count once.
    """
    dated = log.select(
        *LINE_COLS, export_site(rules.LOG_FILE).alias("site"), export_day(rules.LOG_FILE).alias("day"),
        rules.TRACE_ID, fx.section(fx.error_type(rules.ERROR_MESSAGE)).alias("section")).where(F.col("day").isNotNull())
    by_day = Window.partitionBy("site").orderBy("day")
    exports = dated.select("site", "day").distinct().select(
        "site", "day", F.row_number().over(by_day).alias("nth"), F.lead("day").over(by_day).alias("next_day"))
    episode = ["site", rules.TRACE_ID, "section"]
    shown = dated.where(F.col(rules.TRACE_ID).isNotNull() & F.col("section").isNotNull()).distinct() \
        .groupBy(*episode, "day").agg(F.count(F.lit(1)).alias("lines")).join(exports, ["site", "day"])
    # In a run of successive exports, the number of the export and the row's own number grow alike.
    run = F.col("nth") - F.row_number().over(Window.partitionBy(*episode).orderBy("nth"))
    found = shown.withColumn("__run", run).groupBy(*episode, "__run").agg(
        F.min("day").alias("opened_on"), F.max("day").alias("last_seen_on"), F.count(F.lit(1)).alias("exports"),
        F.sum("lines").alias("lines"), F.max_by("next_day", "nth").alias("resolved_on"))
    status = F.when(F.col("resolved_on").isNull(), STILL_OPEN).otherwise(RESOLVED)
    return found.drop("__run").withColumn("ErrorStatus", status)


def restate_kpi(log: DataFrame) -> DataFrame:
    """What each export day adds to the KPI rows that were published before it, or publishes anew.

    Lines of files with other names than exports are left out.
    """
    added = kpi_lines(log).withColumn("published_on", export_day(rules.LOG_FILE)).where(F.col("published_on").isNotNull()) \
        .groupBy("published_on", *KPI_KEYS).agg(F.count(F.lit(1)).alias("__added"))
    so_far = F.sum("__added").over(Window.partitionBy(*KPI_KEYS).orderBy("published_on"))
    return added.withColumn("Count", so_far).select(
        "published_on", *KPI_KEYS, "Count", (F.col("Count") - F.col("__added")).alias("previous_count"))

"""Error-log jobs: each reads the ``error_log`` table from a tables folder.

Every function takes (spark, tables_dir) and returns a DataFrame; jobs
that write outputs put them in a fresh folder under the shared checkpoint
area (see ``supplylens.session.work_dir``) and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens import rules
from supplylens.operators import errors as ops
from supplylens.operators import graph, history, monitoring, waiting
from supplylens.plans import reports
from supplylens.session import work_dir
from supplylens.sources import delimited
from supplylens.sources.tables import read_table

DEFAULT_AS_OF = "2024-12-31"


def error_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "error_log")


def error_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily duplicate / missing-link counts per record type and manufacturer,
    numbered for the monitoring feed and exported as ``;`` text."""
    kpi = ops.error_kpi(error_log(spark, tables_dir))
    out = work_dir(spark, "error_kpi")
    delimited.write_delimited(kpi, out)
    return delimited.read_delimited(spark, out, kpi.schema)


def error_kpi_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI table without writing it."""
    return ops.error_kpi(error_log(spark, tables_dir))


def number_kpi_rows(spark, tables_dir):
    """Every line that the daily KPI counts, with the KPI row that counts it."""
    return ops.number_kpi_rows(read_table(spark, tables_dir, "error_log"))


def error_kpi_totals(spark, tables_dir):
    return ops.error_kpi_totals(error_log(spark, tables_dir))


def normalize_error_message(spark, tables_dir):
    return ops.normalize_error_message(error_log(spark, tables_dir))


def classify_quality_type(spark, tables_dir):
    return ops.classify_quality_type(error_log(spark, tables_dir))


def split_by_error_class(spark, tables_dir):
    return ops.split_by_error_class(error_log(spark, tables_dir))


def column_fill_profile(spark, tables_dir):
    return ops.column_fill_profile(error_log(spark, tables_dir))


def drop_empty_rows(spark, tables_dir):
    return ops.drop_empty_rows(error_log(spark, tables_dir))


def stamp_quality_trace(spark, tables_dir):
    return ops.stamp_quality_trace(error_log(spark, tables_dir))


def error_dates(spark, tables_dir):
    return ops.error_dates(error_log(spark, tables_dir))


def extract_missing_edges(spark, tables_dir):
    return ops.extract_missing_edges(error_log(spark, tables_dir))


def extract_lot(spark, tables_dir):
    return ops.extract_lot(error_log(spark, tables_dir))


def blank_repeats(spark, tables_dir):
    """Missing-relationship lines with the repeats of each trace blanked.

    The first line of a trace_id (in line order; lines without a trace form
    one group) keeps its values.  Later lines keep the line key, the trace
    type and number and the lot, and every other column becomes '' - the
    report layout that lists a failing trace once.
    """
    log = error_log(spark, tables_dir)
    prefix = dict(rules.SECTION_PREFIXES)["missing"]
    lines = ops.distinct_lines(
        log.where(F.col(rules.ERROR_MESSAGE).startswith(prefix)), rules.TRACE_ID, rules.TRACE_TYPE,
        rules.TRACE_NUMBER, rules.MANUFACTURER, rules.CREATED_AT, rules.LOT_NUMBER)
    protected = [*ops.LINE_COLS, rules.TRACE_TYPE, rules.TRACE_NUMBER, rules.LOT_NUMBER]
    return ops.blank_repeats(lines, [rules.TRACE_ID], protected)


def drop_all_duplicates(spark, tables_dir):
    return ops.drop_all_duplicates(error_log(spark, tables_dir))


def missing_edge_columns(spark, tables_dir):
    return ops.missing_edge_columns(error_log(spark, tables_dir))


def pivot_missing_edges(spark, tables_dir):
    return ops.pivot_missing_edges(error_log(spark, tables_dir))


def explain_missing_en(spark, tables_dir):
    return ops.explain_missing_en(error_log(spark, tables_dir))


def translate_lot_fields(spark, tables_dir):
    return ops.translate_lot_fields(error_log(spark, tables_dir))


def explain_missing_fr(spark, tables_dir):
    return ops.explain_missing_fr(error_log(spark, tables_dir))


def missing_edge_daily(spark, tables_dir):
    return monitoring.missing_edge_daily(error_log(spark, tables_dir))


def trace_lot_components(spark, tables_dir):
    return graph.trace_lot_components(error_log(spark, tables_dir))


def blocking_traces(spark, tables_dir):
    """Failed records that others wait for, to be repaired first."""
    return waiting.blocking_traces(error_log(spark, tables_dir))


def approx_distinct_traces(spark, tables_dir):
    return monitoring.approx_distinct_traces(error_log(spark, tables_dir))


def error_lag_quantiles(spark, tables_dir):
    return monitoring.error_lag_quantiles(error_log(spark, tables_dir))


def late_error_lines(spark, tables_dir, max_days: int = 7):
    return monitoring.late_error_lines(error_log(spark, tables_dir), max_days)


def trace_error_summary(spark, tables_dir):
    return monitoring.trace_error_summary(error_log(spark, tables_dir))


def manufacturer_name_variants(spark, tables_dir):
    return monitoring.manufacturer_name_variants(error_log(spark, tables_dir))


def report_section_counts(spark, tables_dir):
    return monitoring.report_section_counts(error_log(spark, tables_dir))


def report_stems(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    return monitoring.report_stems(error_log(spark, tables_dir), as_of)


def redelivered_files(spark, tables_dir):
    return monitoring.redelivered_files({
        "error_log": (error_log(spark, tables_dir), rules.LOG_FILE),
        "supplier_feed": (read_table(spark, tables_dir, "supplier_feed"), "source_file"),
        "product_feed": (read_table(spark, tables_dir, "product_feed"), "source_file"),
    })


def quality_report_en(spark, tables_dir):
    """The English report's daily KPI and three sections as one table (``section`` column)."""
    return reports.report_as_one(reports.quality_report_en(error_log(spark, tables_dir)))


def quality_report_fr(spark, tables_dir):
    """The French report's three sections as one table (``section`` column)."""
    return reports.report_as_one(reports.quality_report_fr(error_log(spark, tables_dir)))


def write_error_report(spark, tables_dir, language: str = "en"):
    """Write the report sections as datasets under one report folder; read them back."""
    build = reports.quality_report_en if language == "en" else reports.quality_report_fr
    report = build(error_log(spark, tables_dir))
    folder = work_dir(spark, f"error_report_{language}")
    paths = delimited.write_report_sections(report.sections(), folder)
    back = reports.QualityReport(**{name: spark.read.parquet(p) for name, p in paths.items()})
    return reports.report_as_one(back)


def write_delimited(spark, tables_dir):
    """Export the error log as ``;`` UTF-8 text and read it back."""
    log = error_log(spark, tables_dir)
    out = work_dir(spark, "error_log_text")
    delimited.write_delimited(log, out)
    return delimited.read_delimited(spark, out, log.schema)


def error_episodes(spark, tables_dir):
    """When each trace's errors appeared, how long they stayed and whether they are resolved."""
    return history.error_episodes(error_log(spark, tables_dir))


def restate_kpi(spark, tables_dir):
    """KPI rows that each export day adds or changes, to correct what was published before."""
    return history.restate_kpi(error_log(spark, tables_dir))

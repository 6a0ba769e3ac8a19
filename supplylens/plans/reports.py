"""Error-log triage reports, in English and in French.

Both reports read an error log and return DataFrames per section
(logical duplicates, perfect duplicates, missing relationships); the
English one adds the daily KPI and stamps lines as data-quality traces.

The distinct, classified lines are written once as a Parquet table in a
fresh folder under the shared checkpoint area; this cuts the lineage and
lets every later step read only the columns and the section it needs.
One small metadata query over that table finds the columns that are empty in
every line; they are dropped.  ``missing_links`` maps each missing-link edge of a
line to its explanation, whatever the number of edges in the log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens import rules
from supplylens.functions import errors as fx
from supplylens.operators import errors as ops
from supplylens.operators.ordering import number_within_groups
from supplylens.session import saved, work_dir
from supplylens.sources.delimited import write_delimited
from supplylens.sources.exports import log_of_records
from supplylens.sources.ranges import records_in_folder

EN_RENAMES = {rules.TRACE_TYPE: "ParentType", rules.TRACE_NUMBER: "ParentNumber",
              rules.TRACE_ID: "ParentId"}


@dataclass
class QualityReport:
    logical: DataFrame
    perfect: DataFrame
    missing: DataFrame
    kpi: DataFrame | None = None

    def sections(self) -> dict[str, DataFrame]:
        """The report's tables by name; the English report has the daily KPI too."""
        tables = {"logical": self.logical, "perfect": self.perfect, "missing": self.missing}
        return tables if self.kpi is None else {**tables, "kpi": self.kpi}


def empty_columns(lines: DataFrame, candidates: list[str]) -> list[str]:
    """Columns that are null in every line (one aggregation, one row back).

    Redelivered copies repeat a line's values, so counting over the raw
    rows gives the same zero / non-zero answer without de-duplicating.
    """
    if not candidates:
        return []
    counts = lines.agg(*[F.count(F.col(c)).alias(c) for c in candidates]).first()
    return [c for c in candidates if counts[c] == 0]


def _prepare(log: DataFrame, renames: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Distinct, non-empty lines with ErrorType in place of the message, first
    without the columns that are null in every line, then with all columns.

    ErrorType and the section are computed before the de-duplication, so
    the message regex runs once per row.  The lines are written to the
    shared work area and read back, so the three sections and the
    first-line lookup share one de-duplication.
    """
    spark = log.sparkSession
    cols = [c for c in log.columns if c != rules.ERROR_MESSAGE]
    err = fx.error_type(rules.ERROR_MESSAGE)
    lines = log.where(ops.has_content(log)).select(
        *[F.col(c).alias(renames.get(c, c)) for c in cols],
        err.alias("ErrorType"), fx.section(err).alias("__section")).distinct()
    path = work_dir(spark, "report_lines")
    lines.write.parquet(path)
    lines = spark.read.parquet(path)
    # A line without content is null in every column, so dropping those
    # lines does not change which columns are empty everywhere.
    candidates = [renames.get(c, c) for c in ops.data_columns(log) if c != rules.ERROR_MESSAGE]
    dropped = empty_columns(lines, candidates)
    return lines.drop(*dropped), lines


def missing_line_keys(lines: DataFrame, key: str) -> DataFrame:
    """(key, log_file, line_no) of the missing-relationship report lines."""
    return lines.where(F.col("__section") == "missing").select(key, *ops.LINE_COLS)


def blank_traces(missing: DataFrame, lines: DataFrame, key: str, protected: list[str]) -> DataFrame:
    """The missing section with the repeats of each trace blanked."""
    if key not in missing.columns:
        return missing
    components = [c for c in missing.columns if c.startswith("c_")]
    return ops.blank_repeats(missing, [key], [*ops.LINE_COLS, *components, "ErrorType", *protected],
                             source=missing_line_keys(lines, key))


def quality_report_en(log: DataFrame) -> QualityReport:
    """English triage report: the daily KPI and three stamped, explained sections."""
    lines, whole = _prepare(log, EN_RENAMES)
    # The written lines are distinct, so the KPI needs no second pass over the log.
    counts = ops.kpi_counts(ops.with_kpi_keys(whole, "ParentType", "ErrorType"))
    lines = lines.withColumn("DataQualityType", fx.quality_type("ErrorType"))

    def stamp(df: DataFrame) -> DataFrame:
        extra = []
        if "ParentType" in df.columns and "ParentNumber" in df.columns:
            extra = [F.concat(F.lit(rules.QUALITY_TRACE_PREFIX), F.col("ParentType")).alias("TraceType"),
                     F.col("ParentNumber").alias("TraceNumber")]
        when = [fx.time_since_error(rules.CREATED_AT).alias("TimeSinceError")] \
            if rules.CREATED_AT in df.columns else []
        body = [c for c in df.columns if c not in ops.LINE_COLS and c != "__section"
                and c not in rules.TECHNICAL_COLUMNS]
        return df.select(*ops.LINE_COLS, *extra, *body,
                         F.lit(rules.QUALITY_ERROR_STATUS).alias("ErrorStatus"), *when)

    sections = {name: stamp(lines.where(F.col("__section") == name)) for name, _ in rules.SECTION_PREFIXES}
    missing = blank_traces(sections["missing"], lines, "ParentId", ["ParentType", "TraceNumber", "TraceType"])
    missing = ops.with_entries(missing).withColumn("missing_links", ops.english_cells(F.col("__entries")))
    return QualityReport(logical=sections["logical"], perfect=sections["perfect"],
                         missing=missing.drop("__entries", "ErrorType"), kpi=ops.number_kpi(counts))


def quality_report_fr(log: DataFrame) -> QualityReport:
    """French triage report: three sections, missing links explained in French."""
    lines, _ = _prepare(log, {})
    sections = {name: lines.where(F.col("__section") == name).drop("__section")
                for name, _ in rules.SECTION_PREFIXES}
    missing = blank_traces(sections["missing"], lines, rules.TRACE_ID, [rules.TRACE_TYPE, rules.TRACE_NUMBER])
    trace_type = F.col(rules.TRACE_TYPE) if rules.TRACE_TYPE in missing.columns \
        else F.lit(None).cast("string")
    missing = ops.with_entries(missing).withColumn(
        "missing_links", ops.french_cells(F.col("__entries"), trace_type))
    return QualityReport(logical=sections["logical"], perfect=sections["perfect"],
                         missing=missing.drop("__entries", "ErrorType"))


def export_reports(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The English report of every raw export in ``log`` and each export's daily KPI.

    ``log`` is a log read by ``read_error_log``; each ``log_file`` is a report of its own.
    Returns (report lines, KPI rows).  ``links`` maps a line's missing-link edges to their
    explanations.  The first missing-relationship line of a trace in a file stays whole.
    """
    lines = log.select("*", fx.error_type(rules.ERROR_MESSAGE).alias("__type"))
    lines = lines.withColumn("section", fx.section("__type")).where(F.col("section").isNotNull())
    missing = F.col("section") == "missing"
    lines = lines.withColumn("__entries", F.when(missing, fx.missing_entries(F.col("__type"))))
    no_links = F.create_map().cast("map<string,string>")
    stamped = lines.select(
        *ops.LINE_COLS, "section",
        F.concat(F.lit(rules.QUALITY_TRACE_PREFIX), rules.TRACE_TYPE).alias("TraceType"),
        F.col(rules.TRACE_NUMBER).alias("TraceNumber"), F.col(rules.TRACE_TYPE).alias("ParentType"),
        F.col(rules.TRACE_NUMBER).alias("ParentNumber"), F.col(rules.TRACE_ID).alias("ParentId"),
        fx.quality_type("__type").alias("DataQualityType"),
        F.lit(rules.QUALITY_ERROR_STATUS).alias("ErrorStatus"),
        fx.time_since_error(rules.CREATED_AT).alias("TimeSinceError"),
        F.when(~missing, F.col("__type")).alias("ErrorType"),
        F.coalesce(ops.english_cells(F.col("__entries")), no_links).alias("links"),
        F.map_filter("components", lambda name, _: ~name.isin(*rules.TECHNICAL_COMPONENTS)).alias("components"))
    blanked = ["ParentNumber", "ParentId", "DataQualityType", "ErrorStatus", "TimeSinceError"]
    # Each line of the duplicate sections is a group of its own, so it stays whole.
    own_line = F.when(~missing, F.col(rules.LINE_NO))
    keyed = lines.select(*ops.LINE_COLS, F.col(rules.LOG_FILE).alias("__file"),
                         F.col(rules.TRACE_ID).alias("__trace"), own_line.alias("__own"))
    report = ops.blank_repeats(stamped, ["__file", "__trace", "__own"],
                               [c for c in stamped.columns if c not in blanked], source=keyed)
    counts = ops.kpi_lines(log).groupBy(rules.LOG_FILE, *ops.KPI_KEYS).agg(F.count(F.lit(1)).alias("Count"))
    numbered = number_within_groups(counts, [rules.LOG_FILE], ops.KPI_KEYS, "TraceNumber")
    return report, ops.stamp_kpi(numbered, rules.LOG_FILE)


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The error log that the exports in a folder hold; many tasks may share a large file."""
    return log_of_records(saved(records_in_folder(spark, folder), "export-records"))


def write_export_reports(log: DataFrame) -> DataFrame:
    """Write the report and the KPI of every export in ``log`` as ``;`` text, one folder per export."""
    spark = log.sparkSession
    report, kpi = export_reports(saved(log, "error_exports"))
    report = saved(report, "export_report_lines")
    out = work_dir(spark, "export_reports")
    for name, table, order in (("sections", report, [rules.LOG_FILE, "section", rules.LINE_NO]),
                               ("kpi", kpi, [rules.LOG_FILE, "TraceNumber"])):
        # Ranges keep an export's lines in few files, and split a very large export.
        write_delimited(table.repartitionByRange(*order).sortWithinPartitions(*order), f"{out}/{name}",
                        partition_by=[c for c in order if c in (rules.LOG_FILE, "section")])
    return report


def report_as_one(report: QualityReport) -> DataFrame:
    """All sections in one DataFrame with a ``section`` column."""
    out = None
    for name, df in report.sections().items():
        # KPI rows are numbered, traces have a number as text.
        tagged = df.select(F.lit(name).alias("section"), *[
            F.col(c).cast("string") if c == "TraceNumber" else c for c in df.columns])
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out

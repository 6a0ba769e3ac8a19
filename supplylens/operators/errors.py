"""Error-log triage: normalize, classify, split, stamp, extract and explain.

Input is an error-log DataFrame with the columns of the ``error_log`` table.
A line is identified by (log_file, line_no); redelivered copies of a line
are identical, so every job here reads each line once.  Line order is
(log_file, line_no).

Scale notes: every per-line job de-duplicates on the line key after
projecting to the few columns it needs, so the de-duplication shuffle
carries narrow rows.  Group-level jobs aggregate with partial (map-side)
aggregation, so a hot key (one trace holding a tenth of all lines) is
collapsed before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens import rules
from supplylens.functions import errors as fx
from supplylens.operators.ordering import number_rows, number_within_groups

LINE_COLS = list(rules.LINE_KEY)


# --- lines -------------------------------------------------------------------

def data_columns(log: DataFrame, key: Sequence[str] = rules.LINE_KEY) -> list[str]:
    """Columns carrying line content: everything but the line key."""
    return [c for c in log.columns if c not in key]


def distinct_lines(log: DataFrame, *columns) -> DataFrame:
    """Each (log_file, line_no) once, keeping only the given columns.

    Redelivered copies of a line are identical rows, so ``distinct`` over
    the projected columns keeps exactly one copy per line.  It plans as a
    hash aggregate with map-side pre-aggregation (``dropDuplicates`` on
    string columns would plan a sort aggregate).  Derived columns can be
    passed as Column expressions; computing narrow results before the
    de-duplication keeps the shuffle small.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return log.select(*LINE_COLS, *cols).distinct()


def has_content(log: DataFrame, key: Sequence[str] = rules.LINE_KEY) -> Column:
    """True when at least one content column is not null ('' is a value)."""
    cols = data_columns(log, key)
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNotNull()
    return out


def normalize_error_message(log: DataFrame) -> DataFrame:
    """(log_file, line_no, ErrorType) for every line."""
    return distinct_lines(log, fx.error_type(rules.ERROR_MESSAGE).alias("ErrorType"))


def classify_quality_type(log: DataFrame) -> DataFrame:
    """(log_file, line_no, DataQualityType); the last matching rule wins."""
    return distinct_lines(
        log, fx.quality_type(fx.error_type(rules.ERROR_MESSAGE)).alias("DataQualityType"))


def drop_empty_rows(log: DataFrame) -> DataFrame:
    """Lines holding at least one value besides their key."""
    return log.where(has_content(log)).distinct()


def split_by_error_class(log: DataFrame) -> DataFrame:
    """(log_file, line_no, section) for every non-empty line; section may be null."""
    return distinct_lines(
        log.where(has_content(log)),
        fx.section(fx.error_type(rules.ERROR_MESSAGE)).alias("section"))


def column_fill_profile(log: DataFrame) -> DataFrame:
    """Per content column: non-null line count and whether reports drop it.

    Lines are reduced to one flag per column before copies are dropped, and one
    aggregation pass computes every column's count at once.
    """
    cols = data_columns(log)
    lines = distinct_lines(log, *[F.col(c).isNotNull().alias(c) for c in cols])
    counts = lines.agg(*[F.count_if(F.col(c)).alias(c) for c in cols])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null")) for c in cols
    ])).alias("s")).select("s.*")
    return stacked.withColumn("dropped", F.col("non_null") == 0)


def error_dates(log: DataFrame) -> DataFrame:
    """(log_file, line_no, TimeSinceError, Date) from the written creation time."""
    return distinct_lines(
        log,
        fx.time_since_error(rules.CREATED_AT).alias("TimeSinceError"),
        fx.error_date(rules.CREATED_AT).alias("Date"))


def stamp_quality_trace(log: DataFrame) -> DataFrame:
    """Quality-trace records for the lines of the three report sections."""
    lines = distinct_lines(
        log.where(has_content(log)),
        fx.section(fx.error_type(rules.ERROR_MESSAGE)).alias("section"),
        F.col(rules.TRACE_TYPE).alias("ParentType"),
        F.col(rules.TRACE_NUMBER).alias("ParentNumber"),
        F.col(rules.TRACE_ID).alias("ParentId"),
        fx.time_since_error(rules.CREATED_AT).alias("TimeSinceError"))
    return lines.where(F.col("section").isNotNull()).select(
        *LINE_COLS, "section",
        F.concat(F.lit(rules.QUALITY_TRACE_PREFIX), F.col("ParentType")).alias("TraceType"),
        F.col("ParentNumber").alias("TraceNumber"),
        "ParentType", "ParentNumber", "ParentId",
        F.lit(rules.QUALITY_ERROR_STATUS).alias("ErrorStatus"),
        "TimeSinceError")


# --- missing links -------------------------------------------------------------

def missing_relationship_rows(log: DataFrame) -> DataFrame:
    """Rows whose raw message opens the missing-relationship section.

    The message rewrites never touch that prefix and never create it, so
    the raw message decides; filtering first keeps the other sections out
    of the entry regex and out of the line de-duplication's shuffle.
    """
    prefix = dict(rules.SECTION_PREFIXES)["missing"]
    return log.where(F.col(rules.ERROR_MESSAGE).startswith(prefix))


def missing_entry_lines(log: DataFrame, *extra) -> DataFrame:
    """Lines of missing-relationship messages with their entries array."""
    lines = distinct_lines(
        missing_relationship_rows(log),
        fx.missing_entries(fx.error_type(rules.ERROR_MESSAGE)).alias("entries"), *extra)
    return lines.where(F.size("entries") > 0)


def extract_missing_edges(log: DataFrame) -> DataFrame:
    """One row per missing link: (log_file, line_no, pos, edge, detail, entity)."""
    lines = missing_entry_lines(log)
    return lines.select(*LINE_COLS, F.explode("entries").alias("e")).select(
        *LINE_COLS, "e.pos", "e.edge", "e.detail", "e.entity")


def extract_lot(log: DataFrame) -> DataFrame:
    """Lot field name and value of every missing-link detail."""
    entries = extract_missing_edges(log)
    return entries.select(*LINE_COLS, "pos",
                          fx.lot_name("detail").alias("lot_name"),
                          fx.lot_value("detail").alias("lot_value"))


def edge_cells(entries: Column, render) -> Column:
    """Map edge -> that line's entries of the edge rendered and joined by ``,\\n``.

    ``render`` turns one entry struct into text.  Entries keep message
    order; the work stays inside the row, so nothing is shuffled.  Pass a
    column reference for ``entries`` (not the extraction expression): it
    is read several times.
    """
    edges = F.array_distinct(F.transform(entries, lambda e: e["edge"]))
    cells = F.transform(
        edges,
        lambda k: F.array_join(
            F.transform(F.filter(entries, lambda e: e["edge"] == k), render),
            rules.CELL_SEPARATOR))
    return F.map_from_arrays(edges, cells)


def _entry_as_text(e: Column) -> Column:
    return fx.entry_text(e["edge"], e["detail"])


def with_entries(df: DataFrame, err_type: str = "ErrorType", name: str = "__entries") -> DataFrame:
    """Add the missing-link entries array as a column, extracted once per row."""
    return df.withColumn(name, fx.missing_entries(F.col(err_type)))


def pivot_missing_edges(log: DataFrame) -> DataFrame:
    """Long form of the per-edge pivot: (log_file, line_no, edge, cell)."""
    lines = missing_entry_lines(log)
    return lines.select(*LINE_COLS, F.explode(edge_cells(F.col("entries"), _entry_as_text))
                        .alias("edge", "cell"))


def explain_missing_en(log: DataFrame) -> DataFrame:
    """English explanation of every pivoted cell."""
    cells = pivot_missing_edges(log)
    return cells.select(*LINE_COLS, "edge",
                        fx.explain_cell_en("cell", "edge").alias("explanation"))


def english_cells(entries: Column) -> Column:
    """Map edge -> English explanation of that edge's entries."""
    return F.transform_values(edge_cells(entries, _entry_as_text), lambda edge, cell: fx.explain_cell_en(cell, edge))


def translate_lot_fields(log: DataFrame) -> DataFrame:
    """Detail of every missing link with field names translated by trace type."""
    lines = missing_entry_lines(log, F.col(rules.TRACE_TYPE))
    exploded = lines.select(*LINE_COLS, rules.TRACE_TYPE, F.explode("entries").alias("e"))
    return exploded.select(
        *LINE_COLS, F.col("e.pos").alias("pos"), rules.TRACE_TYPE,
        fx.translate_detail(F.col(rules.TRACE_TYPE), F.col("e.edge"), F.col("e.detail"))
        .alias("detail_fr"))


def french_cells(entries: Column, trace_type: Column) -> Column:
    """Map edge -> French sentences for that edge's entries."""
    def render(e):
        return fx.french_sentence(
            e["edge"], e["entity"], fx.translate_detail(trace_type, e["edge"], e["detail"]))
    return edge_cells(entries, render)


def explain_missing_fr(log: DataFrame) -> DataFrame:
    """French explanation of every pivoted cell."""
    lines = missing_entry_lines(log, F.col(rules.TRACE_TYPE))
    return lines.select(
        *LINE_COLS,
        F.explode(french_cells(F.col("entries"), F.col(rules.TRACE_TYPE))).alias("edge", "explanation"))


def missing_edge_columns(log: DataFrame) -> DataFrame:
    """Distinct edges ranked by first appearance, with entry and line counts.

    Two partial aggregations (per edge and line, then per edge) keep a
    frequent edge from landing whole in one task.
    """
    entries = extract_missing_edges(log)
    per_line = entries.groupBy("edge", *LINE_COLS).agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos"))
    per_edge = per_line.groupBy("edge").agg(
        F.sum("n").alias("entries"), F.count(F.lit(1)).alias("lines"),
        F.min(F.struct(*LINE_COLS, "first_pos")).alias("first"))
    ranked = number_rows(per_edge, ["first", "edge"], "rank")
    return ranked.select("edge", "rank", "entries", "lines")


# --- duplicates and repeats ------------------------------------------------------

def drop_all_duplicates(log: DataFrame,
                        ignored: Sequence[str] = rules.DUPLICATE_IGNORED_COLUMNS) -> DataFrame:
    """Lines that have no duplicate; every member of a duplicate group goes.

    A group keeps its line only when its smallest and largest line keys are
    the same line.  That single aggregation needs no line de-duplication
    and no join back, and partial aggregation absorbs a hot group.
    """
    subset = [c for c in log.columns if c not in ignored]
    carried = [c for c in log.columns if c in ignored]
    first = F.min(F.struct(*LINE_COLS, *[c for c in carried if c not in LINE_COLS]))
    last = F.max(F.struct(*LINE_COLS))
    groups = log.groupBy(*subset).agg(first.alias("__first"), last.alias("__last"))
    keep = groups.where(
        (F.col("__first")[rules.LOG_FILE] == F.col("__last")[rules.LOG_FILE])
        & (F.col("__first")[rules.LINE_NO] == F.col("__last")[rules.LINE_NO]))
    return keep.select(*[F.col(f"__first.{c}").alias(c) if c in carried else F.col(c)
                         for c in log.columns])


def blank_repeats(df: DataFrame, keys: Sequence[str], protected: Sequence[str],
                  source: DataFrame | None = None) -> DataFrame:
    """Keep the first line per key whole; blank unprotected cells of later lines.

    Later lines are kept, with every unprotected column (the keys included)
    set to ''; null keys form one group.  The first line of each key comes from a
    partially aggregated ``min`` over narrow rows (``source``, by default ``df``) and
    is joined back by line, so a key with very many lines is no hot join key.
    """
    firsts = (df if source is None else source).groupBy(*keys).agg(F.min(F.struct(*LINE_COLS)).alias("__first"))
    flags = firsts.select(*[F.col(f"__first.{c}").alias(c) for c in LINE_COLS], F.lit(True).alias("__is_first"))
    return df.join(flags, LINE_COLS, "left").select(*[
        F.col(c) if c in protected else
        F.when(F.col("__is_first"), F.col(c).cast("string")).otherwise(F.lit("")).alias(c)
        for c in df.columns])


# --- KPI -------------------------------------------------------------------------

KPI_KEYS = ["ParentType", "Manufacturer", "Date", "KPIType"]


def with_kpi_keys(lines: DataFrame, parent_type: str, error_type: str) -> DataFrame:
    """The countable ones of ``lines`` with their four KPI keys."""
    keyed = lines.select(
        *LINE_COLS, F.col(parent_type).alias("ParentType"), F.col(rules.MANUFACTURER).alias("Manufacturer"),
        fx.error_date(rules.CREATED_AT).alias("Date"), F.col(error_type).alias("__et"))
    keyed = keyed.where(F.col("__et").isNotNull() & F.col("ParentType").isNotNull()
                        & F.col("Manufacturer").isNotNull() & F.col("Date").isNotNull())
    return keyed.select(*LINE_COLS, "ParentType", "Manufacturer", "Date", fx.kpi_type("__et").alias("KPIType"))


def kpi_lines(log: DataFrame) -> DataFrame:
    """One row per countable line with its four KPI keys.

    Copies of a line are identical.  A stream remembers lines by their key alone,
    which keeps its lasting state small.
    """
    lines = with_kpi_keys(log.withColumn("__et", fx.error_type(rules.ERROR_MESSAGE)), rules.TRACE_TYPE, "__et")
    return lines.dropDuplicates(LINE_COLS) if log.isStreaming else lines.distinct()


def kpi_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*KPI_KEYS).agg(F.count(F.lit(1)).alias("Count"))


def number_kpi_rows(log: DataFrame) -> DataFrame:
    """Every countable line with the number of its KPI row and its position among that row's lines."""
    placed = number_within_groups(kpi_lines(log), KPI_KEYS, LINE_COLS, "position")
    rows = number_rows(placed.groupBy(*KPI_KEYS).agg(F.count(F.lit(1)).alias("Count")), KPI_KEYS, "TraceNumber")
    return placed.join(rows.drop("Count"), KPI_KEYS).select(
        *LINE_COLS, "TraceNumber", "position", *KPI_KEYS)


def stamp_kpi(numbered: DataFrame, *carried: str) -> DataFrame:
    """Numbered KPI counts as monitoring records, after the ``carried`` columns."""
    return numbered.select(
        *carried, F.lit(rules.KPI_TRACE_TYPE).alias("TraceType"), "TraceNumber", *KPI_KEYS,
        "Count", F.lit(rules.KPI_DEACTIVATED).alias("Deactivated"))


def number_kpi(counts: DataFrame) -> DataFrame:
    """Stamp and number KPI rows in ascending key order."""
    return stamp_kpi(number_rows(counts, KPI_KEYS, "TraceNumber"))


def error_kpi(log: DataFrame) -> DataFrame:
    """Daily duplicate / missing-link error counts per record type and manufacturer."""
    return number_kpi(kpi_counts(kpi_lines(log)))


def error_kpi_totals(log: DataFrame) -> DataFrame:
    """KPI totals across all dates per record type, manufacturer and KPI type."""
    daily = kpi_counts(kpi_lines(log))
    return daily.groupBy("ParentType", "Manufacturer", "KPIType").agg(
        F.sum("Count").alias("Count"), F.count(F.lit(1)).alias("days"),
        F.min("Date").alias("first_date"), F.max("Date").alias("last_date"))

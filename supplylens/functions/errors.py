"""Column expressions for validation-error messages.

Everything here builds native Spark expressions (regexes, higher-order
functions), so whole-stage code generation covers them and no row leaves
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supplylens import rules


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_regex(pattern: str) -> Column:
    return F.lit(pattern)


def error_type(message) -> Column:
    """Normalized error text: perfect duplicates first, then logical ones."""
    m = _col(message)
    perfect = F.replace(m, F.lit(rules.PERFECT_DUPLICATE_FROM), F.lit(rules.PERFECT_DUPLICATE_TO))
    # (?d): only '\n' ends a line for '.', as in Python's re.
    return F.regexp_replace(perfect, "(?d)" + rules.LOGICAL_DUPLICATE_PATTERN,
                            rules.LOGICAL_DUPLICATE_REPLACEMENT)


def quality_type(err_type, quality_rules=rules.QUALITY_TYPE_RULES,
                 default: str = rules.QUALITY_TYPE_DEFAULT) -> Column:
    """Data-quality label; later rules override earlier ones."""
    e = _col(err_type)
    out = F.lit(default)
    for needle, label in quality_rules:
        out = F.when(e.contains(needle), F.lit(label)).otherwise(out)
    return out


def section(err_type, prefixes=rules.SECTION_PREFIXES) -> Column:
    """Report section of a line, or null when no prefix matches."""
    e = _col(err_type)
    out = None
    for name, prefix in prefixes:
        cond = e.startswith(prefix)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


# ISO date-time as written: date, optional time after 'T' or a space,
# optional fraction, optional offset.  The offset is dropped, never applied.
_ISO_DATETIME = (r"^(\d{4}-\d{2}-\d{2}"
                 r"(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?)?)"
                 r"(?:Z|[+-]\d{2}(?::?\d{2})?)?\z")


def created_timestamp(created_at) -> Column:
    """Wall-clock creation time, or null when the text is not an ISO date-time."""
    local = F.replace(F.regexp_extract(_col(created_at), _ISO_DATETIME, 1), F.lit(","), F.lit("."))
    return local.try_cast("timestamp_ntz")


def error_date(created_at) -> Column:
    """Calendar day written in the creation time, or null."""
    return F.to_date(created_timestamp(created_at))


def time_since_error(created_at) -> Column:
    """Report date text ``yyyy / MM / dd`` of the creation time, or null."""
    return F.date_format(created_timestamp(created_at), "yyyy / MM / dd")


def kpi_type(err_type) -> Column:
    e = _col(err_type)
    return F.when(e.contains(rules.KPI_MISSING_MARKER), F.lit(rules.KPI_MISSING)) \
        .otherwise(F.lit(rules.KPI_DUPLICATE))


def edge_entity(edge) -> Column:
    """First all-capitals (optionally hyphenated) word of an edge name, else ''."""
    return F.regexp_extract(_col(edge), rules.ENTITY_PATTERN, 1)


def missing_entries(err_type) -> Column:
    """Array of (pos, edge, detail, entity) structs, one per missing link.

    Only missing-relationship messages carry links; other lines get an
    empty array.  Both group extractions walk the same matches, so zipping
    them pairs each edge with its own detail.
    """
    e = _col(err_type)
    edges = F.regexp_extract_all(e, _lit_regex(rules.EDGE_PATTERN), 1)
    details = F.regexp_extract_all(e, _lit_regex(rules.EDGE_PATTERN), 2)
    zipped = F.arrays_zip(edges.alias("edge"), details.alias("detail"))
    entries = F.transform(
        zipped,
        lambda x, i: F.struct(i.alias("pos"), x["edge"].alias("edge"),
                              x["detail"].alias("detail"),
                              edge_entity(x["edge"]).alias("entity")))
    is_missing = e.startswith(dict(rules.SECTION_PREFIXES)["missing"])
    empty = F.array().cast("array<struct<pos:int,edge:string,detail:string,entity:string>>")
    return F.when(is_missing, entries).otherwise(empty)


def _first_extract(text: Column, patterns) -> Column:
    out = None
    for p in reversed(patterns):
        found = F.regexp_extract(text, p, 1)
        out = found if out is None else F.when(found != "", found).otherwise(out)
    return out


def lot_name(text) -> Column:
    """Lot field name in a detail: a *Number* field, else a *Code* field, else ''."""
    return _first_extract(_col(text), rules.LOT_NAME_PATTERNS)


def lot_value(text) -> Column:
    """Lot value in a detail, found independently of the name, else ''."""
    return _first_extract(_col(text), rules.LOT_VALUE_PATTERNS)


def entry_text(edge, detail) -> Column:
    """An entry written back as ``edge (detail)``."""
    return F.concat(_col(edge), F.lit(" ("), _col(detail), F.lit(")"))


def named_lots(text) -> Column:
    """Array of (name, value) of the lots that a text names, looked for between its commas."""
    # Each regex runs once per part; the choices below read struct fields.
    parts = F.transform(F.split(_col(text), ","), lambda p: F.struct(
        F.regexp_extract(p, rules.LOT_NAME_PATTERNS[0], 1).alias("n1"),
        F.regexp_extract(p, rules.LOT_NAME_PATTERNS[1], 1).alias("n2"),
        F.regexp_extract(p, rules.LOT_VALUE_PATTERNS[0], 1).alias("v1"),
        F.regexp_extract(p, rules.LOT_VALUE_PATTERNS[1], 1).alias("v2")))
    named = F.transform(parts, lambda x: F.struct(
        F.when(x["n1"] != "", x["n1"]).otherwise(x["n2"]).alias("name"),
        F.when(x["v1"] != "", x["v1"]).otherwise(x["v2"]).alias("value")))
    return F.filter(named, lambda x: x["name"] != "")


def explain_cell_en(cell, edge) -> Column:
    """English sentences for one pivoted cell.

    The cell is split at every comma; a part naming a lot becomes
    ``<lot> <value> not found in <entity>``; other parts are dropped.
    """
    entity = edge_entity(edge)
    sentences = F.transform(
        named_lots(cell), lambda x: F.concat(x["name"], F.lit(" "), x["value"],
                                             F.lit(" not found in "), entity))
    return F.array_join(sentences, rules.CELL_SEPARATOR)


def field_rule_rows(field_rules=rules.FR_FIELD_RULES) -> list[tuple]:
    """Rules flattened to one (trace type, guard, old, new) row per replacement."""
    return [(t, g, old, new) for t, g, reps in field_rules for old, new in reps]


def translate_detail(trace_type, edge, detail, field_rules=rules.FR_FIELD_RULES) -> Column:
    """``(detail)`` with field names renamed to the other side's vocabulary.

    Rules are picked by the line's own trace type; a rule applies when the
    original entry text contains its guard.  The rules are a literal array
    folded with ``aggregate``, so the expression stays one node per rule.
    """
    t = _col(trace_type)
    text = entry_text(edge, detail)
    rule_array = F.array(*[
        F.struct(F.lit(rt).alias("t"), F.lit(g).cast("string").alias("g"),
                 F.lit(old).alias("old"), F.lit(new).alias("new"))
        for rt, g, old, new in field_rule_rows(field_rules)])
    start = F.concat(F.lit("("), _col(detail), F.lit(")"))

    def step(acc, r):
        applies = (r["t"] == t) & (r["g"].isNull() | F.coalesce(text.contains(r["g"]), F.lit(False)))
        return F.when(applies, F.replace(acc, r["old"], r["new"])).otherwise(acc)

    return F.aggregate(rule_array, start, step)


def french_sentence(edge, entity, detail_fr) -> Column:
    e = _col(edge)
    with_article = e.isin(*rules.FR_DOWNSTREAM_WITH_ARTICLE)
    upstream = e.contains(rules.FR_UPSTREAM_MARKER)
    head = F.concat(F.lit("Absence "), _col(entity))
    return (F.when(with_article, F.concat(head, F.lit(" aval dont un "), _col(detail_fr)))
            .when(upstream, F.concat(head, F.lit(" amont dont "), _col(detail_fr)))
            .otherwise(F.concat(head, F.lit(" aval dont "), _col(detail_fr))))


def report_stem(file_name) -> Column:
    """First three ``_`` tokens of a file name; the whole name if fewer."""
    f = _col(file_name)
    n_sep = F.size(F.split(f, "_")) - 1
    return F.when(n_sep >= 3, F.substring_index(f, "_", 3)).otherwise(f)


def integer_text(text) -> Column:
    """Integer written as text (surrounding spaces ignored), else null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("bigint"))


def percent_label(part, total) -> Column:
    """``100 * part / total`` rounded half up to two decimals, as ``12.34%``.

    Integer arithmetic on hundredths of a percent keeps the rounding exact
    at any table size: cents = floor((20000 * part + total) / (2 * total)).
    Null when ``total`` is 0 or null.
    """
    p = _col(part).cast("bigint")
    t = _col(total).cast("bigint")
    x = F.lit(20000) * p + t
    y = F.lit(2) * t
    # x - (x mod y) is a multiple of y, so the decimal division is exact.
    cents = F.when(t > 0, ((x - F.pmod(x, y)).cast("decimal(38,0)")
                           / y.cast("decimal(38,0)")).cast("bigint"))
    whole = ((cents - F.pmod(cents, F.lit(100))) / 100).cast("bigint")
    return F.concat(whole.cast("string"), F.lit("."),
                    F.lpad(F.pmod(cents, F.lit(100)).cast("string"), 2, "0"), F.lit("%"))

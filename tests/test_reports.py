"""Wide report, pack and watermarked-KPI jobs, checked against the narrow
queries that have reference SQL (and so are checked exactly elsewhere).

* every pivoted cell of a report's missing section is the explanation the
  per-cell query gives for that line and edge, or ``''``;
* section sizes equal the per-file section counts;
* repeats of a trace keep only protected columns;
* written reports and packs read back to exactly what was computed;
* closed days of the watermarked KPI carry the batch KPI's counts, and a
  line arriving after its day closed is not counted;
* the exact KPI stream over two drops with redelivered lines and a restart
  equals the batch KPI.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from supplylens.plans import packs, reports, streams, triage

LINE = ("log_file", "line_no")


def _rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(tuple(v.items()) if isinstance(v, dict) else v for v in r)
                   for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def report_en(spark, tables_medium):
    return triage.quality_report_en(spark, tables_medium).persist()


@pytest.fixture(scope="module")
def report_fr(spark, tables_medium):
    return triage.quality_report_fr(spark, tables_medium).persist()


@pytest.mark.parametrize("language", ["en", "fr"])
def test_missing_cells_are_the_explanations(spark, tables_medium, report_en, report_fr, language):
    report = report_en if language == "en" else report_fr
    explain = triage.explain_missing_en if language == "en" else triage.explain_missing_fr
    cells = {(r.log_file, r.line_no, r.edge): r.explanation
             for r in explain(spark, tables_medium).collect()}
    assert cells, "the medium error log has missing links"
    missing = report.where(F.col("section") == "missing").select(*LINE, "missing_links").collect()
    assert {(r.log_file, r.line_no, e): text for r in missing for e, text in r.missing_links.items()} == cells


def test_english_report_holds_the_kpi(spark, tables_medium, report_en):
    kpi = triage.error_kpi_table(spark, tables_medium).withColumn("TraceNumber", F.col("TraceNumber").cast("string"))
    assert _rows(report_en.where(F.col("section") == "kpi"), kpi.columns) == _rows(kpi)


@pytest.mark.parametrize("language", ["en", "fr"])
def test_section_sizes_match_counts(spark, tables_medium, report_en, report_fr, language):
    report = report_en if language == "en" else report_fr
    counts = triage.report_section_counts(spark, tables_medium).collect()
    got = Counter((r.section, r.log_file) for r in report.select("section", "log_file").collect())
    for r in counts:
        for section in ("logical", "perfect", "missing"):
            assert got.get((section, r.log_file), 0) == r[section], (section, r.log_file)


@pytest.mark.parametrize("language", ["en", "fr"])
def test_repeats_of_a_trace_are_blanked(spark, tables_medium, report_en, report_fr, language):
    report = report_en if language == "en" else report_fr
    key = "ParentId" if language == "en" else "trace_id"
    protected = set(LINE) | {"section", "missing_links", "ParentType", "TraceNumber", "TraceType",
                             "ErrorType", "trace_type", "trace_number"}
    protected |= {c for c in report.columns if c.startswith("c_")}
    missing = report.where(F.col("section") == "missing")
    log = triage.error_log(spark, tables_medium).dropDuplicates(list(LINE))
    # The first missing-relationship line of each trace (null traces are one group).
    first = {}
    for r in log.where(F.col("error_message").startswith("Missing relationship")) \
            .select("trace_id", *LINE).collect():
        k = r.trace_id
        if k not in first or (r.log_file, r.line_no) < first[k]:
            first[k] = (r.log_file, r.line_no)
    firsts = set(first.values())
    kpi_only = {"Date", "KPIType", "Count", "Deactivated"}
    free = [c for c in missing.columns if c not in protected | kpi_only]
    assert key in free
    blanked = kept = 0
    for row in missing.collect():
        if (row.log_file, row.line_no) in firsts:
            kept += 1
        else:
            blanked += 1
            assert all(row[c] == "" for c in free), (row.log_file, row.line_no)
    assert kept == len(firsts) and blanked > 0


@pytest.mark.parametrize("language", ["en", "fr"])
def test_written_report_reads_back_exactly(spark, tables_medium, report_en, report_fr, language):
    report = report_en if language == "en" else report_fr
    written = triage.write_error_report(spark, tables_medium, language)
    assert sorted(written.columns) == sorted(report.columns)
    assert _rows(written, report.columns) == _rows(report)


def test_report_drops_all_null_columns(spark):
    # Made-up lines: `unused` is null everywhere and must not reach any section.
    rows = [
        ("f.csv", 1, "T1", "TYPE", "1", "M", "2024-05-01T10:00:00", None,
         "Duplicate with 7", None),
        ("f.csv", 2, "T2", "TYPE", "2", "M", "2024-05-02T10:00:00", None,
         "Missing relationship: trace->PACK (C.LotNumber: L9)", None),
        ("f.csv", 3, None, None, None, None, None, None, None, None),
    ]
    log = spark.createDataFrame(rows, (
        "log_file string, line_no bigint, trace_id string, trace_type string, "
        "trace_number string, manufacturer string, created_at string, error_code string, "
        "error_message string, unused string"))
    report = reports.quality_report_en(log)
    for section in report.sections().values():
        assert "unused" not in section.columns
    assert report.logical.count() == 0
    assert report.perfect.count() == 1
    missing = report.missing.collect()
    assert len(missing) == 1 and missing[0]["missing_links"] == {
        "trace->PACK": "LotNumber L9 not found in PACK"}


def test_supplier_packs_hold_the_pack_rows_and_mapped_cells(spark, tables_medium):
    built = packs.build_supplier_packs(spark, tables_medium)
    keys = ["nom_fournisseur", "product_type", "ref_produits", "TraceNumber", "TraceType",
            "Deactivated"]
    assert _rows(built, keys) == _rows(packs.pack_rows(spark, tables_medium), keys)
    cells = {(r.nom_fournisseur, r.product_type, r.ref_produits, r.field): r.value
             for r in packs.map_template_columns(spark, tables_medium).collect()}
    fields = [c for c in built.columns if c not in keys]
    for row in built.collect():
        for f in fields:
            want = cells.get((row.nom_fournisseur, row.product_type, row.ref_produits, f))
            assert row[f] == want, (row.ref_produits, f)


def test_watermarked_kpi_closes_days_with_batch_counts(spark, tables_medium, scratch):
    closed = streams.error_kpi_watermarked(spark, tables_medium, f"{scratch}/wm")
    batch = triage.error_kpi_table(spark, tables_medium).drop("TraceNumber")
    cols = batch.columns
    got = _rows(closed, cols)
    want = _rows(batch)
    assert not (got - want), list((got - want).elements())[:3]
    last_day = max(r.Date for r in batch.select("Date").collect())
    # With every line in one batch nothing is late: each day that ends at
    # least the lateness bound before the newest line is closed and complete.
    bound = last_day - dt.timedelta(days=4)
    old = Counter({k: v for k, v in want.items() if k[cols.index("Date")] <= bound})
    assert not (old - got)


def test_kpi_stream_across_drops_equals_batch(spark, tables_medium, scratch):
    """Lines in two drops, the second repeating some lines of the first, with a
    restart between: the streamed KPI equals the batch KPI over the table."""
    import os
    import pyarrow.parquet as pq
    from supplylens.streaming import kpi
    table = pq.read_table(f"{tables_medium}/error_log.parquet")
    drop = f"{scratch}/drop"
    os.makedirs(drop)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{drop}/log_1.parquet")
    out = f"{scratch}/kpi"
    kpi.run_error_kpi_stream(spark, drop, out, file_glob="log_*.parquet")
    # The second drop redelivers the last thousand lines of the first.
    pq.write_table(table.slice(max(half - 1000, 0)), f"{drop}/log_2.parquet")
    streamed = kpi.run_error_kpi_stream(spark, drop, out, file_glob="log_*.parquet")
    batch = triage.error_kpi_table(spark, tables_medium)
    assert _rows(streamed, batch.columns) == _rows(batch)


def test_watermarked_kpi_drops_lines_after_their_day_closed(spark, scratch):
    """Made-up lines: a day closes once the watermark passes it; a line for
    that day arriving in a later drop is not counted."""
    import os
    import pyarrow as pa
    import pyarrow.parquet as pq
    from supplylens.streaming import kpi
    names = ["log_file", "line_no", "trace_type", "manufacturer", "created_at", "error_message"]

    def drop_file(rows, path):
        cols = list(zip(*rows))
        pq.write_table(pa.table({n: pa.array(c, pa.int64() if n == "line_no" else pa.string())
                                 for n, c in zip(names, cols)}), path)

    drop = f"{scratch}/drop"
    os.makedirs(drop)
    drop_file([("a.csv", i, "LOT", "M", f"2024-03-{d:02d}T10:00:00", "Duplicate with 9")
               for i, d in enumerate([1, 1, 2, 10], start=1)], f"{drop}/log_1.parquet")
    out = f"{scratch}/wm"
    kpi.run_error_kpi_watermarked(spark, drop, out, lateness="3 days", file_glob="log_*.parquet")
    drop_file([("b.csv", 1, "LOT", "M", "2024-03-01T12:00:00", "Duplicate with 9"),
               ("b.csv", 2, "LOT", "M", "2024-03-20T12:00:00", "Duplicate with 9")],
              f"{drop}/log_2.parquet")
    closed = kpi.run_error_kpi_watermarked(spark, drop, out, lateness="3 days",
                                           file_glob="log_*.parquet")
    days = {(r.Date.isoformat(), r.Count) for r in closed.collect()}
    # 2024-03-01 closed after the first drop with two lines; the late third
    # line for it is dropped.  2024-03-10 closes once the 20th arrives.
    assert ("2024-03-01", 2) in days and ("2024-03-02", 1) in days
    assert ("2024-03-10", 1) in days
    assert all(d != "2024-03-20" for d, _ in days)

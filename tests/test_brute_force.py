"""Queries without reference SQL, checked against plain-Python brute force.

* trace clusters: union-find over the trace/lot links computed in DuckDB;
* approximate distinct counts and quantiles: exact values within the
  promised error;
* landed feed files: Python's own codecs and csv module.
"""

from __future__ import annotations

import csv
import io
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from supplylens.plans import catalog, streams, triage

from oracle import duckdb_rows, reference_sql

LINES = "(SELECT DISTINCT ON (log_file, line_no) * FROM error_log)"


def _lot_links(tables):
    """(trace, lot) pairs: lots a trace misses and lots a trace carries."""
    sql = reference_sql("extract_lot")
    missing_sql = (
        f"WITH e AS ({sql}) SELECT DISTINCT l.trace_id, e.lot_value FROM e "
        f"JOIN {LINES} l USING (log_file, line_no) "
        "WHERE l.trace_id IS NOT NULL AND e.lot_value <> ''")
    carried_sql = (f"SELECT DISTINCT trace_id, c_lot_number FROM {LINES} "
                   "WHERE trace_id IS NOT NULL AND c_lot_number IS NOT NULL")
    _, missing = duckdb_rows(tables, missing_sql)
    _, carried = duckdb_rows(tables, carried_sql)
    return missing, carried


def _components(missing, carried):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    carriers = defaultdict(set)
    for trace, lot in carried:
        carriers[lot].add(trace)
    linked = set()
    for trace, lot in missing:
        for other in carriers.get(lot, ()):
            if other != trace:
                for t in (trace, other):
                    parent.setdefault(t, t)
                union(trace, other)
                linked.update((trace, other))
    groups = defaultdict(list)
    for t in linked:
        groups[find(t)].append(t)
    out = {}
    for members in groups.values():
        least = min(members)
        for t in members:
            out[t] = (least, len(members))
    return out


@pytest.mark.parametrize("which", ["tables_medium", "tables_odd"])
def test_trace_lot_components_match_union_find(spark, request, which):
    tables = request.getfixturevalue(which)
    want = _components(*_lot_links(tables))
    got = {r.trace_id: (r.component, r.size) for r in triage.trace_lot_components(spark, tables).collect()}
    assert got == want


def test_trace_lot_components_hand_built(spark):
    # Made-up lines: A misses L1 carried by B; B misses L2 carried by C;
    # D carries L3 that nobody misses; E misses L4 that only E carries.
    rows = [
        ("f.csv", 1, "A", "Missing relationship: X->Y (C.LotNumber: L1)", None),
        ("f.csv", 2, "B", "x", "L1"),
        ("f.csv", 3, "B", "Missing relationship: X->Y (C.LotNumber: L2)", None),
        ("f.csv", 4, "C", "x", "L2"),
        ("f.csv", 4, "C", "x", "L2"),
        ("f.csv", 5, "D", "x", "L3"),
        ("f.csv", 6, "E", "Missing relationship: X->Y (C.LotNumber: L4)", "L4"),
    ]
    log = spark.createDataFrame(
        rows, "log_file string, line_no bigint, trace_id string, error_message string, "
              "c_lot_number string")
    from supplylens.operators import graph
    got = {r.trace_id: (r.component, r.size) for r in graph.trace_lot_components(log).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3)}


@pytest.mark.parametrize("which", ["tables_medium", "tables_odd"])
def test_approx_distinct_traces_within_five_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = dict(((m, d), n) for m, d, n in duckdb_rows(tables, (
        "WITH d AS (SELECT manufacturer, trace_id, "
        f"({_date_expr()}) AS Date FROM {LINES}) "
        "SELECT manufacturer, Date, count(DISTINCT trace_id) FROM d "
        "WHERE trace_id IS NOT NULL AND manufacturer IS NOT NULL AND Date IS NOT NULL "
        "GROUP BY ALL"))[1])
    got = {(r.manufacturer, r.Date): r.traces
           for r in triage.approx_distinct_traces(spark, tables).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def _date_expr() -> str:
    sql = reference_sql("error_dates")
    match = re.search(r"(CAST\(CASE WHEN regexp_full_match\(created_at.*?AS DATE\)) AS Date", sql)
    assert match, "error_dates SQL has the Date expression"
    return match.group(1)


@pytest.mark.parametrize("which", ["tables_medium", "tables_odd"])
def test_error_lag_quantiles_rank_error(spark, request, which):
    tables = request.getfixturevalue(which)
    _, rows = duckdb_rows(tables, (
        f"SELECT log_file, ({_date_expr()}) AS Date FROM {LINES}"))
    pattern = re.compile(r"^traceerr_([^_]+)_(\d{8})_(\d+)\.csv$")
    import datetime as dt
    lags = defaultdict(list)
    for log_file, day in rows:
        m = pattern.match(log_file)
        if not m or day is None:
            continue
        try:
            export = dt.datetime.strptime(m.group(2), "%Y%m%d").date()
        except ValueError:
            continue
        lags[m.group(1)].append((export - day).days)
    got = {r.site: r for r in triage.error_lag_quantiles(spark, tables).collect()}
    assert set(got) == set(lags)
    for site, values in lags.items():
        values.sort()
        n = len(values)
        row = got[site]
        assert row.lines == n and row.max_lag == values[-1]
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            # Some rank held by value v is within 1% of n of the exact rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (site, q, v, target)


# ---------------------------------------------------------------- landed files

def _normalize(header: str) -> str:
    name = re.sub(r"\s+", "_", header.strip())
    return "".join(ch for ch in name if ch == "_" or ch.isalpha() or ch.isdigit())


def _records(text: str):
    return [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";", quotechar='"') if r]


def _kind(name: str):
    upper = name.upper()
    if "FOURNISSEUR" in upper:
        return "fournisseur"
    if "PRODUIT" in upper:
        return "produit"
    return None


def _decode(kind: str, content: bytes):
    width = 19 if kind == "fournisseur" else 33
    attempts = ["cp1252"] if kind == "fournisseur" else ["cp1252", "utf-8"]
    for enc in attempts:
        try:
            text = content.decode(enc)
        except UnicodeDecodeError:
            continue
        if kind == "fournisseur":
            return text
        data = [c for rec in _records(text)[1:] for c in rec[:width]]
        if not any("Ã" in c or "�" in c for c in data):
            return text
    return None


def _landed(tables):
    return pq.read_table(f"{tables}/landed_files.parquet").to_pylist()


@pytest.mark.parametrize("which", ["tables_medium", "tables_odd"])
def test_normalize_headers_match_python(spark, request, which):
    tables = request.getfixturevalue(which)
    want = set()
    for f in _landed(tables):
        if _kind(f["file_name"]) is None:
            continue
        text = f["content"].decode("cp1252", errors="replace")
        recs = _records(text)
        for pos, raw in enumerate(recs[0] if recs else [], start=1):
            want.add((f["file_name"], pos, raw, _normalize(raw)))
    got = {tuple(r) for r in catalog.normalize_headers(spark, tables).collect()}
    assert got == want


def _ingest_brute_force(files):
    last = {}
    for f in sorted(files, key=lambda f: (f["modified"], f["file_name"])):
        kind = _kind(f["file_name"])
        if kind is None:
            continue
        text = _decode(kind, f["content"])
        if text is None:
            continue
        width = 19 if kind == "fournisseur" else 33
        recs = _records(text)
        names = [_normalize(h) for h in recs[0][:width]]
        for rec in recs[1:]:
            row = {}
            for n, c in zip(names, rec[:width]):
                row.setdefault(n, c if c != "" else None)
            ref = row.get("ref_produit")
            if ref is None:
                continue
            last[(kind, ref)] = (kind, ref, f["file_name"], row.get("nom_fournisseur"),
                                 row.get("nom_du_produit"), row.get("Type_de_produit"))
    return set(last.values())


@pytest.mark.parametrize("which", ["tables_medium", "tables_odd", "tables_large"])
def test_ingest_new_files_match_python(spark, request, which, scratch):
    tables = request.getfixturevalue(which)
    want = _ingest_brute_force(_landed(tables))
    got = streams.ingest_new_files(spark, tables, f"{scratch}/ingest")
    assert got.columns == ["kind", "ref_produit", "source_file", "nom_fournisseur",
                           "nom_du_produit", "Type_de_produit"]
    assert {tuple(r) for r in got.collect()} == want


def test_ingest_restart_equals_one_run(spark, tables_medium, scratch):
    """Files arriving in two drops, with a restart between, give the same tables."""
    table = pq.read_table(f"{tables_medium}/landed_files.parquet")
    drop = f"{scratch}/drop"
    import os
    os.makedirs(drop)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{drop}/landed_files_1.parquet")
    from supplylens.streaming import ingest
    out = f"{scratch}/two_runs"
    ingest.run_ingest(spark, drop, out, file_glob="landed_files_*.parquet")
    pq.write_table(table.slice(half), f"{drop}/landed_files_2.parquet")
    ingest.run_ingest(spark, drop, out, file_glob="landed_files_*.parquet")
    # A third start finds nothing new and changes nothing.
    ingest.run_ingest(spark, drop, out, file_glob="landed_files_*.parquet")
    two = {tuple(r) for r in ingest.ingested_lines(spark, out).collect()}
    one = {tuple(r) for r in streams.ingest_new_files(spark, tables_medium, f"{scratch}/one").collect()}
    assert two == one


def test_merge_when_paired_waits_for_both_kinds(spark, tables_medium, scratch):
    """Only supplier files decode here, so no merge happens and the catalog stays."""
    got = streams.merge_when_paired(spark, tables_medium, f"{scratch}/paired")
    stored = spark.read.parquet(f"{tables_medium}/catalog.parquet")
    assert {tuple(r) for r in got.select(*stored.columns).collect()} == \
        {tuple(r) for r in stored.collect()}


def test_merge_when_paired_two_drops_equal_batch_refresh(spark, tables_large, scratch):
    """Supplier files first (no merge), product files later (merge): the catalog
    equals the batch refresh over all files."""
    import os
    import pyarrow.compute as pc
    from supplylens.streaming import ingest
    table = pq.read_table(f"{tables_large}/landed_files.parquet")
    is_supplier = pc.match_substring(pc.utf8_upper(table["file_name"]), "FOURNISSEUR")
    drop = f"{scratch}/drop"
    os.makedirs(drop)
    initial = spark.read.parquet(f"{tables_large}/catalog.parquet")
    out = f"{scratch}/paired"
    pq.write_table(table.filter(is_supplier), f"{drop}/landed_1.parquet")
    ingest.run_ingest(spark, drop, out, file_glob="landed_*.parquet", merge=True,
                      initial_catalog=initial)
    assert ingest.last_merge(spark, out) == -1
    pq.write_table(table.filter(pc.invert(is_supplier)), f"{drop}/landed_2.parquet")
    ingest.run_ingest(spark, drop, out, file_glob="landed_*.parquet", merge=True,
                      initial_catalog=initial)
    assert ingest.last_merge(spark, out) == 1
    streamed = ingest.current_catalog(spark, out, initial)
    batch = catalog.refresh_catalog_from_files(spark, tables_large)
    cols = batch.columns
    assert sorted(streamed.columns) == sorted(cols)
    rows = streamed.select(*cols).collect()
    assert len(rows) == batch.count()
    assert {tuple(r) for r in rows} == {tuple(r) for r in batch.collect()}

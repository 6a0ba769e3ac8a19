"""Order-dependent steps on made-up tables where one key holds most rows.

The numbering helpers and the supplier-assignment periods must give the
same answer whether a key's rows sit in one partition or are spread over
many, so the inputs here are spread over many small partitions.
"""

from __future__ import annotations

import datetime as dt

from supplylens.operators import catalog as cat
from supplylens.operators.ordering import number_rows, number_within_groups


def test_number_rows_is_contiguous_over_a_hot_key(spark):
    # Made-up rows: key "hot" holds 3000 of 3100 rows.
    rows = [("hot", i) for i in range(3000)] + [(f"k{i}", i) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, v bigint").repartition(16)
    got = number_rows(df, ["k", "v"], "n", partitions=16).collect()
    ordered = sorted(rows)
    assert sorted((r.n, r.k, r.v) for r in got) == [(i + 1, k, v) for i, (k, v) in enumerate(ordered)]


def test_number_within_groups_over_a_hot_group(spark):
    rows = [("hot", i) for i in range(2000)] + [("cold", i) for i in range(7)] + [(None, 5), (None, 1)]
    df = spark.createDataFrame(rows, "g string, v bigint").repartition(16)
    got = {(r.g, r.v): r.n for r in number_within_groups(df, ["g"], ["v"], "n").collect()}
    assert all(got[("hot", i)] == i + 1 for i in range(2000))
    assert all(got[("cold", i)] == i + 1 for i in range(7))
    assert got[(None, 1)] == 1 and got[(None, 5)] == 2


def test_supplier_periods_on_a_hot_reference(spark):
    # Made-up feed lines: reference R has 1500 lines whose supplier changes
    # every 100 lines (S0, S1, null, S0, ...); reference Q has two lines.
    base = dt.datetime(2024, 1, 1)
    suppliers = ["S0", "S1", None]
    rows = []
    for i in range(1500):
        rows.append(("R", suppliers[(i // 100) % 3], base + dt.timedelta(minutes=i), "f.csv", i))
    rows.append(("Q", "S9", base, "g.csv", 1))
    rows.append(("Q", "S9", base + dt.timedelta(days=1), "g.csv", 2))
    feed = spark.createDataFrame(
        rows, "ref_produit string, nom_fournisseur string, file_modified timestamp_ntz, "
              "source_file string, line_no bigint").repartition(16)
    got = cat.supplier_assignment_history(feed).orderBy("ref_produit", "valid_from").collect()
    r_periods = [r for r in got if r.ref_produit == "R"]
    assert len(r_periods) == 15
    for j, p in enumerate(r_periods):
        assert p.nom_fournisseur == suppliers[j % 3]
        assert p.lines == 100
        assert p.valid_from == base + dt.timedelta(minutes=100 * j)
        end = None if j == 14 else base + dt.timedelta(minutes=100 * (j + 1))
        assert p.valid_to == end and p.current == (end is None)
    q = [r for r in got if r.ref_produit == "Q"]
    assert [(p.lines, p.current) for p in q] == [(2, True)]

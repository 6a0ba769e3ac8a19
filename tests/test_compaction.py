"""Update logs of the feed stream: compacted, interrupted and merged by changes alone."""

from __future__ import annotations

import datetime
import os

import pytest

from supplylens import rules
from supplylens.operators import catalog as cat
from supplylens.streaming import ingest, logs

FILES = "file_name string, modified timestamp_ntz, content binary"


def land(spark, folder, n: int) -> None:
    """Two made-up feed files that update two products each and share one of them."""
    when = datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=n)
    rows = [(f"fournisseur_{n}.csv", when, bytearray(f"ref_produit;usine\nP{n};u{n}\nP{n // 2};again{n}\n".encode())),
            (f"produit_{n}.csv", when, bytearray(f"ref_produit;collection\nP{n};c{n}\nP0;{'' if n % 2 else n}\n".encode()))]
    spark.createDataFrame(rows, FILES).coalesce(1).write.parquet(f"{folder}/{n}.parquet")


@pytest.fixture()
def initial(spark):
    columns = ", ".join(f"{c} string" for c in rules.CATALOG_COLUMNS)
    rows = [tuple(f"P{i}" if c == rules.CATALOG_KEY else "old" if c in ("usine", "collection") else None
                  for c in rules.CATALOG_COLUMNS) for i in range(40)]
    return spark.createDataFrame(rows, columns)


def tables(spark, out, initial) -> list:
    found = [ingest.base_table(spark, out, kind) for kind in ingest.KINDS] + [ingest.current_catalog(spark, out, initial)]
    return [sorted(map(str, t.select(*sorted(t.columns)).collect())) for t in found]


def test_compacted_logs_give_the_same_tables(spark, tmp_path, initial, monkeypatch):
    out = {every: f"{tmp_path}/every{every}" for every in (2, 1000)}
    whole = initial
    for n in range(6):
        land(spark, tmp_path / "in", n)
        for every, path in out.items():
            ingest.run_ingest(spark, f"{tmp_path}/in/*", path, merge=True, initial_catalog=initial, compact_every=every)
        # What a merge that rewrites the whole catalog gives.
        sides = [ingest.base_table(spark, out[1000], kind, since_batch=n - 1) for kind in ingest.KINDS]
        whole = cat.merge_keep_existing(whole, cat.join_supplier_product(*sides))
        whole = spark.createDataFrame(whole.collect(), whole.schema)
    assert tables(spark, out[2], initial) == tables(spark, out[1000], initial)
    assert tables(spark, out[2], initial)[2] == sorted(map(str, whole.select(*sorted(whole.columns)).collect()))
    changes = spark.read.parquet(f"{out[2]}/catalog_changes").groupBy("merged_at").count().collect()
    assert len(changes) == 6 and max(r["count"] for r in changes) <= 3
    # Readers need no batch before the last run.
    assert logs.latest_run(spark, out[2], "base_produit")[0] == 5

    def stop(*_):
        raise RuntimeError("stopped")

    # A compaction that stops before its run is listed leaves every table as it was.
    before = tables(spark, out[1000], initial)
    monkeypatch.setattr(type(spark), "createDataFrame", stop)
    with pytest.raises(RuntimeError):
        ingest.compact(spark, out[1000], 5, initial)
    monkeypatch.undo()
    assert os.listdir(f"{out[1000]}/runs") == ["base_fournisseur-tables"]
    assert tables(spark, out[1000], initial) == before
    ingest.compact(spark, out[1000], 5, initial)
    assert tables(spark, out[1000], initial) == before

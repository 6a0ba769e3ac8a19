"""Clusters of vectors against plain integer arithmetic."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from supplylens.llm import centroids


def clustered_one_by_one(rows, clusters: int, rounds: int) -> list[tuple]:
    kept = [(i, v) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    vectors = np.floor(256 * np.array([v for _, v in kept], np.float64)).astype(np.int64).reshape(-1, 64)
    order = sorted(range(len(kept)), key=lambda i: hashlib.sha256(f"2:{kept[i][0]}".encode()).hexdigest())
    centres = vectors[order[:clusters]].copy()
    for last in [False] * rounds + [True]:
        distances = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
        own = distances.argmin(axis=1)
        for c in range(0 if last else len(centres)):
            if (own == c).any():
                centres[c] = vectors[own == c].sum(axis=0) // (own == c).sum()
    return sorted((i, int(c), int(d[c]), centres[c].tolist()) for (i, _), c, d in zip(kept, own, distances, strict=True))


@pytest.mark.parametrize("scale", [0.3, 1e5])
def test_clusters_of_odd_rows(spark, scale):
    random = np.random.default_rng(2)
    vectors = (random.normal(size=(90, 64)) * scale).astype(np.float32).tolist()
    rows = [(i, v, i) for i, v in enumerate(vectors)] + [(3, vectors[3], 0), (100, [0.0] * 64, 0), (101, None, 0), (102, [], 0)]
    rows += [(103, vectors[0][:63], 0), (104, [*vectors[0][:63], None], 0), (105, [*vectors[0][:63], float("nan")], 0),
             (106, [*vectors[0][:63], float("-inf")], 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, cluster int")
    found = centroids.cluster_vectors(table, clusters=7, rounds=3)
    got = sorted(tuple(r) for r in found.members.join(found.centroids, "cluster")
                 .select("vec_id", "cluster", "distance", "centroid").collect())
    assert got == clustered_one_by_one([r[:2] for r in rows], 7, 3) and len(got) == 92
    totals = {r["cluster"]: (r["cluster_inertia"], r["inertia"]) for r in found.centroids.collect()}
    assert sum(own for own, _ in totals.values()) == sum(r[2] for r in got) == totals[0][1]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 64), (None, [-2.0] * 64)], "vec_id int, embedding array<double>")
    found = centroids.cluster_vectors(table)
    assert sorted((r["cluster"], r["distance"]) for r in found.members.collect()) == [(0, 0), (1, 0)]
    assert centroids.cluster_vectors(table.limit(0)).members.count() == 0

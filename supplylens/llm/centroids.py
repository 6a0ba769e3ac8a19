"""Cluster integer vectors of 64 components around centroids by counting bits.

A vector is kept as bit planes: plane ``b`` holds bit ``b`` of all 64 components in one
64-bit number, in two's complement.  The dot product of two vectors is then a
weighted sum of the bits that each plane of one has in common with each plane of the other, so distances are
exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.session import saved

COMPONENTS = 64
_ROWS = 2048


class Clusters(NamedTuple):
    """``members`` has a row per vector, ``centroids`` one per cluster."""

    members: DataFrame
    centroids: DataFrame


def plane_weights(planes: int) -> np.ndarray:
    """What a bit of each plane counts; the last plane is the sign's."""
    weights = np.int64(1) << np.arange(planes)
    weights[-1] = -weights[-1]
    return weights


def pack(components: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes of vectors: one row per plane, a column per vector."""
    bits = (components[None, :, :] >> np.arange(planes)[:, None, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def unpack(planes: np.ndarray) -> np.ndarray:
    """The components of vectors, one row per vector."""
    bits = np.unpackbits(np.ascontiguousarray(planes)[:, :, None].view(np.uint8), axis=2, bitorder="little")
    total = np.zeros(bits.shape[1:], np.int64)
    for weight, plane in zip(plane_weights(len(planes)), bits, strict=True):
        total += weight * plane
    return total


def dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot product of every vector in ``a`` with the one vector, or the vector in the same column, of ``b``."""
    common = np.bitwise_count(a[:, None, :] & b[None, :, :]).reshape(len(a) * len(b), -1)
    weights = np.multiply.outer(plane_weights(len(a)), plane_weights(len(b))).ravel()
    # Doubles are exact up to 2 ** 53, and 64 products of two components add six bits.
    kind = np.float64 if len(a) + len(b) + 6 < 53 else np.int64
    return (weights.astype(kind) @ common.astype(kind)).astype(np.int64)


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the centroid nearest to each vector; the smaller number wins ties."""
    own = dots(planes, planes)
    distances = np.stack([own - 2 * dots(planes, c[:, None]) + dots(c[:, None], c[:, None]) for c in centroids.T])
    cluster = distances.argmin(axis=0)
    return cluster, distances[cluster, np.arange(len(cluster))]


def _read_planes(batches: Iterator[pa.RecordBatch], planes: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            packed = part.column("planes").flatten().to_numpy().view(np.uint64)
            yield part, np.ascontiguousarray(packed.reshape(-1, planes).T)


def _packed(vectors: DataFrame, key: str, column: str) -> tuple[DataFrame, int]:
    """(key, planes) of the usable vectors, and the number of planes that hold all their components."""
    scaled = F.transform(column, lambda x: F.floor(256 * x.cast("double")))
    usable = (F.size(column) == COMPONENTS) & F.forall(
        column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    kept = vectors.where(usable).select(F.col(key).alias("key"), scaled.alias("components"))
    ends = kept.agg(F.min(F.array_min("components")), F.max(F.array_max("components"))).first()
    planes = max((x if x >= 0 else ~x).bit_length() for x in (ends[0] or 0, ends[1] or 0)) + 1

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            components = batch.column("components").flatten().to_numpy().reshape(-1, COMPONENTS)
            found = np.concatenate([pack(components[i:i + _ROWS], planes).T for i in range(0, len(components), _ROWS)]
                                   or [np.empty((0, planes), np.uint64)])
            offsets = np.arange(0, found.size + 1, planes, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.ListArray.from_arrays(offsets, found.ravel().view(np.int64))], ["key", "planes"])

    kind = vectors.schema[key].dataType.simpleString()
    return saved(kept.mapInArrow(write, f"key {kind}, planes array<bigint>"), "bit-planes"), planes


def _moved(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floored means of the vectors nearest to each."""
    planes = len(centroids)
    shared = packed.sparkSession.sparkContext.broadcast(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((shared.value.shape[1], COMPONENTS + 1), np.int64)
        for _, part in _read_planes(batches, planes):
            cluster, _ = nearest(part, shared.value)
            order = np.argsort(cluster, kind="stable")
            own, first = np.unique(cluster[order], return_index=True)
            rows = np.column_stack([unpack(part), np.ones(len(cluster), np.int64)])
            totals[own] += np.add.reduceat(rows[order], first)
        cluster, column = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(column), pa.array(totals[cluster, column])],
                                         ["cluster", "component", "total"])

    # At most 65 numbers for each cluster reach the driver.
    sums = packed.mapInArrow(add, "cluster bigint, component bigint, total bigint") \
        .groupBy("cluster", "component").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros((centroids.shape[1], COMPONENTS + 1), np.int64)
    totals[sums.column("cluster").to_numpy(), sums.column("component").to_numpy()] = sums.column("total").to_numpy()
    filled = totals[:, -1] > 0
    components = unpack(centroids)
    components[filled] = totals[filled, :-1] // totals[filled, -1:]
    return pack(components, planes)


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", clusters: int = 40,
                    rounds: int = 5, seed: int = 2) -> Clusters:
    """Group vectors by ``rounds`` rounds of k-means in exact integer arithmetic.

    Every component x counts as the integer floor(256 x).  Vectors that do not have 64
    components, or have null or non-finite ones, are left out; other columns are ignored.  Centroids start
    as the vectors whose ``seed:key`` has the least SHA-256 value, null keys last; a cluster without vectors
    keeps its centroid.  Fewer vectors than clusters give fewer clusters, none give empty results.  Repeated
    rows count as often as they are given.

    ``members`` has the key, cluster and distance (squared); ``centroids`` has cluster, centroid (its
    components), cluster_inertia (the distances of its vectors, added up) and inertia (those of all).  Distances are exact while
    components stay below 2 ** 27; beyond, they are taken modulo 2 ** 64.
    """
    spark = vectors.sparkSession
    packed, planes = _packed(vectors, key, column)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = packed.orderBy(order.asc_nulls_last(), "planes").limit(clusters).collect()
    centroids = np.array([r["planes"] for r in first], np.int64).reshape(-1, planes).view(np.uint64).T
    for _ in range(rounds if first else 0):
        centroids = _moved(packed, centroids)
    shared = spark.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in _read_planes(batches, planes):
            cluster, distance = nearest(part, shared.value)
            yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             [key, "cluster", "distance"])

    kind = vectors.schema[key].dataType.simpleString()
    members = saved(packed.mapInArrow(assign, f"`{key}` {kind}, cluster int, distance bigint"), "clusters")
    sums = {r["cluster"]: r["total"] for r in members.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(c, components, sums.get(c, 0), sum(sums.values())) for c, components in enumerate(unpack(centroids).tolist())]
    return Clusters(members, spark.createDataFrame(
        rows, "cluster int, centroid array<bigint>, cluster_inertia bigint, inertia bigint"))

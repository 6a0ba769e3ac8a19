"""Shuffle a corpus uniformly into shards whose row counts differ by one at most.

Rows lie in blocks.  How many rows of each block go to each shard is drawn
exactly as a uniform shuffle would have it: the counts of a random deal follow
a multivariate hypergeometric law.  With this communication matrix known, every
block permutes its rows and deals them out on its own, and every shard permutes
what it receives.  All random choices derive from a seed and the rows
themselves, so a recomputed task makes the same ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def draw_hypergeometric(random: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """Number of good items in a sample without replacement, for populations of any size.

    Inverts the distribution over all values within 12 standard deviations of its mode.
    """
    total = good + bad
    low, high = max(0, sample - bad), min(good, sample)
    if low == high:
        return low
    mode = min(max((sample + 1) * (good + 1) // (total + 2), low), high)
    spread = (sample / total * good / total * bad * (total - sample) / max(total - 1, 1)) ** 0.5
    first, last = max(low, mode - int(12 * spread) - 12), min(high, mode + int(12 * spread) + 12)
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log(good - k) + np.log(sample - k) - np.log(k + 1) - np.log(bad - sample + k + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    upto = np.cumsum(np.exp(logs - logs[mode - first]))
    return first + int(np.searchsorted(upto, random.random() * upto[-1], side="right"))


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> np.ndarray:
    """Rows of each block for each shard; block and shard totals are met exactly."""
    random = np.random.default_rng(seed)
    room, matrix = list(shards), np.zeros((len(blocks), len(shards)), np.int64)
    for row, left in enumerate(blocks):
        rest = sum(room)
        for column, free in enumerate(room):
            rest -= free
            drawn = draw_hypergeometric(random, free, rest, left)
            matrix[row, column] = drawn
            left -= drawn
        room = [free - int(drawn) for free, drawn in zip(room, matrix[row], strict=True)]
    return matrix


def shuffle_into_shards(documents: DataFrame, shards: int = 24, seed: int = 11) -> DataFrame:
    """The documents, all columns, with shard (0 to ``shards`` - 1) and slot (0, 1, ... in each).

    Needs doc_id and text.  Every order of the corpus is equally likely over the choice
    of ``seed``.  Equal rows are interchangeable; null ids and texts are ordinary values.
    Columns named shard or slot give way to the result's.
    The driver holds four blocks per shuffle partition and ``shards`` numbers for each.
    """
    spark = documents.sparkSession
    n_blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.xxhash64("text")
    rows = documents.withColumns({
        "__text": key, "__block": F.pmod(F.xxhash64(F.lit(seed), "doc_id", key), F.lit(n_blocks)).cast("int"),
        "__first": F.xxhash64(F.lit(seed + 1), "doc_id", key),
        "__second": F.xxhash64(F.lit(seed + 2), "doc_id", key)})
    sizes = {r["__block"]: r["count"] for r in rows.groupBy("__block").count().collect()}
    blocks, total = sorted(sizes), sum(sizes.values())
    matrix = communication_matrix([sizes[b] for b in blocks],
                                  [total // shards + (s < total % shards) for s in range(shards)], seed)
    upto = spark.createDataFrame(
        [(block, counts) for block, counts in zip(blocks, np.cumsum(matrix, axis=1).tolist(), strict=True)],
        "`__block` int, `__upto` array<bigint>")
    turn = F.row_number().over(Window.partitionBy("__block").orderBy("__first", "doc_id", "__text"))
    # Shards are permuted in cells of about a block's size, cut by the rows' own random numbers.
    cells = -(-n_blocks // shards)
    dealt = rows.withColumn("__turn", turn).join(upto, "__block") \
        .withColumn("shard", F.size(F.filter("__upto", lambda n: n < F.col("__turn")))) \
        .withColumn("__cell", F.floor((F.col("__second") / 2.0 ** 64 + 0.5) * cells).cast("int"))
    before = Window.partitionBy("shard").orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "__cell").count().select(
        "shard", "__cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    place = F.row_number().over(
        Window.partitionBy("shard", "__cell").orderBy("__second", "doc_id", "__text"))
    return dealt.withColumn("__place", place).join(starts, ["shard", "__cell"]) \
        .select(*[c for c in documents.columns if c not in ("shard", "slot")], "shard", (F.col("__start") + F.col("__place") - 1).alias("slot"))

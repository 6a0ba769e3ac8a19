"""Join documents whose sets of five-word shingles have a Jaccard index of 0.8 or more.

1. Each text gets a MinHash signature; texts that agree on a whole band of
   it are candidates.  A band's texts are tied to one of them, never paired
   with each other, and the connected cells of these ties hold every
   candidate pair once.
2. Cells are cut into blocks, and every pair of blocks is one unit of work.
   Inside it, signatures are compared a few values at a time; a pair leaves
   as soon as the posterior probability that it reaches the threshold falls
   below the tolerance.  The rest are verified exactly on their shingles.
3. A unit returns a count of links and one tie per text, so a group of any
   size costs rows in proportion to its texts, not to its pairs.

Equal texts are one node throughout.  A pair at 0.8 misses every band with a
probability of 3e-6; closer pairs, less.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm import words as W
from supplylens.operators.graph import connected_components
from supplylens.session import saved

SHINGLE = 5
THRESHOLD = 0.8
TOLERANCE = 1e-6
BANDS, ROWS = 32, 5
STEP = 16
BLOCK = 256

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(shingle hashes, bounds of each text); a text of one to four words is one shingle."""
    words, bounds = W.hash_words(texts)
    counts = np.diff(bounds)
    full = W.ngrams(words, SHINGLE)[W.inside(bounds, SHINGLE)]
    sizes = np.maximum(counts - SHINGLE + 1, 0)
    few = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(few):
        own = [W.ngrams(words[bounds[i]:bounds[i + 1]], int(counts[i]))[0] for i in few]
        full = np.insert(full, np.concatenate([[0], np.cumsum(sizes)])[few], own)
        sizes[few] = 1
    return full, np.concatenate([[0], np.cumsum(sizes)])


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values, one row per hash function and a column per text that has shingles."""
    heads = bounds[:-1][np.diff(bounds) > 0]
    low = (shingles >> np.uint64(16)).astype(np.uint32)
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(_FACTORS), len(heads)), np.uint32)
    for k, (factor, term) in enumerate(zip(_FACTORS, _TERMS, strict=True)):
        out[k] = np.minimum.reduceat((low ^ term) * factor + high, heads) if len(heads) else 0
    return out


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in W.slices(batches, "text"):
        shingles, bounds = shingle_sets(part.column("text"))
        filled = np.diff(bounds) > 0
        rows = signatures(shingles, bounds).astype(np.uint64)
        keys = np.empty((rows.shape[1], BANDS), np.uint64)
        for band in range(BANDS):
            key = np.full(rows.shape[1], band, np.uint64)
            for row in rows[band * ROWS:(band + 1) * ROWS]:
                key = W.mix(key * np.uint64(3) + row)
            keys[:, band] = key
        offsets = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("text_key"),
             pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))],
            ["doc_id", "text_key", "bands"])


@cache
def least_matches() -> dict[int, int]:
    """Per number of compared values: the matches below which a pair is dropped.

    With a uniform prior, ``m`` matches of ``n`` give the similarity a
    Beta(m + 1, n - m + 1) posterior, whose tail is a binomial sum.
    """
    def tail(m: int, n: int) -> float:
        return sum(comb(n + 1, j) * THRESHOLD ** j * (1 - THRESHOLD) ** (n + 1 - j) for j in range(m + 1))

    return {n: next(m for m in range(n + 1) if tail(m, n) >= TOLERANCE)
            for n in range(STEP, BANDS * ROWS + 1, STEP)}


def _overlaps(text: np.ndarray, shingles: np.ndarray, n: int) -> np.ndarray:
    """Number of common shingles of every two of ``n`` texts; shingles of one text are skipped."""
    order = np.lexsort((text, shingles))
    text, shingles = text[order], shingles[order]
    new = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    group = np.cumsum(new) - 1
    shared = np.bincount(group)[group] > 1
    text, (_, column) = text[shared], np.unique(group[shared], return_inverse=True)
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        here = (column >= start) & (column < start + 4096)
        block = np.zeros((n, 4096), np.float32)
        block[text[here], column[here] - start] = 1
        common += block @ block.T
    return common


def linked(texts: pa.Array) -> np.ndarray:
    """Matrix of the pairs of ``texts`` that reach the threshold; the diagonal is false."""
    shingles, bounds = shingle_sets(texts)
    n = len(texts)
    values = signatures(shingles, bounds)
    alive = ~np.eye(n, dtype=bool)
    matches = np.zeros((n, n), np.int16)
    for at, least in least_matches().items():
        for row in values[at - STEP:at]:
            matches += row[:, None] == row[None, :]
        alive &= matches >= least
        if not alive.any():
            return alive
    kept = alive.any(axis=0)
    text = W.text_of_word(bounds)
    pairs = np.unique(np.stack([text.astype(np.uint64), shingles]), axis=1)
    text, shingles = pairs[0].astype(np.int64), pairs[1]
    sizes = np.bincount(text, minlength=n)
    common = _overlaps(text[kept[text]], shingles[kept[text]], n)
    return alive & (common >= THRESHOLD * (sizes[:, None] + sizes[None, :] - common) - 1e-6)


def _ties(links: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Least key of each text's component in the matrix."""
    labels = keys.copy()
    while True:
        near = np.where(links, labels[None, :], np.iinfo(np.int64).max).min(axis=1)
        new = np.minimum(labels, near)
        if (new == labels).all():
            return labels
        labels = new


def _verify(unit: pa.Table) -> pa.Table:
    """Links of one pair of blocks: per text their number and a tie to a linked text."""
    keys, first = np.unique(unit.column("text_key").to_numpy(), return_index=True)
    unit = unit.take(first)
    a, b = unit.column("a")[0].as_py(), unit.column("b")[0].as_py()
    links = linked(unit.column("text"))
    ties = _ties(links, keys)
    if a != b:  # pairs inside one block are counted by that block's own unit
        block = unit.column("block").to_numpy()
        links &= block[:, None] != block[None, :]
    return pa.table({"text_key": keys, "tie": ties, "links": links.sum(axis=1).astype(np.int64)})


def near_duplicate_links(documents: DataFrame) -> DataFrame:
    """One row per document with its group and its number of links.

    ``documents`` has doc_id and text; other columns are ignored.  Result:
    doc_id, text_key (hash of the text), group_id (least doc_id among the
    documents connected to it by equal or linked texts; a lone document has
    its own), links (number of other texts that reach the threshold), group_key
    (least text_key of the group, which tells groups apart even if ids are
    missing or used twice).  Texts
    without words, null ones included, link to nothing but their equals; a
    repeated row comes back as often as it is given.
    """
    signed = saved(documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        _bands, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
                "text_key bigint, bands array<bigint>"), "signatures")
    bands = signed.select("text_key", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("text_key").alias("dst"), F.max("text_key").alias("top")) \
        .where(F.col("dst") < F.col("top")).select("band", "dst")
    ties = bands.join(shared, "band").where(F.col("text_key") != F.col("dst")) \
        .select(F.col("text_key").alias("src"), "dst").distinct()
    cells = connected_components(ties)

    # Blocks of about BLOCK texts; a unit is a pair of blocks a <= b of one cell.
    blocks = cells.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    least = signed.select("doc_id", "text_key").join(cells, signed["text_key"] == cells["node"]) \
        .groupBy("text_key", "label").agg(F.min("doc_id").alias("doc_id"))
    members = least.join(blocks, "label").select(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), "label", "blocks",
        F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int").alias("block"))
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    texts = texts.join(members, texts["doc_id"].eqNullSafe(members["__id"])
                       & (texts["text_key"] == members["__key"]))
    units = texts.select("text_key", "text", "label", "block",
                         F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")) \
        .select("text_key", "text", "label", "block", F.least("block", "other").alias("a"),
                F.greatest("block", "other").alias("b"))
    verified = saved(units.groupBy("label", "a", "b").applyInArrow(
        _verify, "text_key bigint, tie bigint, links bigint"), "links")

    groups = connected_components(verified.select(F.col("text_key").alias("src"), F.col("tie").alias("dst")))
    counts = verified.groupBy("text_key").agg(F.sum("links").alias("links"))
    placed = signed.select("doc_id", "text_key").join(counts, "text_key", "left") \
        .join(groups, F.col("text_key") == groups["node"], "left") \
        .select("doc_id", "text_key", F.coalesce("label", "text_key").alias("label"),
                F.coalesce("links", F.lit(0)).alias("links"))
    firsts = placed.groupBy("label").agg(F.min("doc_id").alias("group_id"))
    return placed.join(firsts, "label").select("doc_id", "text_key", "group_id", "links",
                                               F.col("label").alias("group_key"))


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """The documents, all columns, with only the first of each near-duplicate group.

    A null doc_id counts as the last of its group.
    """
    found = near_duplicate_links(documents)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("group_id"))) \
        .groupBy("group_key").agg(F.min("text_key").alias("__key"), F.min("group_id").alias("__id"))
    keyed = documents.withColumn("__text_key", F.xxhash64("text"))
    return keyed.join(kept, keyed["doc_id"].eqNullSafe(kept["__id"])
                      & (keyed["__text_key"] == kept["__key"]), "left_semi") \
        .dropDuplicates(["doc_id", "__text_key"]).drop("__text_key")

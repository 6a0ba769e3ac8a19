"""Find benchmark passages inside documents by winnowing.

Both sides are cut into words.  Of every nine consecutive five-word grams
the least hash is kept, so any thirteen words that a document shares with a
benchmark item hold a gram that both sides kept.  Kept grams travel with
the eight words on either side of them; an equi-join on the gram brings
the two sides together, and comparing their surroundings extends the hit,
which needs no second look at the texts.

Only document grams whose bit is set in a fixed-size table of the
benchmark's grams leave the task, so nearly all of a clean corpus stays
where it was read.  The table never exceeds ``FILTER_BITS`` entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm import words as W

WINDOW = 13
GRAM = 5
REACH = WINDOW - GRAM
FILTER_BITS = 1 << 22

# Stand for words before the start or after the end of a text; they never match.
# Surroundings of a short item hold its length instead, 1 to 12.
BEYOND_DOCUMENT, BEYOND_ITEM = 100, 101

_GRAM_TYPE = "array<struct<start:int,gram:bigint,around:array<bigint>>>"


def _sliding(values: np.ndarray, n: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``n`` consecutive values."""
    width, out = 1, values
    while 2 * width <= n:
        out = pick(out[:-width], out[width:])
        width *= 2
    return pick(out[:len(values) - n + 1], out[n - width:]) if width < n else out


def winnow(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hashes) of the grams that are least in some window of their text.

    Equal least grams of a window are all kept.
    """
    if len(words) < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = W.ngrams(words, GRAM)
    least = np.where(W.inside(bounds, WINDOW), _sliding(grams, REACH + 1, np.minimum), np.uint64(0))
    # A gram is least in a window around it exactly if it equals the greatest of their minima.
    padded = np.concatenate([np.zeros(REACH, np.uint64), least, np.zeros(REACH, np.uint64)])
    kept = np.flatnonzero(_sliding(padded, REACH + 1, np.maximum) == grams)
    return kept, grams[kept]


def _kept_grams(words: np.ndarray, bounds: np.ndarray, short: list[int],
                marked: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """(text, position in it, gram, surroundings) of the grams that may show a shared window.

    Windows of thirteen words are found by winnowed grams, a shorter item of
    ``n`` words by its own ``n``-word gram.  ``marked`` is the table of the
    benchmark's grams; without it the texts are the benchmark's own items,
    and an ``n``-word gram counts only if it fills its item.
    """
    text = text_of = W.text_of_word(bounds)
    at, grams = winnow(words, bounds)
    if marked is not None:
        at, grams = at[hit := _is_marked(grams, marked)], grams[hit]
    text = text_of[at]
    spots = at[:, None] + np.arange(-REACH, GRAM + REACH)
    inner = (spots >= bounds[text][:, None]) & (spots < bounds[text + 1][:, None])
    around = np.where(inner, words[np.clip(spots, 0, max(len(words) - 1, 0))] if len(words) else spots,
                      np.uint64(BEYOND_DOCUMENT if marked is not None else BEYOND_ITEM))
    parts = [(at, grams, around)]
    for n in short:
        grams = W.mix(W.ngrams(words, n) + np.uint64(n))
        fits = W.inside(bounds, n)
        if marked is None:
            fits &= np.diff(bounds)[text_of[:len(fits)]] == n
        else:
            fits &= _is_marked(grams, marked)
        at = np.flatnonzero(fits)
        parts.append((at, grams[at], np.full((len(at), GRAM + 2 * REACH), n, np.uint64)))
    at, grams, around = (np.concatenate(x) for x in zip(*parts, strict=True))
    return text_of[at], at - bounds[text_of[at]], grams, around


def _is_marked(grams: np.ndarray, marked: np.ndarray) -> np.ndarray:
    return marked[(grams & np.uint64(FILTER_BITS - 1)).astype(np.int64)]


def _gram_lists(n_texts: int, text, start, gram, around) -> pa.Array:
    """One list of grams per text, as an Arrow column of ``_GRAM_TYPE``."""
    order = np.argsort(text, kind="stable")
    width = around.shape[1]
    offsets = np.arange(0, (len(order) + 1) * width, width, dtype=np.int32)
    rows = pa.StructArray.from_arrays(
        [pa.array(start[order].astype(np.int32)), pa.array(gram[order].view(np.int64)),
         pa.ListArray.from_arrays(offsets, around[order].ravel().view(np.int64))],
        ["start", "gram", "around"])
    return pa.ListArray.from_arrays(
        np.searchsorted(text[order], np.arange(n_texts + 1)).astype(np.int32), rows)


def _item_grams(items: DataFrame) -> DataFrame:
    """(item_id, start, gram, around) of every benchmark item that has words."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.slices(batches, "text"):
            words, bounds = W.hash_words(part.column("text"))
            found = _kept_grams(words, bounds, list(range(1, WINDOW)), None)
            yield pa.RecordBatch.from_arrays(
                [part.column("item_id"), _gram_lists(part.num_rows, *found)], ["item_id", "grams"])

    return (items.select(F.col("item_id").cast("string"), "text")
            .mapInArrow(grams, f"item_id string, grams {_GRAM_TYPE}")
            .select("item_id", F.explode("grams").alias("g")).select("item_id", "g.*"))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: what it shares with the benchmark.

    ``documents`` has doc_id and text, ``benchmark`` has item_id and text; other
    columns are ignored.  A window is 13 consecutive words of an item, or
    all of a shorter item.  Result: doc_id, text_key (hash of the text),
    n_words, n_hit (words of the document inside an occurring window), items
    (sorted ids, as strings, of the items with occurring windows; null ids
    are left out).  A null or empty text has no words and no hits; rows equal
    in doc_id and text give one row; an empty benchmark gives no hits.
    """
    spark = documents.sparkSession
    items = _item_grams(benchmark)
    short = sorted(r[0] for r in items.where(F.col("around")[0].between(1, WINDOW - 1))
                   .select(F.col("around")[0]).distinct().collect())
    marks = (items.select((F.col("gram").bitwiseAND(F.lit(FILTER_BITS - 1))).cast("int").alias("bit"))
             .distinct().toPandas()["bit"].to_numpy(np.int64))
    table = np.zeros(FILTER_BITS, bool)
    table[marks] = True
    known = spark.sparkContext.broadcast(np.packbits(table))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(known.value).astype(bool)
        for part in W.slices(batches, "text"):
            words, bounds = W.hash_words(part.column("text"))
            found = _kept_grams(words, bounds, short, bits)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"),
                 pa.array(np.diff(bounds)), _gram_lists(part.num_rows, *found)],
                ["doc_id", "text_key", "n_words", "grams"])

    found = (documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
             .mapInArrow(grams, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
                                f"text_key bigint, n_words bigint, grams {_GRAM_TYPE}")
             .select("doc_id", "text_key", "n_words", F.explode_outer("grams").alias("g"))
             .select("doc_id", "text_key", "n_words", "g.start", "g.around",
                     # Documents without grams stay, spread by a key that matches nothing.
                     F.coalesce("g.gram", F.xxhash64("doc_id", "text_key")).alias("gram")))
    pairs = found.join(items.select("item_id", "gram", F.col("around").alias("item_around")),
                       "gram", "left")
    same = F.zip_with("around", "item_around", lambda a, b: a == b)
    miss_before = F.array_position(F.reverse(F.slice(same, 1, REACH)), False)
    miss_after = F.array_position(F.slice(same, REACH + GRAM + 1, REACH), False)
    length = F.col("around")[0]
    pairs = pairs.withColumn("before", F.when(miss_before == 0, REACH).otherwise(miss_before - 1)) \
        .withColumn("after", F.when(miss_after == 0, REACH).otherwise(miss_after - 1))
    whole_item = length.between(1, WINDOW - 1) & (length == F.col("item_around")[0])
    long_hit = F.col("before") + F.col("after") + GRAM >= WINDOW
    hit = F.when(whole_item, F.sequence(F.col("start").cast("bigint"), F.col("start") + length - 1)) \
        .when(long_hit, F.sequence(F.col("start") - F.col("before"),
                                   F.col("start") + GRAM - 1 + F.col("after")))
    return (pairs.select("doc_id", "text_key", "n_words", hit.alias("hit"),
                         F.when(hit.isNotNull(), F.col("item_id")).alias("item_id"))
            .groupBy("doc_id", "text_key")
            .agg(F.max("n_words").alias("n_words"),
                 F.size(F.array_distinct(F.flatten(F.collect_set("hit")))).cast("bigint").alias("n_hit"),
                 F.sort_array(F.collect_set("item_id")).alias("items")))


def contaminated(hits: DataFrame, least_share: int = 20):
    """Column: the document has hit words and they are at least one in ``least_share``."""
    return (hits["n_hit"] > 0) & (least_share * hits["n_hit"] >= hits["n_words"])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, without those that :func:`contaminated` marks."""
    hits = benchmark_hits(documents, benchmark)
    bad = hits.where(contaminated(hits)).select(F.col("doc_id").alias("__id"),
                                                F.col("text_key").alias("__key"))
    return documents.join(bad, documents["doc_id"].eqNullSafe(bad["__id"])
                          & (F.xxhash64(documents["text"]) == bad["__key"]), "left_anti")

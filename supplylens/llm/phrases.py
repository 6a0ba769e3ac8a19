"""Mine phrases of two to four words that stand together more often than their parts suggest.

Words get numbers by falling frequency, so the pairs of frequent words fill the first of
the square tiles into which a table of all pairs falls apart.  A tile with many occurrences
is counted by addressing its cells directly, a sparse one as a sorted list of coordinates.
Frequent pairs are then numbered by frequency in their turn and paired with the
word that follows them, and so on for longer phrases.

A phrase is counted only if the phrases one word shorter inside it are frequent, which a table of
bits with a fixed size tells: a bit set by another phrase costs time, never a
wrong count.  Numbers go to the most frequent phrases only; the others are counted
as sorted lists of hashes.  So what tasks are sent does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.llm import words as W
from supplylens.session import saved

LONGEST = 4
LEAST = 30
TOP = 2000
UNKNOWN_LANG = "und"

RANKED = 2048
SIDE = 256
# A tile is counted by addressing its cells if there is an occurrence for this many of them.
DENSE = 16
FILTER_BITS = 1 << 24

_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IN_WORD = ~_BREAK & ~np.isin(np.arange(256), list(b" \t"))
_TURN = 13


@dataclass(frozen=True)
class Known:
    """What is known of the phrases of one length: the most frequent ones by rank, all by a bit."""

    keys: np.ndarray
    ranks: np.ndarray
    words: np.ndarray
    langs: list[str]
    bits: np.ndarray

    def marked(self, keys: np.ndarray) -> np.ndarray:
        """Whether phrases may be frequent; false only for those that are not."""
        slot = keys & np.uint64(FILTER_BITS - 1)
        return (self.bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)) > 0

    def rank(self, keys: np.ndarray) -> np.ndarray:
        """Place of each phrase by falling frequency; -1 without one."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], -1)


def phrase_keys(words: np.ndarray, n: int) -> np.ndarray:
    """Key of the ``n`` words from each position on; :func:`_key` is the same in SQL."""
    count = max(len(words) - n + 1, 0)
    keys = words[:count].copy()
    for step in range(1, n):
        word, turn = words[step:step + count], np.uint64(_TURN * step)
        keys ^= (word << turn) | (word >> (np.uint64(64) - turn))
    return keys


def _key(names: list[str]) -> Column:
    key = F.col(names[0])
    for step, name in enumerate(names[1:], 1):
        key = key.bitwiseXOR(F.shiftleft(name, _TURN * step).bitwiseOR(F.shiftrightunsigned(name, 64 - _TURN * step)))
    return key


def _names(n: int) -> list[str]:
    return [f"w{i}" for i in range(1, n + 1)]


def split_words(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """(bytes, starts, ends, hash with language, text, piece) of every word of a batch of texts."""
    offsets, data = W.text_bytes(part.column("text"))
    starts, ends = W.runs(offsets, _IN_WORD[data])
    text = np.searchsorted(offsets, starts, side="right") - 1
    lang = part.column("lang_key").to_numpy().view(np.uint64)
    words = W.mix(W.hash_spans(data, starts, ends) ^ lang[text])
    return data, starts, ends, words, text, np.cumsum(_BREAK[data])[starts] + text


def count_cells(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(left rank, right rank, count) of the pairs that occur, tile by tile."""
    across = RANKED // SIDE
    tile = left // SIDE * across + right // SIDE
    cell = (left % SIDE * SIDE + right % SIDE)[np.argsort(tile, kind="stable")]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(tile, minlength=across * across))])
    found = []
    for t in np.flatnonzero(np.diff(bounds)):
        own = cell[bounds[t]:bounds[t + 1]]
        if DENSE * len(own) >= SIDE * SIDE:
            table = np.bincount(own, minlength=SIDE * SIDE)
            cells = np.flatnonzero(table)
            counts = table[cells]
        else:
            cells, counts = np.unique(own, return_counts=True)
        found.append((t // across * SIDE + cells // SIDE, t % across * SIDE + cells % SIDE, counts))
    if not found:
        return (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _texts(documents: DataFrame) -> DataFrame:
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANG))
    return documents.select("text", lang.alias("lang"), F.xxhash64(lang).alias("lang_key"))


def word_counts(documents: DataFrame) -> DataFrame:
    """(lang, w1, word, n): every word of every language, with its hash and its number of occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.slices(batches, "text"):
            data, starts, ends, words, text, _ = split_words(part)
            keys, first, counts = np.unique(words, return_index=True, return_counts=True)
            folded = data.tobytes().lower()
            spans = zip(starts[first].tolist(), ends[first].tolist(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("lang").take(pa.array(text[first])), pa.array(keys.view(np.int64)),
                 pa.array([folded[a:b] for a, b in spans], pa.binary()).cast(pa.string()), pa.array(counts)],
                ["lang", "w1", "word", "n"])

    counted = _texts(documents).mapInArrow(count, "lang string, w1 bigint, word string, n bigint")
    return counted.groupBy("lang", "w1", "word").agg(F.sum("n").alias("n"))


def known_phrases(frequent: DataFrame, n: int) -> Known:
    """What tasks need to know of the frequent phrases of ``n`` words (lang, w1.., n)."""
    names = _names(n)
    slot = _key(names).bitwiseAND(FILTER_BITS - 1)
    one = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    marks = frequent.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("place")) \
        .agg(F.bit_or(one).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[marks.column("place").to_numpy()] = marks.column("bits").to_numpy().view(np.uint64)
    top = frequent.orderBy(F.desc("n"), *names).limit(RANKED).select("lang", *names).toArrow()
    words = np.array([top.column(c).to_numpy() for c in names], np.int64).view(np.uint64).reshape(n, -1)
    keys = words[0].copy()
    for step in range(1, n):
        turn = np.uint64(_TURN * step)
        keys ^= (words[step] << turn) | (words[step] >> (np.uint64(64) - turn))
    order = np.argsort(keys)
    return Known(keys[order], order, words, top.column("lang").to_pylist(), bits)


def phrase_counts(documents: DataFrame, n: int, shorter: Known, words: Known, least: int = LEAST) -> DataFrame:
    """(lang, w1.., n) of the phrases of ``n`` words that occur ``least`` times or more.

    ``shorter`` knows the frequent phrases of one word less, ``words`` the frequent words.
    """
    shared = documents.sparkSession.sparkContext.broadcast((shorter, words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shorter, single = shared.value
        for part in W.slices(batches, "text"):
            _, _, _, words, text, piece = split_words(part)
            keys = phrase_keys(words, n - 1)
            may = shorter.marked(keys)
            at = np.flatnonzero(may[:-1] & may[1:] & (piece[:len(may) - 1] == piece[n - 1:])) if len(may) > 1 \
                else np.empty(0, np.int64)
            left, right = shorter.rank(keys[at]), single.rank(words[at + n - 1])
            ranked = (left >= 0) & (right >= 0)
            left, right, counts = count_cells(left[ranked], right[ranked])
            at = at[~ranked]
            _, first, others = np.unique(phrase_keys(words, n)[at], return_index=True, return_counts=True)
            at = at[first]
            columns = [np.concatenate([shorter.words[i][left], words[at + i]]) for i in range(n - 1)]
            columns.append(np.concatenate([single.words[0][right], words[at + n - 1]]))
            langs = pa.concat_arrays([pa.array(shorter.langs, pa.string()).take(pa.array(left)),
                                      part.column("lang").take(pa.array(text[at]))])
            yield pa.RecordBatch.from_arrays(
                [langs, *[pa.array(c.view(np.int64)) for c in columns], pa.array(np.concatenate([counts, others]))],
                ["lang", *_names(n), "n"])

    columns = ", ".join(f"{c} bigint" for c in _names(n))
    return _texts(documents).mapInArrow(count, f"lang string, {columns}, n bigint") \
        .groupBy("lang", *_names(n)).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _with_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add l, r and score of the weakest cut to phrases (lang, gram, a)."""
    size = F.size("gram")
    halves = F.flatten(F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.array(
        F.struct(k.alias("k"), F.lit(True).alias("first"), F.slice("gram", F.lit(1), k).alias("part")),
        F.struct(k.alias("k"), F.lit(False).alias("first"), F.slice("gram", k + 1, size - k).alias("part")))))
    parts = phrases.select("lang", "gram", "a", F.explode(halves).alias("h")).select("lang", "gram", "a", "h.*")
    cuts = parts.join(counts.select(F.col("gram").alias("part"), "n"), "part").groupBy("lang", "gram", "a", "k").agg(
        F.max(F.when(F.col("first"), F.col("n"))).alias("l"), F.max(F.when(~F.col("first"), F.col("n"))).alias("r"))
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (l + r) as bigint)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "gram", "a").agg(weakest).select("lang", "gram", "a", "cut.l", "cut.r", "cut.score")


def collocations(documents: DataFrame, top: int = TOP, least: int = LEAST) -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a, l, r, n, score.

    ``documents`` has text and lang; other columns are ignored.  A-Z count as a-z.  Words are
    separated by blanks and tabs; phrases do not reach across ``.,;:!?`` or line ends.  ``a`` is the number of
    occurrences, ``n`` that of all words of the language.  A phrase is cut where
    its halves, with ``l`` and ``r`` occurrences, predict it least: where 2000000 a / (l + r) is least.
    Phrases that lie in a longer one with at least 80% of their occurrences are left out.
    Equal scores are ordered by occurrences, then by the phrase's bytes.  Null texts have no words,
    texts without a language form one called ``und``, repeated rows count as often as they are given.
    """
    vocabulary = saved(word_counts(documents), "words")
    levels = [vocabulary.where(F.col("n") >= least).select("lang", "w1", "n")]
    known = words = known_phrases(levels[0], 1)
    for n in range(2, LONGEST + 1):
        levels.append(saved(phrase_counts(documents, n, known, words, least), f"phrases-{n}"))
        if n < LONGEST:
            known = known_phrases(levels[-1], n)
    counts = [t.select("lang", F.array(*_names(n)).alias("gram"), "n") for n, t in enumerate(levels, 1)]
    phrases = counts[1].unionByName(counts[2]).unionByName(counts[3])

    # If a phrase mostly lies in a much longer one, it does so in one that is a single word longer.
    size = F.size("gram")
    inner = F.explode(F.array(F.slice("gram", F.lit(1), size - 1), F.slice("gram", F.lit(2), size - 1)))
    longer = phrases.where(size > 2).select(inner.alias("gram"), "n").groupBy("gram").agg(F.max("n").alias("longer"))
    own = phrases.join(longer, "gram", "left").where("longer is null or 5 * longer < 4 * n")
    scored = _with_cuts(own.select("lang", "gram", F.col("n").alias("a")), counts[0].unionByName(phrases))

    # The first cut keeps ties, so that words are looked up for few phrases.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    first = saved(scored.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top).drop("rank"), "best-phrases")
    spelled = first.select("lang", "gram", F.posexplode("gram").alias("at", "w1")) \
        .join(vocabulary.select("w1", "word"), "w1") \
        .groupBy("lang", "gram").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words")) \
        .select("lang", "gram", F.array_join(F.transform("words", lambda w: w["word"]), " ").alias("phrase"))
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    order = best.orderBy(F.desc("score"), F.desc("a"), "phrase")
    return first.join(spelled, ["lang", "gram"]).withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= top).join(totals, "lang") \
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")

"""Tell toxic from ordinary text by which of two dictionaries compresses it better.

One zstandard dictionary is trained on ordinary text, one on the words that toxic
texts use far more often than ordinary ones.  Each word of a text is a window of its own: the
bytes that the toxic dictionary saves over the ordinary one are its margin.
How many windows reach each of a few margins is turned into a probability by a logistic
regression on the labelled texts.

Windows are framed by line ends.  A run of them compresses alike under both
dictionaries, yet lifts short words over the size from which zstandard compresses at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm import words as W
from supplylens.session import saved

SAMPLE = 20_000
LINES = 20_000
TELLING_WORDS = 4096
DICTIONARY_BYTES = 16 << 10
TOXIC_AT = 0.7

# Chi-squared value that a word's lean to toxic texts reaches by chance once in a thousand times.
_LEAN = 10.83
_MARGINS = np.array([2, 3, 4, 5, 6, 8])
_WINDOW = 64
_FRAME = b"\n" * 24
_LINE_WORDS = 40
_SPLIT = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the weights of the counts of windows per margin, the constant last."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Probability that texts with these counts are toxic."""
        return 1 / (1 + np.exp(-np.clip(_inputs(counts) @ self.weights, -30, 30)))


def _inputs(counts: np.ndarray) -> np.ndarray:
    return np.column_stack([np.log1p(counts), counts > 0, np.ones(len(counts))])


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters(
        window_log=15, hash_log=14, chain_log=14, search_log=5, min_match=4, strategy=zstandard.STRATEGY_LAZY2,
        write_content_size=0, write_dict_id=0, write_checksum=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    data.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=settings)


def _windows(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(lower-cased bytes, starts, ends, hash, text) of the words; long ones are cut into several windows."""
    offsets, data = W.text_bytes(texts)
    starts, ends = W.runs(offsets, W.IS_WORD[data])
    pieces = -(-(ends - starts) // _WINDOW)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts, ends = np.repeat(starts, pieces) + nth * _WINDOW, np.repeat(ends, pieces)
    ends = np.minimum(ends, starts + _WINDOW)
    text = np.searchsorted(offsets, starts, side="right") - 1
    return data.tobytes().lower(), starts, ends, W.hash_spans(data, starts, ends), text


def margin_counts(texts: pa.Array, ordinary: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor) -> np.ndarray:
    """Per text, how many of its windows reach each margin."""
    data, starts, ends, hashes, text = _windows(texts)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    saves = np.empty(len(first), np.int64)
    for i, (start, end) in enumerate(zip(starts[first].tolist(), ends[first].tolist(), strict=True)):
        window = b"\n" + data[start:end] + _FRAME
        saves[i] = len(ordinary.compress(window)) - len(toxic.compress(window))
    saves = saves[which]
    return np.stack([np.bincount(text[saves >= m], minlength=len(texts)) for m in _MARGINS], axis=1)


def _scored(texts: DataFrame, key: str, ordinary: bytes, toxic: bytes, weights: np.ndarray | None) -> DataFrame:
    """``key`` with the margin counts of the text, or its score if there are weights."""
    model = texts.sparkSession.sparkContext.broadcast(ToxicityModel(ordinary, toxic, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _compressor(model.value.ordinary), _compressor(model.value.toxic)
        for part in W.slices(batches, "text"):
            counts = margin_counts(part.column("text"), *pair)
            if weights is None:
                found = pa.FixedSizeListArray.from_arrays(pa.array(counts.ravel()), len(_MARGINS)).cast(pa.list_(pa.int64()))
            else:
                found = pa.array(model.value.score(counts))
            yield pa.RecordBatch.from_arrays([part.column(key), found], [key, "found"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, "text").mapInArrow(
        score, f"`{key}` {kind}, found {'array<bigint>' if weights is None else 'double'}")


def _telling_words(texts: DataFrame) -> list[str]:
    """The words that lean most clearly to toxic texts, by the likelihood ratio of their document counts."""
    texts = texts.withColumn("text", F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    totals = texts.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).first()
    if not totals["toxic"] or totals["toxic"] == totals["n"]:
        return []
    share = totals["toxic"] / totals["n"]
    word = F.explode(F.array_distinct(F.split("text", _SPLIT)))
    counts = texts.select("toxic", word.alias("word")).where(F.length("word").between(1, _WINDOW)) \
        .groupBy("word").agg(F.sum("toxic").alias("a"), F.count(F.lit(1)).alias("n"))
    a, b = F.col("a"), F.col("n") - F.col("a")
    lean = 2 * (a * F.log(a / (share * F.col("n"))) + F.when(b > 0, b * F.log(b / ((1 - share) * F.col("n")))).otherwise(0))
    return [r["word"] for r in counts.where(a > share * F.col("n")).select("word", lean.alias("lean"))
            .where(F.col("lean") > _LEAN).orderBy(F.desc("lean"), "word").limit(TELLING_WORDS).collect()]


def _lines(texts: DataFrame, only: list[str] | None) -> list[bytes]:
    """At most ``LINES`` lines of up to forty words from the texts, drawn by a hash; ``only`` says which words count."""
    wanted = texts.sparkSession.sparkContext.broadcast(only and {w.encode() for w in only})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.slices(batches, "text"):
            data, starts, ends, _, text = _windows(part.column("text"))
            words: list[list[bytes]] = [[] for _ in range(part.num_rows)]
            for start, end, own in zip(starts.tolist(), ends.tolist(), text.tolist(), strict=True):
                if not wanted.value or data[start:end] in wanted.value:
                    words[own].append(data[start:end])
            lines = [b"\n" + b"\n".join(own[i:i + _LINE_WORDS]) + b"\n" for own in words
                     for i in range(0, len(own), _LINE_WORDS)]
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary())], ["line"])

    drawn = texts.select("text").mapInArrow(cut, "line binary").orderBy(F.xxhash64("line"), "line").limit(LINES)
    return [bytes(r["line"]) for r in drawn.collect()]


def _dictionary(lines: list[bytes]) -> bytes:
    """What a zstandard dictionary trained on the lines holds; the lines themselves if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, lines).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(lines)[-DICTIONARY_BYTES:].rjust(8, b"\n")


def _calibrated(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic weights by Newton's method, drawn a little towards zero."""
    x = _inputs(counts)
    weights, pull = np.zeros(x.shape[1]), np.full(x.shape[1], 0.3)
    pull[-1] = 1e-3
    for _ in range(30 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(pull)
        weights = weights + np.linalg.solve(curve, x.T @ (toxic - p) - pull * weights)
    return weights


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from the texts of at most ``sample`` labelled documents, drawn by a hash of their id.

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic; labels without a value are
    left out.  The driver gets a bounded number of words, lines and counts, never texts.  Without toxic
    texts to learn from every score is close to 0, without any labels it is 0.5.
    """
    drawn = labels.where("doc_id is not null and toxic is not null") \
        .select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    # The sample's size is bounded above, so it may be sent to every task.
    texts = saved(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                  .join(F.broadcast(drawn), "doc_id").select("text", "toxic"), "labelled-texts")
    ordinary = _dictionary(_lines(texts.where("toxic = 0"), None))
    telling = _telling_words(texts)
    toxic = _dictionary(_lines(texts.where("toxic = 1"), telling) if telling else [])
    found = _scored(texts, "toxic", ordinary, toxic, None).toArrow()
    counts = found.column("found").combine_chunks().flatten().to_numpy().reshape(-1, len(_MARGINS))
    return ToxicityModel(ordinary, toxic, _calibrated(counts, found.column("toxic").to_numpy()))


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score): how likely the whole text of every document is toxic, from 0 to 1.

    ``documents`` has doc_id and text; other columns are ignored.  A null text counts as an empty
    one, whose score rests on the share of toxic texts without telling words.  A repeated row
    comes back as often as it is given.
    """
    return _scored(documents, "doc_id", model.ordinary, model.toxic, model.weights).withColumnRenamed("found", "score")

"""Grade documents with an ordinal regression on hashed words.

Ratings are ordered: 0 harmful, 1 harmless but poor, 2 good.  One weight per
hashed word gives a document a score, and ordered thresholds turn the score into
the probability of each grade or better (a cumulative-link model), so all grades
share what the labels teach about a word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm import words as W

BUCKETS = 1 << 18
SAMPLE = 20_000
KEEP_GRADE = 2
ADDED = ("expected_grade", "keep_probability", "keep")
_SPACE = np.isin(np.arange(256), list(b" \t\r\n"))
_STEM = 5
# The last buckets hold a text's shape: how often a word directly repeats the one
# before it and how many runs of signs it has, both in tenths of its words.
_WORDS = BUCKETS - 22


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, bounds of each text): distinct words, their stems, runs of signs and the shape.

    A stem is the first ``_STEM`` bytes of a longer word, so that an inflected
    form shares what the labels teach about the others.
    """
    offsets, data = W.text_bytes(texts)
    word, n = W.IS_WORD[data], len(texts)
    starts, ends = W.runs(offsets, word)
    hashes, bounds = W.hash_spans(data, starts, ends), np.searchsorted(starts, offsets)
    text, words = W.text_of_word(bounds), np.maximum(np.diff(bounds), 1)
    long = ends - starts > _STEM
    stems = W.mix(W.hash_spans(data, starts[long], starts[long] + _STEM))
    same = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    repeats = np.bincount(text[1:][same], minlength=n) if len(text) else np.zeros(n, np.int64)
    starts, ends = W.runs(offsets, ~word & ~_SPACE[data])
    signs = W.hash_spans(data, starts, ends)
    sign_bounds = np.searchsorted(starts, offsets)
    buckets = [(np.concatenate([hashes, stems, signs]) >> np.uint64(20)) % np.uint64(_WORDS)]
    shape = [_WORDS + 10 * repeats // words, _WORDS + 11 + np.minimum(10 * np.diff(sign_bounds) // words, 10)]
    where = np.concatenate([text, text[long], W.text_of_word(sign_bounds), np.arange(n), np.arange(n)])
    pairs = np.unique(where * BUCKETS + np.concatenate([*buckets, *shape]).astype(np.int64))
    return pairs % BUCKETS, np.searchsorted(pairs // BUCKETS, np.arange(n + 1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class OrdinalModel:
    """Word weights and ordered thresholds; ``P(grade >= k) = sigmoid(score - thresholds[k - 1])``."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reaches(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Per text, the probabilities of reaching grade 1, grade 2, ..."""
        score = _sums(self.weights[buckets], bounds)
        return _sigmoid(score[:, None] - self.thresholds[None, :])


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.bincount(W.text_of_word(bounds), weights=values, minlength=len(bounds) - 1)


def fit(buckets: np.ndarray, bounds: np.ndarray, grades: np.ndarray, epochs: int = 30,
        batch: int = 256, rate: float = 0.2, decay: float = 3e-3) -> OrdinalModel:
    """Maximum likelihood by AdaGrad steps over shuffled batches.

    Without labelled texts every weight is 0 and each text reaches the top grade.
    """
    top = KEEP_GRADE
    weights = np.zeros(BUCKETS)
    if not len(grades):
        return OrdinalModel(weights, np.arange(top) - 10.0)
    share = np.array([np.clip((grades >= k).mean(), 0.01, 0.99) for k in range(1, top + 1)])
    thresholds = np.sort(-np.log(share / (1 - share))) + np.arange(top) * 1e-3
    seen, seen_thresholds = np.full(BUCKETS, 1e-8), np.full(top, 1e-8)
    random = np.random.default_rng(7)
    for _ in range(epochs):
        order = random.permutation(len(grades))
        for rows in np.split(order, range(batch, len(order), batch)):
            sizes = bounds[rows + 1] - bounds[rows]
            upto = np.concatenate([[0], np.cumsum(sizes)])
            own = buckets[np.repeat(bounds[rows] - upto[:-1], sizes) + np.arange(upto[-1])]
            reach = _sigmoid(_sums(weights[own], upto)[:, None] - thresholds[None, :])
            # With reach 1 for grade 0 and reach 0 above the top, a grade's probability is a difference.
            edges = np.column_stack([np.ones(len(rows)), reach, np.zeros(len(rows))])
            grade, at = grades[rows], np.arange(len(rows))
            upper, lower = edges[at, grade], edges[at, grade + 1]
            likely = np.maximum(upper - lower, 1e-9)
            error = 1 - upper - lower
            slope = np.zeros((len(rows), top + 2))
            slope[at, grade] -= upper * (1 - upper) / likely
            slope[at, grade + 1] += lower * (1 - lower) / likely
            step = np.bincount(own, weights=np.repeat(error, sizes), minlength=BUCKETS) / len(rows)
            used = np.flatnonzero(step)
            step = step[used] - decay * weights[used]
            seen[used] += step ** 2
            weights[used] += rate * step / np.sqrt(seen[used])
            pull = slope[:, 1:top + 1].mean(axis=0)
            seen_thresholds += pull ** 2
            thresholds = np.sort(thresholds + rate * pull / np.sqrt(seen_thresholds))
    return OrdinalModel(weights, thresholds)


def graded(labels: DataFrame) -> DataFrame:
    """(doc_id, grade) from quality and toxic flags.

    A toxic document is harmful whatever its quality; other rows need both flags.
    """
    return labels.where("doc_id is not null and (toxic > 0 or (toxic is not null and quality is not null))").select(
        "doc_id", F.when(F.col("toxic") > 0, 0).when(F.col("quality") > 0, 2).otherwise(1).alias("grade"))


def train(documents: DataFrame, grades: DataFrame, sample: int = SAMPLE) -> OrdinalModel:
    """Fit on the texts of at most ``sample`` graded documents, drawn by a hash of their id."""
    drawn = grades.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.slices(batches, "text"):
            buckets, bounds = features(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("grade"), pa.ListArray.from_arrays(bounds.astype(np.int32),
                                                                buckets.astype(np.int32))],
                ["grade", "buckets"])

    # The sample's size is bounded above, so it may be sent to every task.
    rows = documents.join(F.broadcast(drawn), "doc_id").select("text", "grade").mapInArrow(
        extract, "grade int, buckets array<int>").toArrow()
    lists = rows.column("buckets").combine_chunks()
    if not len(rows):
        return fit(np.empty(0, np.int64), np.zeros(1, np.int64), np.empty(0, np.int64))
    return fit(lists.flatten().to_numpy().astype(np.int64),
               np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]),
               rows.column("grade").to_numpy().astype(np.int64))


def grade_documents(documents: DataFrame, model: OrdinalModel, least: float = 0.5,
                    added: Sequence[str] = ADDED) -> DataFrame:
    """The documents, all columns, with expected_grade, keep_probability and keep.

    keep_probability is that of the top grade, and ``keep`` says whether it
    reaches ``least``.  A null text is graded as an empty one.  ``added`` names the new
    columns; given ones of the same name give way to them.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = [c for c in documents.columns if c not in added]

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.slices(batches, "text"):
            reach = shared.value.reaches(*features(part.column("text")))
            last = reach[:, KEEP_GRADE - 1]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(reach.sum(axis=1)), pa.array(last), pa.array(last >= least)],
                [*names, *added])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name in names]
    return documents.select(*names).mapInArrow(
        grade, ", ".join([*columns, *[f"`{name}` {kind}" for name, kind in zip(added, ("double", "double", "boolean"), strict=True)]]))


def keep_good_documents(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """The documents that the model expects to be good, with the columns that they had."""
    graded_documents = grade_documents(documents, model, added=["__grade", "__probability", "__keep"])
    return graded_documents.where("__keep").select(*documents.columns)

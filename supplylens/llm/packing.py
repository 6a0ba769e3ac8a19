"""Pack documents into as few fixed-length training sequences as best-fit decreasing finds.

Best-fit decreasing looks at nothing but lengths, so it runs on their
histogram: a length with a million documents is placed run by run, each run into
all open sequences with the tightest remaining room at once.  A segment tree
over the remaining capacities finds that room in logarithmic time.  The
resulting plan has a few thousand runs however large the corpus is.
Documents then find their own place from their rank among the documents of
their length, so the packing is one global packing, yet no task ever holds more
than its own rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.llm.tokens import encoded
from supplylens.session import saved

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0


class OpenSequences:
    """Open sequences by remaining room, with a segment tree to find the tightest fit."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._open = [False] * (2 * self._leaves)
        self._runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _mark(self, room: int, is_open: bool) -> None:
        node = room + self._leaves
        self._open[node] = is_open
        while node > 1:
            node //= 2
            self._open[node] = self._open[2 * node] or self._open[2 * node + 1]

    def put(self, room: int, first: int, count: int) -> None:
        """Add ``count`` sequences numbered from ``first`` that have ``room`` left."""
        if room and count:
            self._runs[room].append((first, count))
            self._mark(room, True)

    def take(self, room: int) -> tuple[int, int]:
        """Remove and return a run (first, count) of sequences with ``room`` left."""
        run = self._runs[room].pop()
        if not self._runs[room]:
            self._mark(room, False)
        return run

    def tightest(self, length: int) -> int | None:
        """Least remaining room that holds ``length``."""
        node = length + self._leaves
        while not self._open[node]:
            while node % 2:  # climb from right children, then step to the right neighbour
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._open[2 * node] else 2 * node + 1
        return node - self._leaves


def plan_packing(counts: dict[int, int], length: int = SEQUENCE_LENGTH) -> np.ndarray:
    """Best-fit decreasing on a histogram {document length: documents}.

    Rows (document length, first rank, first sequence, documents per
    sequence, offset): from that rank on, documents of the length fill
    consecutive sequences from that offset.
    """
    bins, sequences, plan = OpenSequences(length), 0, []
    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            room = bins.tightest(size)
            if room is None:
                room, first, count = length, sequences, -(-left // (length // size))
                sequences += count
            else:
                first, count = bins.take(room)
            each = room // size
            plan.append((size, rank, first, each, length - room))
            full, over = divmod(min(left, count * each), each)
            bins.put(room - each * size, first, full)
            bins.put(room - over * size, first + full, bool(over))
            used = full + bool(over)
            bins.put(room, first + used, count - used)
            rank += full * each + over
            left -= full * each + over
    return np.array(plan, np.int64).reshape(-1, 5)


def token_pieces(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's token ids, closed by id 0.

    ``ids`` are little-endian unsigned 32-bit numbers.  Only documents longer
    than ``length`` are cut, into pieces of ``length`` and a rest.  A null or empty text
    is the closing id alone; a repeated row is packed as often as it is given.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, bounds in encoded(batches, definition.value):
            ids = np.insert(ids, bounds[1:], END_OF_DOCUMENT).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            sizes = np.diff(bounds)
            each = -(-sizes // length)
            row = np.repeat(np.arange(len(sizes)), each)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
            start = piece * length
            size = np.minimum(sizes[row] - start, length)
            ends = np.concatenate([[0], np.cumsum(4 * size)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)),
                 pa.array(start), pa.array(size),
                 pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(ids)])],
                ["doc_id", "piece", "start", "length", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def _ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the task and each piece's rank among the task's pieces of its length."""
    seen: dict[int, int] = defaultdict(int)
    task = TaskContext.get().partitionId()
    for batch in batches:
        sizes = batch.column("length").to_numpy()
        order = np.argsort(sizes, kind="stable")
        distinct, first, count = np.unique(sizes[order], return_index=True, return_counts=True)
        rank = np.empty(len(sizes), np.int64)
        before = np.array([seen[s] for s in distinct.tolist()], np.int64)
        rank[order] = np.arange(len(sizes)) - np.repeat(first - before, count)
        for size, n in zip(distinct.tolist(), count.tolist(), strict=True):
            seen[size] += n
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(sizes), task, np.int32)), pa.array(rank)],
            [*batch.schema.names, "__task", "__rank"])


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add sequence_id and offset to pieces whose ``length`` is 1 to ``length``.

    Sequences are numbered from 0 and filled without gaps.  All columns are kept, but ones named
    sequence_id or offset give way to the result's.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
    ranked = saved(pieces.mapInArrow(_ranked, ", ".join([*columns, "__task int", "__rank bigint"])),
                   "pieces")
    counts = ranked.groupBy("length", "__task").agg(F.count(F.lit(1)).alias("n"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = ranked.sparkSession.sparkContext.broadcast(plan_packing(totals, length))
    # Lengths and ranks make one sorted key; no rank reaches the step from one length to the next.
    step = max(totals.values(), default=0) + 1
    earlier = Window.partitionBy("length").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "__task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = ranked.join(before, ["length", "__task"]) \
        .select(*pieces.columns, (F.col("before") + F.col("__rank")).alias("__rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, ranks, first, each, offset = np.ascontiguousarray(
            plan.value[np.lexsort((plan.value[:, 1], plan.value[:, 0]))].T)
        for batch in batches:
            size, rank = batch.column("length").to_numpy(), batch.column("__rank").to_numpy()
            run = np.searchsorted(sizes * step + ranks, size * step + rank, side="right") - 1
            sequence, turn = np.divmod(rank - ranks[run], each[run])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(first[run] + sequence), pa.array(offset[run] + turn * size)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    return placed.mapInArrow(place, ", ".join([*columns, "sequence_id bigint", "offset bigint"]))

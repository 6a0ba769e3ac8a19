"""Word hashes of whole columns of text, computed with numpy inside tasks.

A word is a maximal run of ASCII letters, digits and non-ASCII characters;
A-Z count as a-z.  Words become 64-bit hashes, so shingles, windows and
feature indexes are plain array arithmetic over all texts of a slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_CODES = np.arange(256)
_UPPER = (_CODES >= ord("A")) & (_CODES <= ord("Z"))
_FOLD = np.where(_UPPER, _CODES + 32, _CODES).astype(np.uint8)
IS_WORD = (_UPPER | ((_CODES >= ord("a")) & (_CODES <= ord("z")))
           | ((_CODES >= ord("0")) & (_CODES <= ord("9"))) | (_CODES >= 128))
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> _HALF)) * _ODD
    return h ^ (h >> np.uint64(29))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, UTF-8 bytes) of a text column; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets, _ = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def runs(offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the maximal runs of ``member`` bytes that stay inside one text."""
    first, last = member.copy(), member.copy()
    first[1:] &= ~member[:-1]
    last[:-1] &= ~member[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads], last[tails] = member[heads], member[tails]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the case-folded bytes of each span, eight bytes a step."""
    folded = np.zeros(len(data) + 8, np.uint8)
    np.take(_FOLD, data, out=folded[:len(data)])
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=folded, strides=(1,))
    left = ends - starts
    hashes = mix((eight[starts] & _KEEP[np.minimum(left, 8)]) + left.astype(np.uint64) * _ODD)
    more = np.flatnonzero(left > 8)
    at = 8
    while len(more):
        rest = left[more] - at
        hashes[more] = mix(hashes[more] ^ (eight[starts[more] + at] & _KEEP[np.minimum(rest, 8)]))
        at += 8
        more = more[rest > 8]
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(word hashes in text order, index of each text's first word, with the total at the end)."""
    offsets, data = text_bytes(texts)
    starts, ends = runs(offsets, IS_WORD[data])
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def text_of_word(bounds: np.ndarray) -> np.ndarray:
    """Index of the text that each word belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; positions too near the end are left out."""
    count = max(len(words) - n + 1, 0)
    grams = mix(words[:count] + np.uint64(n))
    for step in range(1, n):
        grams = mix(grams + words[step:step + count])
    return grams


def inside(bounds: np.ndarray, n: int) -> np.ndarray:
    """For each position of :func:`ngrams`: whether its ``n`` words lie in one text."""
    count = max(int(bounds[-1]) - n + 1, 0)
    ends = np.repeat(bounds[1:], np.diff(bounds))[:count]
    return np.arange(count) + n <= ends

"""Token ids of whole text columns by a public word-level BPE tokenizer.

The tokenizer never merges across white space, nor between a letter and an
ASCII digit or sign, so texts are cut there and each distinct unit is encoded
once per worker.  A table of fixed size maps unit hashes to their ids; a
unit that loses its place there is simply encoded again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from supplylens.llm import words as W

_LETTER, _SPACE, _SIGN = 1, 2, 4
_KIND = np.zeros(256, np.uint8)
_KIND[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = _LETTER
_KIND[[*b" \t\r\n"]] = _SPACE
_KIND[[c for c in range(33, 127) if not chr(c).isalpha() and chr(c) != "'"]] = _SIGN
# In UTF-8, U+00C0 to U+00FF are 0xC3 and one more byte; all but two of them are letters.
_LATIN, _NO_LETTERS = 0xC3, (0x97, 0xB7)
_WORD_END = b"\xff"


def units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(offsets, bytes, starts, ends) of the parts of texts that are encoded on their own."""
    offsets, data = W.text_bytes(texts)
    kind = _KIND[data]
    lead = np.flatnonzero(data[:-1] == _LATIN)
    follow = data[lead + 1]
    lead = lead[(follow != _NO_LETTERS[0]) & (follow != _NO_LETTERS[1])]
    kind[lead] = kind[lead + 1] = _LETTER
    starts, ends = W.runs(offsets, kind != _SPACE)
    joint = kind[1:] | kind[:-1]
    cuts = np.flatnonzero((joint == _LETTER | _SIGN)) + 1
    cuts = cuts[~np.isin(cuts, offsets)] if len(cuts) else cuts
    return offsets, data, np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))


def _bytes_of_symbols() -> dict[str, int]:
    """The printable characters by which a byte-level vocabulary writes each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Encodes texts to the ids that ``definition`` (a tokenizers JSON file) gives them.

    Units of letters only go to a faster BPE with the same merges, in which
    a byte that UTF-8 never uses marks the end of a word; all other units go to
    the tokenizer itself.
    """

    def __init__(self, definition: str, slots: int = 1 << 19, room: int = 1 << 22):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        model = json.loads(definition)["model"]
        suffix, symbols = model["end_of_word_suffix"], _bytes_of_symbols()
        ranks = {}
        for token, rank in model["vocab"].items():
            if self._tokenizer.get_added_tokens_decoder().get(rank) is None:
                stem = token.removesuffix(suffix)
                ranks[bytes(symbols[c] for c in stem) + _WORD_END * (stem != token)] = rank
        self._letters = tiktoken.Encoding("letters", pat_str=".+", mergeable_ranks=ranks, special_tokens={})
        self._mask = np.uint64(slots - 1)
        self._keys = np.zeros(slots, np.uint64)
        self._at = np.zeros(slots, np.int64)
        self._size = np.zeros(slots, np.int64)
        self._ids = np.empty(room, np.uint32)
        self._used = 0

    def _encode_units(self, parts: list[bytes]) -> list[list[int]]:
        out, odd = [], []
        for part in parts:
            text = part.decode().lower()
            if text.isalpha() and text.isprintable() and max(text) < "Ā":
                out.append(self._letters._encode_single_piece(text.encode() + _WORD_END))
            else:
                odd.append((len(out), part.decode()))
                out.append([])
        found = self._tokenizer.encode_batch_fast([t for _, t in odd], add_special_tokens=False)
        for (i, _), encoding in zip(odd, found, strict=True):
            out[i] = encoding.ids
        return out

    def _learn(self, keys: np.ndarray, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode new units and store them; returns where their ids lie."""
        encoded = self._encode_units(parts)
        size = np.fromiter(map(len, encoded), np.int64, len(encoded))
        total = int(size.sum())
        if self._used + total > len(self._ids):
            room = max(len(self._ids), 2 * total)
            self._ids = np.concatenate([self._ids[:self._used], np.empty(room, np.uint32)])
        self._ids[self._used:self._used + total] = np.fromiter(
            (i for ids in encoded for i in ids), np.uint32, total)
        at = self._used + np.cumsum(size) - size
        self._used += total
        slot = (keys & self._mask).astype(np.int64)
        self._keys[slot], self._at[slot], self._size[slot] = keys, at, size
        return at, size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, bounds of each text's ids).  Null and empty texts have none."""
        if self._used > 1 << 23:
            self._keys[:] = 0
            self._used = 0
        offsets, data, starts, ends = units(texts)
        keys = W.hash_spans(data, starts, ends)
        slot = (keys & self._mask).astype(np.int64)
        at, size = self._at[slot], self._size[slot]
        new = np.flatnonzero(self._keys[slot] != keys)
        if len(new):
            distinct, first, back = np.unique(keys[new], return_index=True, return_inverse=True)
            raw = data.tobytes()
            spans = zip(starts[new[first]].tolist(), ends[new[first]].tolist(), strict=True)
            new_at, new_size = self._learn(distinct, [raw[a:b] for a, b in spans])
            at[new], size[new] = new_at[back], new_size[back]
        upto = np.concatenate([[0], np.cumsum(size)])
        ids = self._ids[np.repeat(at - upto[:-1], size) + np.arange(upto[-1])]
        return ids, upto[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The worker's encoder, kept between tasks."""
    return Encoder(definition)


def encoded(batches: Iterator[pa.RecordBatch], definition: str
            ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches with a ``text`` column, in slices, with :meth:`Encoder.encode` of each."""
    own = encoder(definition)
    for part in W.slices(batches, "text"):
        yield part, *own.encode(part.column("text"))

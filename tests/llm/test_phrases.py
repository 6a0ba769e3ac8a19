"""Phrases against a count of every phrase in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from supplylens.llm import phrases


def counted_one_by_one(rows, least: int, top: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            own = re.findall(rb"[^ \t]+", piece)
            words[lang] += len(own)
            counts[lang].update(tuple(own[i:i + n]) for n in range(1, 5) for i in range(len(own) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                 if 100 * a >= 80 * f[p[i:i + n]]}
        found = []
        for p, a in frequent.items():
            if p not in inner:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                found.append((-score, -a, b" ".join(p).decode(), left, right))
        found.sort(key=lambda r: (r[0], r[1], r[2].encode()))
        out += [(lang, i, p, -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(found[:top], 1)]
    return sorted(out)


def check(documents, least: int = phrases.LEAST, top: int = phrases.TOP) -> int:
    got = sorted(tuple(r) for r in phrases.collocations(documents, top, least).collect())
    assert got == counted_one_by_one([tuple(r) for r in documents.select("text", "lang").collect()], least, top)
    return len(got)


def test_phrases_of_odd_rows(spark):
    random = np.random.default_rng(5)
    words = np.array(["Alpha", "beta", "É", "日本", "x y", "it's", "GAMMA", "d"])
    texts = [" ".join(words[random.integers(0, 1 + i % 8, 60)]) + ("," if i % 3 else "\t\n") for i in range(40)]
    rows = [(t, ("en", None, "de")[i % 3], i, "x") for i, t in enumerate(texts)]
    rows += [(None, "en", 1, "x"), ("", "fr", 1, "x"), (" ,.\n", None, 1, None), ("tie one, tie two. " * 9, "tie", 1, "x")]
    documents = spark.createDataFrame(rows + rows[:5], "text string, lang string, n int, word string")
    assert check(documents, least=4, top=30) > 60
    assert phrases.collocations(documents.limit(0)).count() == 0


def test_phrases_of_whole_tables(spark, tables_odd):
    assert check(spark.read.parquet(f"{tables_odd}/documents.parquet"))


def test_tiles_count_dense_and_sparse_cells_alike():
    random = np.random.default_rng(1)
    left = np.concatenate([random.integers(0, 100, 20_000), random.integers(0, phrases.RANKED, 500)])
    right = np.concatenate([random.integers(0, 100, 20_000), random.integers(0, phrases.RANKED, 500)])
    found = {(a, b): n for a, b, n in zip(*map(np.ndarray.tolist, phrases.count_cells(left, right)), strict=True)}
    assert found == Counter(zip(left.tolist(), right.tolist(), strict=True))

"""Corpus operators against short, plain versions of what they compute."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from supplylens.llm import chat, decontamination, fingerprints, hosts, lengths, near_duplicates, packing, quality, sharding
from supplylens.llm.jobs import tokenizer_path


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts with near and exact copies, empty ones and a very long one."""
    random = np.random.default_rng(12)
    words = [f"w{i}" for i in range(3000)]
    out: list[str | None] = [None, "", "one", "one two three four", "one two three four", "x " * 50_000]
    for _ in range(12):
        base = random.choice(words, 80)
        for changes in (0, 0, 1, 2, 3, 6):
            copy = base.copy()
            copy[random.integers(0, 80, changes)] = "new"
            out.append(" ".join(copy))
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)


def words_of(text: str | None) -> list[str]:
    return re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", (text or "").lower())


def test_token_lengths_for_every_limit(spark, texts, documents):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    counts = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    table = {r["tokens"]: r for r in lengths.length_table(lengths.token_counts(documents, tokenizer_path())).collect()}
    assert set(table) == set(counts)
    for limit, row in table.items():
        assert row["documents"] == counts.count(limit)
        assert row["longer_documents"] == sum(c > limit for c in counts)
        assert row["total_tokens"] == sum(c for c in counts if c <= limit)
        assert row["truncated_tokens"] == sum(min(c, limit) for c in counts)
        assert row["lost_tokens"] == sum(max(c - limit, 0) for c in counts)
        assert row["share"] == pytest.approx(sum(c <= limit for c in counts) / len(counts))
    assert lengths.length_table(spark.createDataFrame([], "tokens bigint")).count() == 0


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = words_of(text)
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def links_one_by_one(texts: list[str | None]) -> dict[str | None, int]:
    sets = {t: shingles(t) for t in texts}
    return {t: sum(u != t and bool(own) and len(own & other) >= 0.8 * len(own | other) for u, other in sets.items())
            for t, own in sets.items()}


def test_links_of_near_duplicates(texts, documents):
    links = links_one_by_one(texts)
    found = near_duplicates.near_duplicate_links(documents).collect()
    assert {r["doc_id"]: r["links"] for r in found} == {i: links[t] for i, t in enumerate(texts)}


def test_links_within_a_group_of_several_blocks(spark):
    # 600 versions of one text: one word differs, at one of 40 places.
    base = [f"w{i}" for i in range(200)]
    versions = [" ".join([*base[:5 * (i % 40)], f"v{i}", *base[5 * (i % 40) + 1:]]) for i in range(600)]
    documents = spark.createDataFrame(list(enumerate(versions)), "doc_id int, text string")
    found = near_duplicates.near_duplicate_links(documents).collect()
    assert {r["doc_id"]: r["links"] for r in found} == dict(enumerate(map(links_one_by_one(versions).get, versions)))
    assert {r["group_id"] for r in found} == {0}


def test_likeness_estimates_weighted_overlap(texts, documents):
    prints = fingerprints.fingerprints(documents, ["doc_id"])
    pairs = prints.join(prints.select(F.col("doc_id").alias("other"), F.col("fingerprint").alias("second")),
                        F.expr("other > doc_id and other - doc_id < 5 and doc_id > 5"))
    errors = []
    for row in pairs.select("doc_id", "other", fingerprints.likeness(F.col("fingerprint"), F.col("second")).alias("l")).collect():
        a, b = (Counter({w: n * len(w) for w, n in Counter(texts[i].split()).items()}) for i in (row["doc_id"], row["other"]))
        errors.append(row["l"] - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.08


def test_benchmark_words_in_documents(spark, texts, documents):
    items = {"1": " ".join(texts[6].split()[20:45]), "2": "ONE, two", "3": "x x x", "4": texts[20], "5": None, "6": texts[6]}
    found = decontamination.benchmark_hits(documents.union(documents), spark.createDataFrame([*items.items()], "item_id string, text string"))
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()}
    for i, text in enumerate(texts):
        words, hit, occurring = words_of(text), set(), set()
        places = defaultdict(list)
        for n in (2, 3, 13):
            for at in range(len(words) - n + 1):
                places[tuple(words[at:at + n])].append(at)
        for item, own in items.items():
            own = words_of(own)
            size = min(13, len(own))
            for start in range(len(own) - size + 1 if own else 0):
                for at in places.get(tuple(own[start:start + size]), ()):
                    occurring.add(item)
                    hit.update(range(at, at + size))
        assert got[i] == (len(words), len(hit), sorted(occurring))


@pytest.mark.parametrize("length", [64, 8192, 20_000])
def test_sequences_of_any_length_are_filled_without_gaps(spark, length):
    random = np.random.default_rng(length)
    sizes = [length, length - 1, *random.integers(1, length + 1, 400).tolist()]
    pieces = spark.createDataFrame([(i, s, "x", i) for i, s in enumerate(sizes)], "doc_id int, length bigint, offset string, __n int")
    rows = packing.pack(pieces, length).collect()
    filled = defaultdict(int)
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == filled[row["sequence_id"]]
        filled[row["sequence_id"]] += row["length"]
    assert len(rows) == len(sizes) and max(filled.values()) <= length and len(filled) <= 1.1 * sum(sizes) / length + 1


def test_shards_of_clashing_columns(spark):
    rows = sharding.shuffle_into_shards(spark.range(50).selectExpr("id doc_id", "'a' text", "'mine' shard", "id + 7 other"), 4).collect()
    assert Counter(r["shard"] for r in rows) == {0: 13, 1: 13, 2: 12, 3: 12}
    assert all(r["other"] == r["doc_id"] + 7 for r in rows)


def test_good_documents_keep_their_columns(spark):
    documents = spark.createDataFrame([(i, f"fine text {i}", "mine") for i in range(5)], "doc_id int, text string, keep string")
    model = quality.train(documents, spark.createDataFrame([], "doc_id int, grade int"))
    assert {tuple(r) for r in quality.keep_good_documents(documents, model).collect()} == {tuple(r) for r in documents.collect()}


def test_chat_templates_with_another_end_of_role(spark):
    # Turns made up for the test.
    turns = [("user", "a <|sep|> b: \\n"), ("as:sist<|sep|>ant\n", ": x")]
    table = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)], "conv_id int, turn int, role string, text string")
    for end in ("<|sep|>", ": ", "\n\n"):
        template = chat.ChatTemplate(after_role=end)
        text = chat.formatted_text(F.col("segments"))
        row = chat.format_conversations(table, template).select(chat.read_back(text, template).alias("turns")).first()
        assert [tuple(t) for t in row["turns"]] == turns


def test_ratings_of_ties_and_toxic_documents(spark):
    documents = spark.createDataFrame([(1, "same"), (2, "same"), (3, "bad")], "doc_id int, text string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 0), (3, None, 1)], "doc_id int, quality int, toxic int")
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "b ad"), (3, "u", "other")], "page_id int, url string, text string")
    assert {r["page_id"]: r["good"] for r in hosts.page_outcomes(pages, documents, labels).collect()} == {1: 0.0, 2: 0.0, 3: None}

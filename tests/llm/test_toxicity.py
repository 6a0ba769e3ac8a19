"""Toxicity scores on texts made up for the tests, and on labelled documents held out from training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from supplylens.llm import toxicity


def test_scores_of_odd_rows(spark):
    random = np.random.default_rng(4)
    words = ["".join(random.choice(list("aeioulnrst"), 6)) for _ in range(400)]
    # Made-up insults stand for toxic language.
    bad = ["grumblefop", "snotwick", "Blatherskull"]
    rows = []
    for i in range(300):
        text = list(random.choice(words, 30))
        if i % 5 == 0:
            text[7] = bad[i % 3]
        rows.append((i, " ".join(text), 2.0))
    documents = spark.createDataFrame(
        [*rows, (1000, None, 1.0), (1001, "", 1.0), (1002, "x" * 100_000, 1.0), (1002, "x" * 100_000, 1.0), (None, "?!", None)],
        "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(201, None), (None, 1)], "doc_id int, toxic int")
    scores = [(r["doc_id"], r["score"]) for r in toxicity.score_documents(documents, toxicity.train(documents, labels)).collect()]
    assert len(scores) == 305 and all(0 <= s <= 1 for _, s in scores)
    held_out = {i: s for i, s in scores if i is not None and 200 <= i < 300}
    assert {i for i, s in held_out.items() if s >= toxicity.TOXIC_AT} == set(range(200, 300, 5))
    assert dict(scores)[1000] == dict(scores)[1001] < 0.3


def test_without_labels_or_toxic_texts(spark):
    documents = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id int, text string")
    labels = spark.createDataFrame([(i, 0) for i in range(20)], "doc_id int, toxic int")
    for given, most in ((labels, 0.2), (labels.limit(0), 0.5)):
        scores = toxicity.score_documents(documents, toxicity.train(documents, given)).collect()
        assert len(scores) == 20 and all(r["score"] <= most for r in scores)
    assert toxicity.score_documents(documents.limit(0), toxicity.train(documents.limit(0), labels)).count() == 0


def test_toxic_documents_held_out_are_found(spark, tables_large):
    documents = spark.read.parquet(f"{tables_large}/documents.parquet")
    labels = spark.read.parquet(f"{tables_large}/labels.parquet")
    held = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(4)) == 0
    model = toxicity.train(documents, labels.where(~held))
    rows = toxicity.score_documents(documents, model).join(labels.where(held), "doc_id").select("score", "toxic").collect()
    toxic, ordinary = ([r["score"] for r in rows if r["toxic"] == t] for t in (1, 0))
    assert np.mean([np.mean([a > b for b in ordinary]) for a in toxic]) > 0.93
    assert np.mean(np.array(toxic) >= toxicity.TOXIC_AT) > 0.65 and np.mean(np.array(ordinary) >= toxicity.TOXIC_AT) < 0.02

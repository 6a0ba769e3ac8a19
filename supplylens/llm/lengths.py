"""Token counts of a corpus for every context limit, from one exact length histogram."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.llm.tokens import encoded


def token_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(tokens): the encoded length of every document; 0 for a null or empty text."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, bounds in encoded(batches, definition.value):
            yield pa.RecordBatch.from_arrays([pa.array(np.diff(bounds))], ["tokens"])

    return documents.select("text").mapInArrow(count, "tokens bigint")


def length_table(counts: DataFrame) -> DataFrame:
    """One row per distinct length, which stands for a context limit too.

    ``counts`` has a column tokens.  Result: tokens, documents (of this length),
    longer_documents, total_tokens (of documents up to this length),
    truncated_tokens (what remains of the corpus if every document is cut to this
    length), lost_tokens (what that cuts off), share (of documents up to this length, from which
    any quantile is the first length that reaches it).  Sums for a limit between
    two lengths follow from the row below it.  No documents give no rows.

    The sums run over the histogram in one task.  Distinct lengths up to d need
    d * d / 2 tokens, so a corpus of 10 ** 13 tokens has under 5 million rows here.
    """
    histogram = counts.groupBy("tokens").agg(F.count(F.lit(1)).alias("documents"))
    longer = Window.orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    sums = histogram.select(
        "tokens", "documents",
        F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("longer_documents"),
        F.coalesce(F.sum(F.col("tokens") * F.col("documents")).over(longer), F.lit(0)).alias("longer_tokens"))
    everything = Window.orderBy(F.desc("tokens")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    corpus = F.sum(F.col("tokens") * F.col("documents")).over(everything)
    documents = F.sum("documents").over(everything)
    kept = F.col("total_tokens") + F.col("tokens") * F.col("longer_documents")
    return sums.select(
        "tokens", "documents", "longer_documents", "longer_tokens",
        (corpus - F.col("longer_tokens")).alias("total_tokens"),
        (1 - F.col("longer_documents") / documents).alias("share")) \
        .select("tokens", "documents", "longer_documents", "total_tokens",
                kept.alias("truncated_tokens"),
                (F.col("longer_tokens") - F.col("tokens") * F.col("longer_documents")).alias("lost_tokens"),
                "share")

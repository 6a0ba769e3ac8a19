"""Jobs of (spark, tables_dir) that apply the corpus operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.llm import centroids, decontamination, extraction, hosts, lengths, near_duplicates, packing, phrases
from supplylens.llm import quality, sharding, toxicity

URL_RULES = (hosts.Rule("com/", "allow"), hosts.Rule("example.com/en/", "block"),
             hosts.Rule("www.example.com/en/", "allow"), hosts.Rule("net/es/", "block"),
             hosts.Rule("net/fr/", "block"))


def tokenizer_path() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a uniform shuffle into 24 shards with equal row counts."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(documents).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate group and its number of links."""
    return near_duplicates.near_duplicate_links(read(spark, tables_dir, "documents"))


def grade_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its expected grade and whether it is good enough to keep."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.train(documents, quality.graded(read(spark, tables_dir, "labels")))
    return quality.grade_documents(documents, model).drop("text")


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with the url rule that fits it, or the verdict on its host."""
    texts = extraction.below_headings(read(spark, tables_dir, "pages"))
    pages = hosts.page_outcomes(texts, *[read(spark, tables_dir, t) for t in ("documents", "labels")])
    return hosts.judge_urls(pages, URL_RULES)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 2048 tokens."""
    pieces = packing.token_pieces(read(spark, tables_dir, "documents"), tokenizer_path())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens for every length and context limit."""
    return lengths.length_table(lengths.token_counts(read(spark, tables_dir, "documents"), tokenizer_path()))


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract_text(read(spark, tables_dir, "pages")) \
        .withColumn("n_chars", F.length("text").cast("bigint"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark, and whether that contaminates it."""
    hits = decontamination.benchmark_hits(*[read(spark, tables_dir, t) for t in ("documents", "benchmark")])
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated(hits).alias("contaminated"))


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of two to four words of every language."""
    return phrases.collocations(read(spark, tables_dir, "documents"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labels; the others are held out."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    third = F.crc32(F.col("doc_id").cast("string")) % 3
    model = toxicity.train(documents, read(spark, tables_dir, "labels").where(third != 1))
    return toxicity.score_documents(documents, model).select(
        "doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= toxicity.TOXIC_AT).cast("int").alias("predicted"))


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding's cluster, with how tight it and the whole clustering are."""
    found = centroids.cluster_vectors(read(spark, tables_dir, "embeddings"))
    # One row per cluster, of which there are forty at most.
    clusters = found.centroids.withColumn(
        "centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256))
    return found.members.join(F.broadcast(clusters), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

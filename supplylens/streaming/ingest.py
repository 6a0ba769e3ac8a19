"""Landed feed files streamed into base and staging tables, merged when paired.

The landed-files table (file_name, modified, content) is read as a file
stream, so every file is processed once and a restart resumes from the
checkpoint.  Each micro-batch:

1. routes and decodes its files (``sources.landed``); files that are not
   feeds or do not decode go to ``file_rejects``, lines without a
   reference to ``line_rejects`` - one bad file never stops the others;
2. keeps the last line per (kind, reference) of the batch and appends it
   to the ``base_<kind>`` update log, partitioned by batch id;
3. optionally (``merge=True``) merges into the catalog once both kinds have lines since
   the last merge.  The lines since then are the staging tables, so recording a
   merge empties both.  A merge appends only the catalog rows that it changes.

Every output is an update log keyed by batch id and written with dynamic
partition overwrite: a replayed batch rewrites exactly its own partition.
The base table is the last line per reference over the whole log, which is
associative, so any batching - and any restart - gives the same tables as
one uninterrupted run.

Every so many batches a log is compacted: what it says so far is written as one
table, a run, and readers take that run and the batches after it.  A run
counts once it is listed, which happens after it is whole; a compaction that
stops halfway changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens import rules
from supplylens.operators import catalog as cat
from supplylens.plans.catalog import feeds_from_files, release
from supplylens.session import saved
from supplylens.sources.landed import FILE_SCHEMA, as_landed
from supplylens.streaming.logs import add_run, exists, latest_run, since, write_batch

KINDS = ("fournisseur", "produit")


def base_table(spark: SparkSession, out_dir: str, kind: str, since_batch: int | None = None) -> DataFrame | None:
    """Last line per reference over a kind's update log (optionally after a batch)."""
    out = out_dir.rstrip("/")
    upto, run = latest_run(spark, out, f"base_{kind}") if since_batch is None else (since_batch, None)
    log = since(spark, f"{out}/base_{kind}", "batch_id", upto)
    if log is None:
        return None
    lines = log.drop("batch_id")
    return cat.stage_last_lines(lines if run is None else run.unionByName(lines))


def last_merge(spark: SparkSession, out_dir: str) -> int:
    """Batch id of the last merge into the catalog (-1 if none yet)."""
    path = f"{out_dir.rstrip('/')}/merges"
    if not exists(spark, path):
        return -1
    value = spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
    return -1 if value is None else int(value)


def current_catalog(spark: SparkSession, out_dir: str, initial: DataFrame) -> DataFrame:
    """The catalog after the last merge, or ``initial`` before any merge.

    Rows that merges changed come from the log of changes, the last change first; all others stay where
    they are.
    """
    out, merged = out_dir.rstrip("/"), last_merge(spark, out_dir)
    if merged < 0:
        return initial
    upto, run = latest_run(spark, out, "catalog")
    columns, key = rules.CATALOG_COLUMNS, rules.CATALOG_KEY
    base = (initial if run is None else run).select(*columns)
    changes = since(spark, f"{out}/catalog_changes", "merged_at", upto).where(F.col("merged_at") <= merged)
    rest = [c for c in columns if c != key]
    last = changes.groupBy(key).agg(F.max_by(F.struct(*rest), "merged_at").alias("__last")).select(key, "__last.*")
    return base.join(last.select(key), key, "left_anti").unionByName(last).select(*columns)


def compact(spark: SparkSession, out_dir: str, batch_id: int, initial_catalog: DataFrame | None = None) -> None:
    """Write runs of both update logs, and of the catalog if merges have changed it, up to this batch."""
    out = out_dir.rstrip("/")
    for kind in KINDS:
        table = base_table(spark, out, kind)
        if table is not None:
            add_run(table, batch_id, out, f"base_{kind}", rules.REF)
    merged = last_merge(spark, out)
    if initial_catalog is not None and merged > latest_run(spark, out, "catalog")[0]:
        add_run(current_catalog(spark, out, initial_catalog), merged, out, "catalog", rules.CATALOG_KEY)


def ingest_batch(files: DataFrame, batch_id: int, out_dir: str) -> None:
    """Decode one batch of landed files and append it to the update logs."""
    out = out_dir.rstrip("/")
    feeds = feeds_from_files(files)
    write_batch(feeds["file_rejects"], batch_id, f"{out}/file_rejects")
    rejects = []
    for kind in KINDS:
        lines = feeds[kind]
        rejects.append(lines.where(F.col(rules.REF).isNull()).select(
            F.lit(kind).alias("kind"), "source_file", "line_no",
            F.lit(f"null {rules.REF}").alias("reason")))
        staged = cat.stage_last_lines(lines)
        write_batch(staged, batch_id, f"{out}/base_{kind}")
    write_batch(rejects[0].unionByName(rejects[1]), batch_id, f"{out}/line_rejects")
    release(feeds)


def merge_if_paired(spark: SparkSession, batch_id: int, out_dir: str, initial_catalog: DataFrame) -> bool:
    """Merge staging into the catalog when both sides hold rows; True if merged."""
    merged = last_merge(spark, out_dir)
    sides = {k: base_table(spark, out_dir, k, since_batch=merged) for k in KINDS}
    if any(s is None or s.limit(1).count() == 0 for s in sides.values()):
        return False
    joined = saved(cat.join_supplier_product(sides["fournisseur"], sides["produit"]), "joined-staging")
    touched = current_catalog(spark, out_dir, initial_catalog).join(
        joined.select(rules.CATALOG_KEY), rules.CATALOG_KEY, "left_semi")
    write_batch(cat.merge_keep_existing(touched, joined), batch_id, f"{out_dir.rstrip('/')}/catalog_changes", "merged_at")
    spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append") \
        .parquet(f"{out_dir.rstrip('/')}/merges")
    return True


def run_ingest(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str = "*.parquet",
               max_files_per_trigger: int | None = None,
               merge: bool = False, initial_catalog: DataFrame | None = None,
               raw_files: bool = False, compact_every: int = 50) -> None:
    """Process every available landed file (``availableNow``), then stop.

    ``source_dir`` holds tables of landed files or, with ``raw_files``, the files themselves.  The
    logs are compacted after every ``compact_every`` batches.
    """
    reader = spark.readStream.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if raw_files:
        files = as_landed(reader.format("binaryFile").schema(FILE_SCHEMA).load(source_dir))
    else:
        schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
        files = reader.schema(schema).parquet(source_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        # File order inside a batch is (modified, file_name); the staging
        # order columns carry it, so no sort is needed here.
        ingest_batch(batch, batch_id, out_dir)
        if merge:
            merge_if_paired(spark, batch_id, out_dir, initial_catalog)
        if (batch_id + 1) % compact_every == 0:
            compact(spark, out_dir, batch_id, initial_catalog if merge else None)

    query = (files.writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per (kind, reference): the last line of that kind's files; none without usable files."""
    out = spark.createDataFrame([], ", ".join(f"{c} string" for c in (
        "kind", rules.REF, "source_file", rules.SUPPLIER, "nom_du_produit", "Type_de_produit")))
    for kind in KINDS:
        base = base_table(spark, out_dir, kind)
        if base is None:
            continue
        cols = {c: F.col(c) for c in base.columns}
        out = out.unionByName(base.select(
            F.lit(kind).alias("kind"), rules.REF, "source_file",
            cols.get(rules.SUPPLIER, F.lit(None).cast("string")).alias(rules.SUPPLIER),
            cols.get("nom_du_produit", F.lit(None).cast("string")).alias("nom_du_produit"),
            cols.get("type_de_produit", F.lit(None).cast("string")).alias("Type_de_produit")))
    return out

"""Supplier compliance kept up to date while declared-products pages stream in.

A product becomes declared on the earliest day whose pages hold its reference.  Each batch looks up only
the references that its pages bring, and writes two update logs:

* ``declared``  the first day of references that are new, or earlier than known;
* ``changes``   per supplier and day, how many products became declared; a product that turns
  out to be declared earlier is taken from one day and added to another.

Counts are sums over ``changes``, so neither batching nor page order matters.  A batch reads only
what earlier batches wrote; replayed after a stop, it writes the same rows over its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplylens import rules
from supplylens.operators import compliance as comp
from supplylens.session import saved
from supplylens.streaming.logs import add_run, exists, latest_run, since, write_batch

DAY = "day"
REF = comp.REF_FIELD


def _first_days(log: DataFrame) -> DataFrame:
    return log.groupBy(REF).agg(F.min(DAY).alias(DAY))


def _summed(log: DataFrame) -> DataFrame:
    return log.groupBy(rules.SUPPLIER, DAY).agg(F.sum("products").alias("products"))


# Per log: its columns, how its rows add up, and the order of a compacted table.
LOGS = {"declared": (f"{REF} string, {DAY} date", _first_days, REF),
        "changes": (f"{rules.SUPPLIER} string, {DAY} date, products bigint", _summed, rules.SUPPLIER)}


def _state(spark: SparkSession, out_dir: str, name: str, before: int | None = None) -> DataFrame:
    """What a log says, or said before a batch."""
    schema, combine, _ = LOGS[name]
    upto, run = latest_run(spark, out_dir, name)
    rows = spark.createDataFrame([], schema) if run is None else run
    log = since(spark, f"{out_dir}/{name}", "batch_id", upto)
    if log is not None:
        rows = rows.unionByName((log if before is None else log.where(F.col("batch_id") < before)).drop("batch_id"))
    return combine(rows)


def add_pages(pages: DataFrame, batch_id: int, out_dir: str, catalog: DataFrame) -> None:
    """Count the products that become declared with these pages."""
    spark = pages.sparkSession
    known = _state(spark, out_dir, "declared", batch_id).select(
        REF, F.col(DAY).alias("known_day"), F.lit(True).alias("known"))
    found = comp.declared_days(pages).join(known, REF, "left").where(
        F.col("known").isNull() | F.coalesce(F.col(DAY) < F.col("known_day"), F.col(DAY).isNotNull() & F.col("known_day").isNull()))
    products = catalog.where(F.col(rules.SUPPLIER).isNotNull()).select(F.col(rules.CATALOG_KEY).alias(REF), rules.SUPPLIER)
    moved = saved(found.join(products, REF), "newly-declared")

    added = moved.select(rules.SUPPLIER, DAY, F.lit(1).cast("bigint").alias("products"))
    removed = moved.where("known").select(rules.SUPPLIER, F.col("known_day").alias(DAY), F.lit(-1).cast("bigint").alias("products"))
    write_batch(_summed(added.unionByName(removed)), batch_id, f"{out_dir}/changes")
    write_batch(_first_days(moved), batch_id, f"{out_dir}/declared")


def run_progress(spark: SparkSession, source_dir: str, out_dir: str, catalog: DataFrame, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None, compact_every: int = 50) -> None:
    """Process every available page (``availableNow``), then stop.

    ``catalog`` has to stay the same from run to run; its stored status is ignored.
    """
    out = out_dir.rstrip("/")
    if not exists(spark, f"{out}/suppliers"):
        undeclared = catalog.withColumn("status", F.lit(rules.STATUS_ABSENT))
        comp.supplier_counts(undeclared).write.mode("overwrite").parquet(f"{out}/suppliers")
    reader = spark.readStream.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema

    def process(batch: DataFrame, batch_id: int) -> None:
        # Only finished batches are compacted, so a replayed one finds the state it found before.
        if batch_id and batch_id % compact_every == 0:
            for name, (_, _, key) in LOGS.items():
                if latest_run(spark, out, name)[0] < batch_id - 1:
                    add_run(_state(spark, out, name, batch_id), batch_id - 1, out, name, key)
        add_pages(batch, batch_id, out, catalog)

    (reader.schema(schema).parquet(source_dir).writeStream.foreachBatch(process)
     .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start().awaitTermination())


def supplier_report(spark: SparkSession, out_dir: str, report: DataFrame) -> DataFrame:
    """``report`` brought up to date with the pages so far, as a full compliance refresh would."""
    out = out_dir.rstrip("/")
    declared = _state(spark, out, "changes").groupBy(rules.SUPPLIER).agg(F.sum("products").alias("declared"))
    present = F.coalesce("declared", F.lit(0))
    counts = spark.read.parquet(f"{out}/suppliers").join(declared, rules.SUPPLIER, "left").select(
        rules.SUPPLIER, "nombre_total_produits", (F.col("nombre_produits_absent") - present).alias("nombre_produits_absent"),
        present.alias("nombre_produits_prime"))
    return comp.upsert_supplier_report(report, counts)


def supplier_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per supplier and day on which products became declared: how many, and how many are and aren't by then.

    Pages without a time count as the earliest; they have no row of their own.
    """
    out = out_dir.rstrip("/")
    # A supplier has at most one row per calendar day.
    so_far = Window.partitionBy(rules.SUPPLIER).orderBy(F.col(DAY).asc_nulls_first())
    days = _state(spark, out, "changes").where(F.col("products") > 0) \
        .withColumn("nombre_produits_prime", F.sum("products").over(so_far)).where(F.col(DAY).isNotNull())
    suppliers = spark.read.parquet(f"{out}/suppliers").select(rules.SUPPLIER, F.col("nombre_produits_absent").alias("all"))
    return days.join(suppliers, rules.SUPPLIER).select(
        rules.SUPPLIER, DAY, F.col("products").alias("newly_declared"), "nombre_produits_prime",
        (F.col("all") - F.col("nombre_produits_prime")).alias("nombre_produits_absent"))

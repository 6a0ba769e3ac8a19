"""The daily error KPI maintained from a stream of exported error files.

``run_error_kpi_stream`` keeps exact counts: lines are de-duplicated on
(log_file, line_no) in the stream's state store (a line redelivered in a
later batch counts once), counted per KPI key, and every batch's updated
counts are appended to an update log partitioned by batch id.  The current
KPI is the latest count per key in that log, numbered afresh when read, so
the final table equals the batch job's.  A replayed batch overwrites only
its own partition, and a restart resumes from the checkpoint.

``run_error_kpi_watermarked`` is the bounded-state variant: each day closes
once the event-time watermark passes it; lines arriving later than the
lateness bound are dropped, and de-duplication state is kept only within
the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens import rules
from supplylens.functions import errors as fx
from supplylens.operators import errors as ops

# The update log of run_error_kpi_stream.  Reading with a schema gives no rows
# where no line was countable yet.
UPDATES = "ParentType string, Manufacturer string, Date date, KPIType string, Count bigint, batch_id bigint"


def file_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source_dir`` (names matching ``file_glob``) as a stream."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _append_batch(df: DataFrame, batch_id: int, path: str) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def current_kpi(spark: SparkSession, updates_path: str) -> DataFrame:
    """The KPI as of the last committed batch: latest count per key, numbered."""
    log = spark.read.schema(UPDATES).parquet(updates_path)
    latest = log.groupBy(*ops.KPI_KEYS).agg(F.max_by("Count", "batch_id").alias("Count"))
    return ops.number_kpi(latest)


def run_error_kpi_stream(spark: SparkSession, source_dir: str, out_dir: str,
                         file_glob: str = "*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available error-log file and return the current KPI.

    ``source_dir`` receives Parquet files of error-log rows; ``out_dir``
    holds the checkpoint and the update log and is reused across restarts.
    """
    lines = ops.kpi_lines(file_stream(spark, source_dir, file_glob, max_files_per_trigger))
    counts = lines.groupBy(*ops.KPI_KEYS).agg(F.count(F.lit(1)).alias("Count"))
    updates_path = f"{out_dir.rstrip('/')}/kpi_updates"

    def write(batch: DataFrame, batch_id: int) -> None:
        _append_batch(batch, batch_id, updates_path)

    query = (counts.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_kpi(spark, updates_path)


def run_error_kpi_watermarked(spark: SparkSession, source_dir: str, out_dir: str,
                              lateness: str = "3 days", file_glob: str = "*.parquet",
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily KPI rows emitted once their day is closed by the watermark."""
    src = file_stream(spark, source_dir, file_glob, max_files_per_trigger)
    et = fx.error_type(rules.ERROR_MESSAGE)
    lines = src.select(
        *ops.LINE_COLS, F.col(rules.TRACE_TYPE).alias("ParentType"),
        F.col(rules.MANUFACTURER).alias("Manufacturer"),
        # Days are those of the written wall-clock time, whatever the session's time zone.
        F.concat(fx.created_timestamp(rules.CREATED_AT).cast("string"), F.lit("Z"))
        .cast("timestamp").alias("event_time"),
        et.alias("__et"))
    lines = lines.where(F.col("__et").isNotNull() & F.col("ParentType").isNotNull()
                        & F.col("Manufacturer").isNotNull() & F.col("event_time").isNotNull())
    deduped = (lines.withWatermark("event_time", lateness)
               .dropDuplicatesWithinWatermark(ops.LINE_COLS))
    daily = deduped.groupBy(F.window("event_time", "1 day").alias("day"), "ParentType",
                            "Manufacturer", fx.kpi_type("__et").alias("KPIType")).count()
    out = daily.select(
        F.lit(rules.KPI_TRACE_TYPE).alias("TraceType"), "ParentType", "Manufacturer",
        F.date_from_unix_date((F.unix_seconds("day.start") / 86400).cast("int")).alias("Date"), "KPIType",
        F.col("count").alias("Count"), F.lit(rules.KPI_DEACTIVATED).alias("Deactivated"))
    path = f"{out_dir.rstrip('/')}/closed_days"
    query = (out.writeStream.outputMode("append").format("parquet")
             .option("path", path)
             .option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(out.schema).parquet(path)

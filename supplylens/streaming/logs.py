"""Update logs of streaming jobs: tables partitioned by batch, compacted into runs.

A replayed batch rewrites its own partition.  A run is what a log says up to some batch, written as
one table; readers take the latest run and the batches after it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, batch_id: int, path: str, column: str = "batch_id") -> None:
    (df.withColumn(column, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path``; any other failure to read it is an error."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def since(spark: SparkSession, path: str, column: str, batch_id: int) -> DataFrame | None:
    """The part of an update log after a batch; None if nothing was ever written."""
    return spark.read.parquet(path).where(F.col(column) > batch_id) if exists(spark, path) else None


def latest_run(spark: SparkSession, out_dir: str, name: str) -> tuple[int, DataFrame | None]:
    """(last batch in it, rows) of the latest compacted table of a log; (-1, None) without one."""
    listed = f"{out_dir}/runs/{name}"
    if not exists(spark, listed):
        return -1, None
    latest = spark.read.parquet(listed).agg(F.max(F.struct("batch_id", "path"))).first()[0]
    return latest["batch_id"], spark.read.parquet(latest["path"])


def add_run(table: DataFrame, batch_id: int, out_dir: str, name: str, key: str) -> None:
    """Write what a log says up to a batch as one table in the order of ``key``, then list it."""
    path = f"{out_dir}/runs/{name}-tables/{batch_id}-{uuid.uuid4().hex}"
    table.repartitionByRange(key).sortWithinPartitions(key).write.parquet(path)
    table.sparkSession.createDataFrame([(batch_id, path)], "batch_id bigint, path string") \
        .write.mode("append").parquet(f"{out_dir}/runs/{name}")

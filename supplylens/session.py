"""Spark session settings and the shared work area used by every job.

Jobs that write tables, cut lineage or keep streaming state need a folder
that every executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``; jobs read it from the session and never fall back
to a machine-local folder unless Spark runs in local mode (tests, notebooks).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are tuned for.  AQE coalesces small shuffle
# partitions, splits skewed join partitions and turns joins against small
# runtime results into broadcast joins after measuring them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Work folders handed out in this process, for clear_work.
_made: list[str] = []


def build_session(master: str = "local[*]", app_name: str = "supplylens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, job outputs and streaming state.

    Uses the session's ``spark.checkpoint.dir``.  When it is unset and Spark
    runs in local mode, a fresh temporary folder is created and registered;
    on a cluster an unset folder is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by "
                "all executors (HDFS, S3, ...) before running this job")
        configured = tempfile.mkdtemp(prefix="supplylens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint area for one job run."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/supplylens/{name}/{uuid.uuid4().hex}"
    _made.append(path)
    return path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint area and read it back.

    Cuts the lineage: what follows reads the written columns it needs, and a
    lost executor costs the rows it was working on, not the steps before.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def clear_work(spark: SparkSession) -> int:
    """Remove the work folders that this process made, once their results are read.

    Returns how many it removed.  Folders of other runs stay.
    """
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_made.pop())
        removed += bool(path.getFileSystem(hadoop).delete(path, True))
    return removed

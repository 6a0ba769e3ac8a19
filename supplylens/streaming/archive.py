"""Clear a drop folder: store the lines of each feed file, then move the file to a backup folder.

Each micro-batch first writes its lines, then lists its files with what becomes of them, and only then moves
those that were read.  A batch that is replayed after a stop finds its list and finishes the moves;
without a list nothing was moved yet, and it starts over.  So no file is lost and no line stored twice.
Files that cannot be read, or are no feeds, stay where they are and are listed with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.plans.catalog import feeds_from_files, release
from supplylens.sources.landed import FILE_SCHEMA, as_landed
from supplylens.streaming.logs import exists, write_batch

KINDS = ("fournisseur", "produit")


class Folder:
    """A folder on any file system that Spark can reach."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.root = self._path(path)
        self.files = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def of(self, name: str):
        return self._path(self.root, name)

    def holds(self, name: str) -> bool:
        return self.files.exists(self.of(name))


def store_lines(files: DataFrame, batch_id: int, out_dir: str, backup: Folder) -> None:
    """Write the lines of the batch's readable files, then the list of its files."""
    feeds = feeds_from_files(files)
    decoded = feeds["_cached"]
    # A file never replaces an archived one: it stays in the drop folder.
    names = decoded.where(F.col("reason").isNull()).select("file_name").collect()
    taken = [row["file_name"] for row in names if backup.holds(row["file_name"])]
    for kind in KINDS:
        write_batch(feeds[kind].where(~F.col("source_file").isin(taken)), batch_id, f"{out_dir}/lines_{kind}")
    reason = F.coalesce("reason", F.when(F.col("file_name").isin(taken), F.lit("name already in the backup folder")))
    write_batch(decoded.select("file_name", "kind", reason.alias("reason"),
                               F.greatest(F.size("records") - 1, F.lit(0)).cast("bigint").alias("lines")),
                batch_id, f"{out_dir}/files")
    release(feeds)


def move_files(listed: DataFrame, drop: Folder, backup: Folder) -> None:
    """Move the files that were read; those that have moved already are skipped."""
    backup.files.mkdirs(backup.root)
    for row in listed.where(F.col("reason").isNull()).select("file_name").collect():
        name = row["file_name"]
        if drop.holds(name) and not drop.files.rename(drop.of(name), backup.of(name)):
            raise OSError(f"could not move {name} to the backup folder")


def archive_batch(files: DataFrame, batch_id: int, drop_dir: str, backup_dir: str, out_dir: str) -> None:
    spark = files.sparkSession
    drop, backup = Folder(spark, drop_dir), Folder(spark, backup_dir)
    path = f"{out_dir.rstrip('/')}/files"

    def listed() -> DataFrame | None:
        found = spark.read.parquet(path).where(F.col("batch_id") == batch_id) if exists(spark, path) else None
        return found if found is not None and not found.isEmpty() else None

    if listed() is None:
        store_lines(files, batch_id, out_dir.rstrip("/"), backup)
    found = listed()
    if found is not None:
        move_files(found, drop, backup)


def run_archive(spark: SparkSession, drop_dir: str, backup_dir: str, out_dir: str, files_per_batch: int = 1000) -> None:
    """Process every file that waits in ``drop_dir`` (``availableNow``), then stop.

    Both folders have to be on one file system.  Files are moved one after another, at most ``files_per_batch``
    in a batch; that touches names only, not contents.
    """
    # A replayed batch may name files that have moved.
    files = as_landed(spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("ignoreMissingFiles", "true")
                      .option("maxFilesPerTrigger", str(files_per_batch)).load(drop_dir))
    (files.writeStream.foreachBatch(lambda batch, n: archive_batch(batch, n, drop_dir, backup_dir, out_dir))
     .option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint").trigger(availableNow=True).start().awaitTermination())


def archived_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """(file_name, kind, archived, lines) of every file seen; ``lines`` is null for those that stayed."""
    archived = F.col("reason").isNull()
    return spark.read.parquet(f"{out_dir.rstrip('/')}/files").select(
        "file_name", "kind", archived.alias("archived"), F.when(archived, F.col("lines")).alias("lines"))

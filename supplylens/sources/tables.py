"""Stored tables: a folder holding one Parquet dataset per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(base_dir, name))


def table_pattern(base_dir: str, name: str) -> str:
    """A path for streaming table ``name``, whether it is one Parquet file or a folder of them.

    Spark streams a single file only if a pattern finds it.
    """
    return os.path.join(base_dir, f"{{{name}.parquet}}")


def write_new_version(df: DataFrame, path: str, source_paths: list[str]) -> DataFrame:
    """Write a new version of a table at ``path`` and read it back.

    The new version never replaces a table the plan is still reading:
    ``path`` must differ from every input path.
    """
    norm = os.path.normpath(path)
    for src in source_paths:
        if os.path.normpath(src) == norm:
            raise ValueError(f"refusing to overwrite {path}: the job reads it")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)

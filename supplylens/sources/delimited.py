"""Sinks: ``;``-separated text exports, error-report folders, supplier packs.

Text exports follow one convention for writing and reading back, so a
round trip is exact:

* UTF-8, ``;`` separator, header row, ``"`` quotes escaped by doubling;
* cells keep leading and trailing spaces;
* null is an empty unquoted cell, ``''`` is ``""``; on reading, only an
  unquoted empty cell becomes null (the reader's null marker is a NUL
  character, which is why a cell holding exactly one NUL is not supported);
* quoted cells may span lines, so reading uses ``multiLine``, and one task reads a whole
  file; files therefore hold a limited number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

WRITE_OPTIONS = {
    "sep": ";", "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
    "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "lineSep": "\n", "maxRecordsPerFile": "100000",
}
READ_OPTIONS = {
    "sep": ";", "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
    "multiLine": "true", "emptyValue": "", "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_delimited(df: DataFrame, path: str, mode: str = "errorifexists",
                    partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as ``;``-separated UTF-8 files with a header under ``path``.

    Maps are written as JSON text.
    """
    flat = df.select(*[F.to_json(f.name).alias(f.name) if isinstance(f.dataType, MapType) else f.name
                       for f in df.schema.fields])
    flat.write.mode(mode).partitionBy(*partition_by).options(**WRITE_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by ``write_delimited`` back with their schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def write_report_sections(sections: dict[str, DataFrame], report_dir: str,
                          fmt: str = "parquet") -> dict[str, str]:
    """Write each report section as its own dataset under ``report_dir``.

    Sections are written in their line order (log_file, line_no) when they
    carry it: every part file holds a range of it, and their names follow it.
    Returns section name -> path.
    """
    paths = {}
    for name, df in sections.items():
        path = f"{report_dir.rstrip('/')}/{name}"
        ordered = df.repartitionByRange("log_file", "line_no").sortWithinPartitions("log_file", "line_no") \
            if {"log_file", "line_no"} <= set(df.columns) else df
        if fmt == "csv":
            write_delimited(ordered, path)
        else:
            ordered.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def write_partitioned_packs(rows: DataFrame, path: str, partition_cols=("nom_fournisseur", "product_type"),
                            order_col: str = "TraceNumber", partitions: int | None = None) -> None:
    """Write pack rows partitioned by the raw supplier name and pack type.

    Range partitioning on (partition columns, order column) splits a very
    large pack over several tasks while each output file holds a
    contiguous, sorted run of that pack, so reading a pack's files in name
    order gives its rows in ``order_col`` order.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*partition_cols, order_col]
    (rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
     .write.mode("errorifexists").partitionBy(*partition_cols).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned dataset with an explicit schema, so partition
    values stay text (a supplier called ``007`` is not turned into 7).

    Partition folders cannot tell ``''`` from null; packs always have a supplier,
    so one that reads as null was ``''``.
    """
    return spark.read.schema(schema).parquet(path).withColumn(
        "nom_fournisseur", F.coalesce("nom_fournisseur", F.lit("")))


def with_supplier_label(df: DataFrame, supplier: str = "nom_fournisseur") -> DataFrame:
    return df.withColumn("supplier_label", F.translate(F.col(supplier), "/\\", "--"))

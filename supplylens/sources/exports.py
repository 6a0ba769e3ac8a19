"""Raw validation-error exports read as one error log.

Exports are ``;``-separated text whose columns differ from file to file, so every
file's cells are taken by its own header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens import rules
from supplylens.sources.landed import cell_at, cells, data_records, records, unmarked, utf8_text


def _positions() -> Column:
    """Where the columns of the log and the components stand among the header cells in ``__names``."""
    places = F.transform("__names", lambda name, i: F.named_struct(F.lit("name"), name, F.lit("at"), i + 1))
    return F.struct(
        *[F.coalesce(F.array_position("__names", raw), F.lit(0)).alias(column)
          for raw, column in rules.EXPORT_COLUMNS],
        F.filter(places, lambda p: p["name"].startswith(rules.COMPONENT_PREFIX)).alias("components"))


def _log(lines: DataFrame) -> DataFrame:
    components = F.transform("header.components", lambda p: F.named_struct(
        F.lit("name"), p["name"], F.lit("cell"), cell_at(p["at"])))
    return lines.select(
        "log_file", (F.col("line_no") - 1).alias("line_no"),
        *[cell_at(F.col(f"header.{column}")).alias(column) for _, column in rules.EXPORT_COLUMNS],
        F.map_from_entries(F.filter(components, lambda p: p["cell"].isNotNull())).alias("components"))


def _exports(files: DataFrame) -> DataFrame:
    return files.where(F.lower("file_name").endswith(".csv"))


def read_error_log(files: DataFrame) -> DataFrame:
    """Lines of all exports among ``files`` (file_name, modified, content).

    Only files named ``*.csv``, in any case, are read.  ``components`` maps each
    component header to the line's cell, if that isn't empty.
    """
    exports = _exports(files).select("file_name", records(utf8_text(unmarked("content"))).alias("records"))
    exports = exports.withColumn("__names", cells(F.try_element_at("records", F.lit(1))))
    return _log(data_records(exports, _positions(), F.col("file_name").alias("log_file")))


def log_of_records(found: DataFrame) -> DataFrame:
    """The same log from the records of files of any size, as ``sources.ranges`` returns them."""
    texts = _exports(found).select(F.col("file_name").alias("log_file"), "line_no", cells(utf8_text("record")).alias("cells"))
    headers = texts.where("line_no = 1").select("log_file", F.col("cells").alias("__names")) \
        .select("log_file", _positions().alias("header"))
    return _log(texts.where("line_no > 1").join(headers, "log_file"))

"""Streaming jobs over a tables folder.

Each job streams one stored table (a Parquet file or a folder of them) with
``availableNow``, writes its state and outputs under a fresh work folder, and
returns the resulting table.
"""

from __future__ import annotations

from supplylens.session import work_dir
from supplylens.sources.tables import read_table, table_pattern
from supplylens.streaming import archive, ingest, kpi, progress


def error_kpi_stream(spark, tables_dir, out_dir: str | None = None):
    """The daily error KPI maintained incrementally from the error-log stream."""
    out = out_dir or work_dir(spark, "error_kpi_stream")
    return kpi.run_error_kpi_stream(spark, table_pattern(tables_dir, "error_log"), out, file_glob="*")


def error_kpi_watermarked(spark, tables_dir, out_dir: str | None = None, lateness: str = "3 days"):
    """Daily KPI rows of days closed by the event-time watermark."""
    out = out_dir or work_dir(spark, "error_kpi_watermarked")
    return kpi.run_error_kpi_watermarked(spark, table_pattern(tables_dir, "error_log"), out, lateness=lateness,
                                         file_glob="*")


def ingest_new_files(spark, tables_dir, out_dir: str | None = None):
    """Stream the landed files into per-kind base tables; one row per (kind, reference)."""
    out = out_dir or work_dir(spark, "ingest_new_files")
    ingest.run_ingest(spark, table_pattern(tables_dir, "landed_files"), out, file_glob="*")
    return ingest.ingested_lines(spark, out)


def merge_when_paired(spark, tables_dir, out_dir: str | None = None):
    """Stream the landed files and merge staging into the catalog once both kinds arrived.

    Returns the catalog after the last merge (the stored catalog if no pair
    arrived yet).
    """
    out = out_dir or work_dir(spark, "merge_when_paired")
    initial = read_table(spark, tables_dir, "catalog")
    ingest.run_ingest(spark, table_pattern(tables_dir, "landed_files"), out, file_glob="*",
                      merge=True, initial_catalog=initial)
    return ingest.current_catalog(spark, out, initial)


def supplier_progress(spark, tables_dir, out_dir: str | None = None):
    """Stream the declared-products pages; per supplier and day, what became declared and what is left."""
    out = out_dir or work_dir(spark, "supplier_progress")
    progress.run_progress(spark, table_pattern(tables_dir, "declared_pages"), out, read_table(spark, tables_dir, "catalog"),
                          file_glob="*")
    return progress.supplier_progress(spark, out)


def archive_feed_files(spark, drop_dir: str, backup_dir: str | None = None, out_dir: str | None = None):
    """Store the lines of the feed files in a drop folder and move the files away; one row per file."""
    out = out_dir or work_dir(spark, "archive_feed_files")
    archive.run_archive(spark, drop_dir, backup_dir or f"{out}/backup", out)
    return archive.archived_files(spark, out)

"""Ingest jobs for uploaded files."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.sources import uploads
from panelworks.sources.tables import read_table


def upload_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file: encoding chosen, byte-order mark, header and data line count."""
    return uploads.upload_encoding(read_table(spark, tables_dir, "upload_files"))


def upload_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded CSV files parsed into long typed cells with standard column names."""
    cells, _ = uploads.parse_uploads(read_table(spark, tables_dir, "upload_files"))
    return cells


def run_upload_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the parsed cells, each file's chosen encoding and the quarantined files.

    Returns the paths written.  Each table is overwritten as a whole, so a
    rerun after a failure gives the same result.
    """
    files = read_table(spark, tables_dir, "upload_files")
    cells, quarantine = uploads.parse_uploads(files)
    encodings = uploads.decode_uploads(files).select("file_id", "file_name", "received_at", "encoding", "has_bom",
                                                     F.current_timestamp().alias("ingested_at"))
    out = {"cells": f"{out_dir}/upload_cells", "encodings": f"{out_dir}/upload_encodings",
           "quarantine": f"{out_dir}/upload_quarantine"}
    cells.write.mode("overwrite").parquet(out["cells"])
    encodings.write.mode("overwrite").parquet(out["encodings"])
    quarantine.write.mode("overwrite").parquet(out["quarantine"])
    return out


def upload_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All uploaded CSV files as one panel in TWh, the newest line for each country and year."""
    return uploads.upload_panel(read_table(spark, tables_dir, "upload_files")).panel


def run_upload_panel(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the panel, the files and lines set aside, and the measures taken as TWh for want of a unit."""
    made = uploads.upload_panel(read_table(spark, tables_dir, "upload_files"))
    out = {"upload_panel": made.panel, "files_set_aside": made.files_aside, "lines_set_aside": made.lines_aside,
           "measures_without_unit": made.unitless}
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in out}
    for name, df in out.items():
        df.write.mode("overwrite").parquet(paths[name])
    if not made.unitless.isEmpty():
        warnings.warn(f"some measures carry no unit and count as TWh; see {paths['measures_without_unit']}", stacklevel=2)
    return paths

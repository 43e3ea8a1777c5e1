"""Writers for cleaned panels, report tables and findings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALWAYS = ("top_consumers", "outlier_report")


def write_cleaned(df: DataFrame, path: str, fmt: str = "parquet", sort_keys: tuple[str, ...] = ("country", "year")) -> str:
    """Overwrite the cleaned table, ordered by its keys (the only sort, at the sink)."""
    out = df.orderBy(*[k for k in sort_keys if k in df.columns])
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def write_reports(reports: dict[str, DataFrame], out_dir: str, fmt: str = "csv") -> dict[str, str]:
    """Write each report; empty ones are skipped except those always written.

    ``isEmpty`` stops at the first row, so the check is cheap.
    """
    paths = {}
    for name, df in reports.items():
        if name not in ALWAYS and df.isEmpty():
            continue
        path = f"{out_dir.rstrip('/')}/{name}"
        writer = df.write.mode("overwrite")
        (writer.option("header", True).csv if fmt == "csv" else writer.parquet)(path)
        paths[name] = path
    return paths


def write_findings(findings: DataFrame, path: str) -> str:
    """Findings as JSON lines with the time they were written."""
    findings.withColumn("written_at", F.current_timestamp()).write.mode("overwrite").json(path)
    return path


def preview(df: DataFrame, n: int = 20, keys: tuple[str, ...] = ("country", "year")) -> DataFrame:
    """The first ``n`` rows in key order."""
    return df.orderBy(*[k for k in keys if k in df.columns]).limit(n)

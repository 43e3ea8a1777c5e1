"""A saved cleaned panel, brought up to date by cleaning again only the countries whose raw rows have changed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.functions.text import strip_ws
from panelworks.operators.columns import standardize_columns
from panelworks.operators.integrity import row_hashes
from panelworks.operators.interpolate import interpolate_gap_limited
from panelworks.operators.outliers import mask_outliers, with_mad
from panelworks.operators.panel import ENERGY_MEASURES, standard_panel
from panelworks.plans.panel_sql import PANEL_SQL
from panelworks.session import run_folder
from panelworks.sources.files import read_cleaned
from panelworks.sources.tables import read_table

V = "total_energy_twh"
YEARS = (1900, 2100)
#: Relative difference up to which two cleaned figures count as the same.
SAME = 1e-9
#: Rows whose countries one task cleans; it sorts them several times in memory.
ROWS_PER_TASK = 500_000


def clean_panel(raw: DataFrame, prints: DataFrame) -> DataFrame:
    """``country``, ``year`` and the cleaned value: revisions resolved, each country's outliers masked, short gaps filled.

    The countries are dealt out over as many tasks as the row counts in their ``prints`` ask for.
    """
    n_rows = prints.agg(F.sum("n_rows")).first()[0] or 0
    tasks = max(int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(n_rows / ROWS_PER_TASK))
    panel = standard_panel(raw, keep=(), period_range=YEARS).withColumn("data_quality_flag", F.lit(0)).repartition(tasks, "country")
    masked = mask_outliers(with_mad(panel), keep_original=None)
    return interpolate_gap_limited(masked, skip_flags=(3,)).select("country", F.col("year").cast("int"), V)


def country_prints(raw: DataFrame) -> DataFrame:
    """Per country, the number of its raw rows and two sums of their hashes, which change with any figure, year or load."""
    rows = standardize_columns(raw).where(F.col("country").isNotNull() & F.col("year").between(*YEARS))
    rows = rows.select(strip_ws("country").alias("country"), "year", "loaded_at", *[m for m in ENERGY_MEASURES if m in rows.columns])
    sums = [F.sum(h.cast("decimal(38,0)")).alias(f"print_{i}") for i, h in enumerate(row_hashes(rows, 2))]
    return rows.groupBy("country").agg(F.count("*").alias("n_rows"), *sums)


def save_panel(raw: DataFrame, folder: str) -> None:
    """Clean all rows and save the panel with the prints of the rows that it came from."""
    country_prints(raw).write.parquet(f"{folder}/prints")
    clean_panel(raw, raw.sparkSession.read.parquet(f"{folder}/prints")).write.parquet(f"{folder}/panel")


def refresh_panel(raw: DataFrame, saved: str, refreshed: str) -> DataFrame:
    """Save the panel of ``raw`` under ``refreshed``, starting from the one under ``saved``; returns what has changed.

    A country whose raw rows have the same print keeps its saved figures. The others are cleaned from all their rows, since
    one new figure can move a country's outlier limit and all its gaps. The result equals a full run.
    """
    spark = raw.sparkSession
    country_prints(raw).write.parquet(f"{refreshed}/prints")
    now, before = (spark.read.parquet(f"{folder}/prints") for folder in (refreshed, saved))
    changed = now.join(before, now.columns, "left_anti")
    touched = raw.join(changed.select(F.col("country").alias("_touched")), strip_ws("country") == F.col("_touched"), "left_semi")
    clean_panel(touched, changed).write.parquet(f"{refreshed}/cleaned")
    old, cleaned = read_cleaned(spark, [f"{saved}/panel"]), spark.read.parquet(f"{refreshed}/cleaned")
    kept = old.join(now.join(before, now.columns, "left_semi"), "country", "left_semi")
    kept.unionByName(cleaned).write.parquet(f"{refreshed}/panel")

    was = old.select("country", "year", F.col(V).alias("old_twh"), F.lit(True).alias("known"))
    pairs = cleaned.withColumnRenamed(V, "new_twh").join(was, ["country", "year"], "left")
    same = F.coalesce(F.abs(F.col("new_twh") - F.col("old_twh")) <= SAME * F.abs("old_twh"),
                      F.col("new_twh").isNull() & F.col("old_twh").isNull())
    change = F.when(F.col("known").isNull(), "added").when(~same, "changed")
    return pairs.select("country", "year", change.alias("change"), "old_twh", "new_twh").where("change IS NOT NULL")


def panel_refresh_job(spark: SparkSession, tables_dir: str, saved_at: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Every cleaned figure that the deliveries since ``saved_at`` add to the panel saved then, or change in it."""
    raw = read_table(spark, tables_dir, "energy_raw")
    folder = run_folder(spark, "panel")
    save_panel(raw.where(F.col("loaded_at") < F.to_timestamp(F.lit(saved_at))), f"{folder}/saved")
    return refresh_panel(raw, f"{folder}/saved", f"{folder}/refreshed")


def _cleaned_sql(rows: str) -> str:
    return f"""
SELECT country, year, CASE WHEN v IS NULL AND NOT masked AND y1 <= y0 + 4 THEN v0 + (year - y0) / (y1 - y0) * (v1 - v0) ELSE v END AS v
FROM (SELECT *, last_value(CASE WHEN v IS NOT NULL THEN year END IGNORE NULLS) OVER before AS y0, last_value(v IGNORE NULLS) OVER before AS v0,
             first_value(CASE WHEN v IS NOT NULL THEN year END IGNORE NULLS) OVER after AS y1, first_value(v IGNORE NULLS) OVER after AS v1
      FROM (SELECT country, year, coalesce(mad > 0 AND x > med + 3 * mad, false) AS masked, CASE WHEN NOT masked THEN x END AS v
            FROM (SELECT *, median(abs(x - med)) OVER (PARTITION BY country) AS mad
                  FROM (SELECT country, year, total_energy_twh AS x, median(total_energy_twh) OVER (PARTITION BY country) AS med
                        FROM ({PANEL_SQL.replace("FROM energy_raw", f"FROM {rows}")}) p) m) d) k
      WINDOW before AS (PARTITION BY country ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             after AS (PARTITION BY country ORDER BY year ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) f"""


PANEL_REFRESH_JOB_SQL = f"""
WITH o AS ({_cleaned_sql("(SELECT * FROM energy_raw WHERE loaded_at < '2025-01-01') r")}), n AS ({_cleaned_sql("energy_raw")})
SELECT n.country, CAST(n.year AS INT) AS year, CASE WHEN o.country IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.v AS old_twh, n.v AS new_twh
FROM n LEFT JOIN o ON o.country = n.country AND o.year = n.year
WHERE o.country IS NULL OR (o.v IS NULL) <> (n.v IS NULL) OR abs(n.v - o.v) > 1e-9 * abs(o.v)
"""

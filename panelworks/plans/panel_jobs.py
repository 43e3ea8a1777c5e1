"""Jobs that keep tables built from the energy figures: revision history, territory panel and filled gaps with error bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators import history, interpolate, suppliers
from panelworks.operators.quantiles import exact_quantiles
from panelworks.plans.energy_reports import energy_panel
from panelworks.plans.panel_sql import with_panel
from panelworks.session import materialize
from panelworks.sinks import change_sets
from panelworks.sources.tables import read_table

V = "total_energy_twh"

_TWH = """coalesce(CASE WHEN NOT isnan(primary_energy_consumption_ej) THEN primary_energy_consumption_ej * 277.778 END,
                    CASE WHEN NOT isnan(primary_energy_consumption_mtoe) THEN primary_energy_consumption_mtoe * 11.63 END,
                    CASE WHEN NOT isnan(energy_consumption_ktoe) THEN energy_consumption_ktoe * 0.01163 END,
                    CASE WHEN NOT isnan(electricity_generation_twh) THEN electricity_generation_twh END)"""


# --- revision history ------------------------------------------------------------

def revision_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every figure reported for a country and year with the period in which it was current."""
    return history.version_periods(history.reported_versions(read_table(spark, tables_dir, "energy_raw")))


REVISION_HISTORY_JOB_SQL = rf"""
WITH v AS (SELECT regexp_replace(country, '^\s+|\s+$', '', 'g') AS country, year, loaded_at, max({_TWH}) AS v
           FROM energy_raw WHERE country IS NOT NULL AND year BETWEEN 1900 AND 2100 GROUP BY ALL),
h AS (SELECT *, row_number() OVER w AS version, lead(loaded_at) OVER w AS valid_to, nullif(lag(v) OVER w, 0) AS before
      FROM v WINDOW w AS (PARTITION BY country, year ORDER BY loaded_at))
SELECT country, CAST(year AS INT) AS year, CAST(version AS INT) AS version, loaded_at AS valid_from, valid_to,
       v AS total_energy_twh, round((v / before - 1) * 100, 4) AS change_pct
FROM h
"""


def add_to_revision_history(batch: DataFrame, target_root: str, compact_every: int = 24) -> int:
    """Merge raw rows, late ones too, into the history kept under ``target_root``; returns the batch's number.

    Only the batch's own versions are written. The periods follow from all versions when the history
    is read, so neither the order of batches nor a batch that arrives twice changes it.
    """
    spark = batch.sparkSession
    done = change_sets.batches(spark, target_root)
    number = done[-1] + 1 if done else 0
    change_sets.write_batch(history.reported_versions(batch), target_root, number)
    if (number + 1) % compact_every == 0:
        change_sets.compact(spark, target_root, history.larger_versions)
    return number


def kept_revision_history(spark: SparkSession, target_root: str) -> DataFrame | None:
    """The history over all batches merged so far, or nothing."""
    versions = change_sets.current(spark, target_root, history.larger_versions)
    return None if versions is None else history.version_periods(versions)


# --- territory panel -------------------------------------------------------------

def _supplier_tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name)
            for name in ("energy_raw", "energy_supplement", "name_corrections", "territory_codes")]


def territory_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both suppliers' figures per territory code and year, and how far they disagree."""
    return suppliers.territory_panel(*_supplier_tables(spark, tables_dir))


TERRITORY_PANEL_JOB_SQL = rf"""
WITH fix AS (SELECT original, normalized FROM name_corrections
             QUALIFY row_number() OVER (PARTITION BY original ORDER BY added_at DESC, mapping_id DESC) = 1),
code AS (SELECT name, min(iso_code) AS iso_code FROM territory_codes GROUP BY name),
folded AS (SELECT lower(name) AS name, min(iso_code) AS iso_code FROM territory_codes GROUP BY lower(name)),
known AS (SELECT n.country, coalesce(code.iso_code, folded.iso_code) AS iso_code
          FROM (SELECT r.country, regexp_replace(coalesce(normalized, r.country), '^\s+|\s+$', '', 'g') AS name
                FROM (SELECT country FROM energy_raw UNION SELECT country FROM energy_supplement) r
                LEFT JOIN fix ON original = r.country) n
          LEFT JOIN code ON code.name = n.name LEFT JOIN folded ON folded.name = lower(n.name)),
ours AS (SELECT iso_code, year,
                max(CASE WHEN v IS NOT NULL THEN {{'loaded_at': loaded_at, 'v': v}} END).v AS main_twh
         FROM (SELECT country, year, loaded_at, {_TWH} AS v FROM energy_raw) r JOIN known USING (country)
         WHERE iso_code IS NOT NULL AND year BETWEEN 1900 AND 2100 GROUP BY ALL),
theirs AS (SELECT iso_code, year, avg(CASE WHEN NOT isnan(total_energy) THEN total_energy END) AS supplement_twh
           FROM energy_supplement JOIN known USING (country)
           WHERE iso_code IS NOT NULL AND year BETWEEN 1900 AND 2100 GROUP BY ALL)
SELECT iso_code, CAST(year AS INT) AS year, main_twh, supplement_twh, coalesce(main_twh, supplement_twh) AS total_energy_twh,
       round((supplement_twh / nullif(main_twh, 0) - 1) * 100, 4) AS difference_pct
FROM ours FULL JOIN theirs USING (iso_code, year)
"""


def run_territory_panel(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the territory panel and the names without a code, with their row counts."""
    tables = _supplier_tables(spark, tables_dir)
    out = {"territory_panel": suppliers.territory_panel(*tables),
           "names_without_code": suppliers.names_without_code(*tables)}
    return {name: _write(df, out_dir, name) for name, df in out.items()}


# --- filled gaps with error bars ---------------------------------------------------

def fill_accuracy(panel: DataFrame, max_gap: int = 3) -> DataFrame:
    """Per gap length, how many known values the fill was tested on, with the median and 90th percentile of its errors."""
    errors = materialize(interpolate.fill_errors(panel, max_gap))
    counts = {r["gap_length"]: r["count"] for r in errors.groupBy("gap_length").count().collect()}
    rows = [(gap, counts.get(gap, 0), *exact_quantiles(errors.filter(F.col("gap_length") == gap), "error_pct", [0.5, 0.9]))
            for gap in range(1, max_gap + 1)]
    return panel.sparkSession.createDataFrame(
        rows, "gap_length int, n_tested long, median_error_pct double, error_pct double")


def fill_with_error_bars(panel: DataFrame, accuracy: DataFrame, max_gap: int = 3) -> DataFrame:
    """Every value filled in a short gap, with the range that nine in ten known values keep to."""
    filled = interpolate.short_gaps(panel, max_gap)
    known = F.broadcast(accuracy.select("gap_length", "error_pct"))  # one row per gap length
    reach = F.abs(V) * F.col("error_pct") / 100
    return filled.join(known, "gap_length", "left").select(
        "country", "year", "gap_length", V, "error_pct", (F.col(V) - reach).alias("low_twh"), (F.col(V) + reach).alias("high_twh"))


def fill_error_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values filled in gaps of up to three years, with error bars from the same fill of known values."""
    panel = materialize(energy_panel(spark, tables_dir).select("country", "year", V))
    return fill_with_error_bars(panel, fill_accuracy(panel))


FILL_ERROR_BARS_JOB_SQL = with_panel("""
, known AS (SELECT country, year, total_energy_twh AS v FROM panel WHERE total_energy_twh IS NOT NULL),
spans AS (SELECT country, year AS y0, v AS v0, lead(year) OVER w AS y1, lead(v) OVER w AS v1
          FROM known WINDOW w AS (PARTITION BY country ORDER BY year)),
tested AS (SELECT b.year - a.year - 1 AS gap_length,
                  abs(a.v + (i.year - a.year) / (b.year - a.year) * (b.v - a.v) - i.v) / abs(i.v) * 100 AS error
           FROM known a JOIN known b ON a.country = b.country AND b.year - a.year BETWEEN 2 AND 4
           JOIN known i ON i.country = a.country AND i.year > a.year AND i.year < b.year AND i.v <> 0
           WHERE (SELECT count(*) FROM known k WHERE k.country = a.country AND k.year BETWEEN a.year AND b.year)
                 = b.year - a.year + 1),
bars AS (SELECT gap_length, quantile_cont(error, 0.9) AS error_pct FROM tested GROUP BY gap_length),
filled AS (SELECT p.country, p.year, y1 - y0 - 1 AS gap_length, v0 + (p.year - y0) / (y1 - y0) * (v1 - v0) AS t
           FROM panel p JOIN spans s ON s.country = p.country AND p.year > y0 AND p.year < y1 AND y1 - y0 <= 4
           WHERE p.total_energy_twh IS NULL)
SELECT country, CAST(year AS INT) AS year, CAST(gap_length AS INT) AS gap_length, t AS total_energy_twh, error_pct,
       t - abs(t) * error_pct / 100 AS low_twh, t + abs(t) * error_pct / 100 AS high_twh
FROM filled LEFT JOIN bars USING (gap_length)
""")


def run_fill_error_bars(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the filled values with their error bars, and the fill's accuracy per gap length."""
    panel = materialize(energy_panel(spark, tables_dir).select("country", "year", V))
    accuracy = fill_accuracy(panel)
    out = {"filled_gaps": fill_with_error_bars(panel, accuracy), "fill_accuracy": accuracy}
    return {name: _write(df, out_dir, name) for name, df in out.items()}


def _write(df: DataFrame, out_dir: str, name: str) -> str:
    path = f"{out_dir.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path

"""Outlier, gap-filling and series-check jobs over the standard energy panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators import interpolate, outliers, validate
from panelworks.plans.energy_reports import energy_panel
from panelworks.plans.panel_sql import with_panel
from panelworks.session import materialize

V = "total_energy_twh"
FLAG = "data_quality_flag"


def _series(df: DataFrame) -> DataFrame:
    return df.select("country", F.col("year").cast("int"), V, F.col(FLAG).cast("int"))


# --- outliers ---------------------------------------------------------------

def outliers_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per panel row, whether the value is negative or above 50,000 TWh."""
    df = outliers.with_fixed(energy_panel(spark, tables_dir))
    return df.select("country", F.col("year").cast("int"), V, "is_outlier")


OUTLIERS_FIXED_SQL = with_panel("""
SELECT country, CAST(year AS INT) AS year, total_energy_twh,
       coalesce(total_energy_twh < 0 OR total_energy_twh > 50000, false) AS is_outlier
FROM panel
""")


def outliers_mad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country upper-tail MAD outliers."""
    df = outliers.with_mad(energy_panel(spark, tables_dir)).filter("is_outlier")
    return df.select("country", F.col("year").cast("int"), V, "median_twh", "mad_twh")


_MAD = """
, s AS (SELECT *, median(total_energy_twh) OVER (PARTITION BY country) AS med FROM panel),
m AS (SELECT *, median(abs(total_energy_twh - med)) OVER (PARTITION BY country) AS mad FROM s)
"""

OUTLIERS_MAD_SQL = with_panel(_MAD + """
SELECT country, CAST(year AS INT) AS year, total_energy_twh, med AS median_twh, mad AS mad_twh
FROM m WHERE mad > 0 AND total_energy_twh > med + 3 * mad
""")


def outliers_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country outliers outside the 1.5 IQR fences."""
    df = outliers.with_iqr(energy_panel(spark, tables_dir)).filter("is_outlier")
    return df.select("country", F.col("year").cast("int"), V, "lower_fence", "upper_fence")


OUTLIERS_IQR_SQL = with_panel("""
, q AS (SELECT *, quantile_cont(total_energy_twh, 0.25) OVER (PARTITION BY country) AS q1,
               quantile_cont(total_energy_twh, 0.75) OVER (PARTITION BY country) AS q3 FROM panel)
SELECT country, CAST(year AS INT) AS year, total_energy_twh,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM q WHERE q3 - q1 > 0
  AND (total_energy_twh < q1 - 1.5 * (q3 - q1) OR total_energy_twh > q3 + 1.5 * (q3 - q1))
""")


def outliers_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country outliers beyond three sample standard deviations."""
    df = outliers.with_zscore(energy_panel(spark, tables_dir)).filter("is_outlier")
    return df.select("country", F.col("year").cast("int"), V, "z")


OUTLIERS_ZSCORE_SQL = with_panel("""
, z AS (SELECT *, (total_energy_twh - avg(total_energy_twh) OVER (PARTITION BY country))
                  / nullif(stddev_samp(total_energy_twh) OVER (PARTITION BY country), 0) AS z FROM panel)
SELECT country, CAST(year AS INT) AS year, total_energy_twh, z FROM z WHERE abs(z) > 3
""")


def outliers_table_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The MAD rule over the whole panel as one group, exact statistics."""
    df = outliers.with_table_wide_mad(energy_panel(spark, tables_dir)).filter("is_outlier")
    return df.select("country", F.col("year").cast("int"), V, "median_twh", "mad_twh")


OUTLIERS_TABLE_WIDE_SQL = with_panel("""
, st AS (SELECT median(total_energy_twh) AS med FROM panel),
sm AS (SELECT med, (SELECT median(abs(total_energy_twh - med)) FROM panel) AS mad FROM st)
SELECT country, CAST(year AS INT) AS year, total_energy_twh, med AS median_twh, mad AS mad_twh
FROM panel, sm WHERE mad > 0 AND total_energy_twh > med + 3 * mad
""")


def outliers_table_wide_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table-wide MAD rule with approximate quantiles."""
    df = outliers.with_table_wide_mad_approx(energy_panel(spark, tables_dir)).filter("is_outlier")
    return df.select("country", F.col("year").cast("int"), V)


def outliers_table_wide_iqr_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows beyond the interquartile fences or three deviations of the whole panel taken as one group."""
    panel = materialize(energy_panel(spark, tables_dir).select("country", F.col("year").cast("int"), V))
    fenced = outliers.with_table_wide_iqr(panel).withColumnRenamed("is_outlier", "iqr_outlier")
    both = outliers.with_table_wide_zscore(fenced).withColumnRenamed("is_outlier", "zscore_outlier")
    return both.filter("iqr_outlier OR zscore_outlier").select(*panel.columns, "iqr_outlier", "zscore_outlier", "z")


OUTLIERS_TABLE_WIDE_IQR_ZSCORE_SQL = with_panel("""
, s AS (SELECT quantile_cont(total_energy_twh, 0.25) AS q1, quantile_cont(total_energy_twh, 0.75) AS q3,
               avg(total_energy_twh) AS mean, nullif(stddev_samp(total_energy_twh), 0) AS sd FROM panel),
f AS (SELECT country, CAST(year AS INT) AS year, total_energy_twh,
             coalesce(q3 > q1 AND (total_energy_twh < q1 - 1.5 * (q3 - q1) OR total_energy_twh > q3 + 1.5 * (q3 - q1)), false)
               AS iqr_outlier,
             coalesce(abs((total_energy_twh - mean) / sd) > 3, false) AS zscore_outlier, (total_energy_twh - mean) / sd AS z
      FROM panel, s)
SELECT * FROM f WHERE iqr_outlier OR zscore_outlier
""")


def outlier_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country MAD outliers set to NULL with flag 3, rows kept."""
    masked = outliers.mask_outliers(outliers.with_mad(energy_panel(spark, tables_dir)))
    return masked.select("country", F.col("year").cast("int"), "original_twh", V, F.col(FLAG).cast("int"))


OUTLIER_MASK_SQL = with_panel(_MAD + """
SELECT country, CAST(year AS INT) AS year, total_energy_twh AS original_twh,
       CASE WHEN mad > 0 AND total_energy_twh > med + 3 * mad THEN NULL ELSE total_energy_twh END
         AS total_energy_twh,
       CAST(CASE WHEN mad > 0 AND total_energy_twh > med + 3 * mad THEN 3 ELSE data_quality_flag END AS INT)
         AS data_quality_flag
FROM m
""")


def outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-ceiling outliers with their value before removal."""
    return outliers.outlier_report(energy_panel(spark, tables_dir))


OUTLIER_REPORT_SQL = with_panel("""
SELECT country, CAST(year AS INT) AS year, total_energy_twh AS value, 'outlier' AS reason
FROM panel WHERE total_energy_twh < 0 OR total_energy_twh > 50000
""")


# --- missing values and gap filling ----------------------------------------

def missing_block_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries whose values are all NULL flagged as missing blocks."""
    df = interpolate.flag_missing_blocks(energy_panel(spark, tables_dir))
    return df.select("country", F.col("year").cast("int"), V, F.col(FLAG).cast("int"), "is_missing_block")


MISSING_BLOCK_FLAGS_SQL = with_panel("""
SELECT country, CAST(year AS INT) AS year, total_energy_twh,
       CAST(CASE WHEN count(total_energy_twh) OVER (PARTITION BY country) = 0 THEN 2 ELSE data_quality_flag END AS INT)
         AS data_quality_flag,
       count(total_energy_twh) OVER (PARTITION BY country) = 0 AS is_missing_block
FROM panel
""")


_ANCHORS = """
, a AS (SELECT *,
          last_value(CASE WHEN total_energy_twh IS NOT NULL THEN {k} END IGNORE NULLS) OVER (
              PARTITION BY country ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k0,
          last_value(total_energy_twh IGNORE NULLS) OVER (
              PARTITION BY country ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
          first_value(CASE WHEN total_energy_twh IS NOT NULL THEN {k} END IGNORE NULLS) OVER (
              PARTITION BY country ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS k1,
          first_value(total_energy_twh IGNORE NULLS) OVER (
              PARTITION BY country ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1,
          count(*) OVER (PARTITION BY country) AS n
        FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY year) AS pos FROM panel) x)
"""


def interpolate_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear fill by row position; edges take the nearest value."""
    return _series(interpolate.interpolate_positional(energy_panel(spark, tables_dir)))


INTERPOLATE_POSITIONAL_SQL = with_panel(_ANCHORS.format(k="pos") + """
, f AS (SELECT *, CASE WHEN total_energy_twh IS NOT NULL THEN NULL
                       WHEN k0 IS NOT NULL AND k1 IS NOT NULL THEN v0 + (pos - k0) / (k1 - k0) * (v1 - v0)
                       WHEN k0 IS NOT NULL THEN v0 ELSE v1 END AS fill FROM a)
SELECT country, CAST(year AS INT) AS year, coalesce(total_energy_twh, fill) AS total_energy_twh,
       CAST(CASE WHEN fill IS NOT NULL AND data_quality_flag = 0 THEN 1 ELSE data_quality_flag END AS INT)
         AS data_quality_flag
FROM f
""")


def interpolate_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear fill in year between the nearest known years; interior only."""
    return _series(interpolate.interpolate_by_year(energy_panel(spark, tables_dir)))


_BY_YEAR = _ANCHORS.format(k="year") + """
, f AS (SELECT *, CASE WHEN total_energy_twh IS NULL AND k0 IS NOT NULL AND k1 IS NOT NULL {cond}
                       THEN v0 + (year - k0) / (k1 - k0) * (v1 - v0) END AS fill FROM a)
SELECT country, CAST(year AS INT) AS year, coalesce(total_energy_twh, fill) AS total_energy_twh,
       CAST(CASE WHEN fill IS NOT NULL THEN 1 ELSE data_quality_flag END AS INT) AS data_quality_flag
FROM f
"""

INTERPOLATE_BY_YEAR_SQL = with_panel(_BY_YEAR.format(cond=""))


def interpolate_gap_limited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear fill in year only inside gaps of at most three years."""
    return _series(interpolate.interpolate_gap_limited(energy_panel(spark, tables_dir), max_gap=3))


INTERPOLATE_GAP_LIMITED_SQL = with_panel(_BY_YEAR.format(cond="AND k1 - k0 - 1 <= 3 AND n >= 2"))


def interpolate_gap_densified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-limited fill that also inserts the absent years of qualifying gaps."""
    return _series(interpolate.interpolate_gap_densified(energy_panel(spark, tables_dir), max_gap=3))


INTERPOLATE_GAP_DENSIFIED_SQL = with_panel("""
, k AS (SELECT country, year AS y0, total_energy_twh AS v0,
               lead(year) OVER (PARTITION BY country ORDER BY year) AS y1,
               lead(total_energy_twh) OVER (PARTITION BY country ORDER BY year) AS v1
        FROM panel WHERE total_energy_twh IS NOT NULL),
g AS (SELECT country, y0, v0, y1, v1, unnest(range(y0 + 1, y1)) AS year FROM k
      WHERE y1 - y0 - 1 BETWEEN 1 AND 3),
filled AS (SELECT country, year, v0 + (year - y0) / (y1 - y0) * (v1 - v0) AS total_energy_twh,
                  1 AS data_quality_flag FROM g)
SELECT country, CAST(year AS INT) AS year, total_energy_twh, CAST(data_quality_flag AS INT) AS data_quality_flag
FROM filled
UNION ALL
SELECT p.country, CAST(p.year AS INT), p.total_energy_twh, CAST(p.data_quality_flag AS INT)
FROM panel p WHERE NOT EXISTS (SELECT 1 FROM filled f WHERE f.country = p.country AND f.year = p.year)
""")


# --- series checks ----------------------------------------------------------

def continuity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing years between consecutive rows, large above three."""
    return validate.continuity_gaps(energy_panel(spark, tables_dir))


CONTINUITY_GAPS_SQL = with_panel("""
, l AS (SELECT country, lag(year) OVER (PARTITION BY country ORDER BY year) AS year_before, year AS year_after
        FROM panel)
SELECT country, CAST(year_before AS INT) AS year_before, CAST(year_after AS INT) AS year_after,
       CAST(year_after - year_before - 1 AS INT) AS gap_years, year_after - year_before - 1 > 3 AS is_large
FROM l WHERE year_after - year_before - 1 > 0
""")


def large_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-on-year jumps of more than 50% either way."""
    return validate.large_changes(energy_panel(spark, tables_dir))


LARGE_CHANGES_SQL = with_panel("""
, l AS (SELECT country, year, total_energy_twh AS v,
               lag(year) OVER (PARTITION BY country ORDER BY year) AS prev_year,
               lag(total_energy_twh) OVER (PARTITION BY country ORDER BY year) AS pv
        FROM panel WHERE total_energy_twh IS NOT NULL)
SELECT country, CAST(year AS INT) AS year, CAST(prev_year AS INT) AS prev_year, (v - pv) / pv * 100 AS change_pct
FROM l WHERE pv > 0 AND abs((v - pv) / pv * 100) > 50
""")


def conversion_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range of converted values, negatives and implausible values."""
    return validate.conversion_check(energy_panel(spark, tables_dir))


CONVERSION_CHECK_SQL = with_panel("""
SELECT min(total_energy_twh) AS min_twh, max(total_energy_twh) AS max_twh,
       CAST(count(*) FILTER (WHERE total_energy_twh < 0) AS BIGINT) AS n_negative,
       CAST(count(*) FILTER (WHERE total_energy_twh > 250000) AS BIGINT) AS n_above_plausible,
       coalesce(max(total_energy_twh) > 250000, false) AS too_high,
       coalesce(min(total_energy_twh) < 0, false) AS has_negative
FROM panel
""")


def value_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every value lies within 0 to 250,000 TWh."""
    return validate.value_range_check(energy_panel(spark, tables_dir))


VALUE_RANGE_CHECK_SQL = with_panel("""
SELECT count(total_energy_twh) > 0 AND count(*) FILTER (WHERE total_energy_twh < 0) = 0
         AND count(*) FILTER (WHERE total_energy_twh > 250000) = 0 AS valid,
       min(total_energy_twh) AS actual_min, max(total_energy_twh) AS actual_max,
       CAST(count(*) FILTER (WHERE total_energy_twh < 0) AS BIGINT) AS n_below,
       CAST(count(*) FILTER (WHERE total_energy_twh > 250000) AS BIGINT) AS n_above
FROM panel
""")

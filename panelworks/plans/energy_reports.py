"""Report jobs over the standard energy panel.

Each job reads the raw tables from ``tables_dir``, builds the standard
panel (one row per country and year, latest load winning, value in TWh)
and returns one report.  ``<JOB>_SQL`` states the same result for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators import analytics, rankings
from panelworks.operators.enrich import (energy_intensity as add_intensity, gdp_table, join_gdp,
                                         join_population, per_capita as add_per_capita, population_table)
from panelworks.operators.panel import latest_snapshot as snapshot_of, standard_panel
from panelworks.plans.panel_sql import with_panel
from panelworks.sources.tables import read_table

V = "total_energy_twh"


def energy_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard panel of the raw energy table."""
    return standard_panel(read_table(spark, tables_dir, "energy_raw"))


def population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population_table(read_table(spark, tables_dir, "population_raw"))


def gdp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gdp_table(read_table(spark, tables_dir, "gdp_raw"))


def snapshot_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-year panel rows joined to population, with per-capita values."""
    snap = snapshot_of(energy_panel(spark, tables_dir))
    return add_per_capita(join_population(snap, population(spark, tables_dir)))


# --- profile and quality -------------------------------------------------

def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, distinct countries and year span of the raw table."""
    return analytics.dataset_profile(read_table(spark, tables_dir, "energy_raw"))


DATASET_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'energy_raw') AS INT) AS n_columns,
       CAST(count(DISTINCT country) AS BIGINT) AS n_countries,
       CAST(min(year) AS INT) AS first_year, CAST(max(year) AS INT) AS last_year
FROM energy_raw
"""


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: NULL values and missing-block rows."""
    return analytics.missing_report(energy_panel(spark, tables_dir))


MISSING_REPORT_SQL = with_panel("""
SELECT country, CAST(count(*) FILTER (WHERE total_energy_twh IS NULL) AS BIGINT) AS missing_values,
       CAST(count(*) FILTER (WHERE data_quality_flag = 2) AS BIGINT) AS missing_blocks
FROM panel GROUP BY country HAVING count(*) FILTER (WHERE total_energy_twh IS NULL) > 0
""")


def missing_vs_interpolated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 countries with most NULL values and their interpolated-row counts."""
    return analytics.missing_vs_interpolated(energy_panel(spark, tables_dir))


MISSING_VS_INTERPOLATED_SQL = with_panel("""
, m AS (SELECT country, count(*) FILTER (WHERE total_energy_twh IS NULL) AS n_missing,
               count(*) FILTER (WHERE data_quality_flag = 1) AS n_interpolated
        FROM panel GROUP BY country HAVING count(*) FILTER (WHERE total_energy_twh IS NULL) > 0)
SELECT CAST(row_number() OVER (ORDER BY n_missing DESC, country) AS INT) AS rank, country,
       CAST(n_missing AS BIGINT) AS n_missing, CAST(n_interpolated AS BIGINT) AS n_interpolated
FROM m QUALIFY rank <= 15
""")


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share per quality flag, with labels."""
    return analytics.quality_summary(energy_panel(spark, tables_dir))


QUALITY_SUMMARY_SQL = with_panel("""
SELECT CAST(data_quality_flag AS INT) AS flag,
       CASE data_quality_flag WHEN 0 THEN 'original' WHEN 1 THEN 'interpolated'
            WHEN 2 THEN 'flagged_missing_block' WHEN 3 THEN 'removed_outlier'
            WHEN 4 THEN 'invalid_unit' WHEN 5 THEN 'schema_violation'
            ELSE 'flag_' || CAST(data_quality_flag AS VARCHAR) END AS label,
       CAST(count(*) AS BIGINT) AS n_rows,
       count(*) / (SELECT count(*) FROM panel) * 100.0 AS pct
FROM panel GROUP BY data_quality_flag
""")


def completeness_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: non-NULL values, original rows and their ratio."""
    return analytics.completeness_by_year(energy_panel(spark, tables_dir))


COMPLETENESS_BY_YEAR_SQL = with_panel("""
SELECT CAST(year AS INT) AS year, CAST(count(total_energy_twh) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE data_quality_flag = 0) AS BIGINT) AS original,
       count(*) FILTER (WHERE data_quality_flag = 0) / nullif(count(total_energy_twh), 0) * 100.0 AS pct_original
FROM panel GROUP BY year
""")


def quality_caveats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolated and missing-block counts, and whether population exists."""
    return analytics.quality_caveats(energy_panel(spark, tables_dir), population(spark, tables_dir))


QUALITY_CAVEATS_SQL = with_panel("""
SELECT CAST(count(*) FILTER (WHERE data_quality_flag = 1) AS BIGINT) AS n_interpolated,
       CAST(count(*) FILTER (WHERE data_quality_flag = 2) AS BIGINT) AS n_missing_block,
       (SELECT count(population) > 0 FROM pop) AS has_population
FROM panel
""")


# --- growth and totals ---------------------------------------------------

def growth_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compound yearly growth from 2000 to the latest year."""
    g = analytics.growth_table(energy_panel(spark, tables_dir))
    return g.select("country", "value_2000", "value_latest", "absolute_change", "growth_rate_pct")


GROWTH_RATES_SQL = with_panel("""
SELECT country, value_2000, value_latest, absolute_change, growth_rate_pct FROM growth
""")


def growth_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth marked unreliable when either end was interpolated."""
    g = analytics.growth_table(energy_panel(spark, tables_dir))
    return g.select("country", "value_2000", "value_latest", "growth_rate_pct", "unreliable")


GROWTH_RELIABILITY_SQL = with_panel("""
SELECT country, value_2000, value_latest, growth_rate_pct, unreliable FROM growth
""")


def growth_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 fastest and 10 slowest growing countries."""
    return rankings.growth_extremes(analytics.growth_table(energy_panel(spark, tables_dir)))


GROWTH_EXTREMES_SQL = with_panel("""
SELECT 'fastest' AS side, CAST(row_number() OVER (ORDER BY growth_rate_pct DESC, country) AS INT) AS rank,
       country, growth_rate_pct FROM growth WHERE growth_rate_pct IS NOT NULL AND NOT isnan(growth_rate_pct) QUALIFY rank <= 15
UNION ALL
SELECT 'slowest', CAST(row_number() OVER (ORDER BY growth_rate_pct ASC, country) AS INT),
       country, growth_rate_pct FROM growth WHERE growth_rate_pct IS NOT NULL AND NOT isnan(growth_rate_pct)
QUALIFY row_number() OVER (ORDER BY growth_rate_pct ASC, country) <= 10
""")


def top_growth_by_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 fastest growers among reliable and among unreliable figures."""
    return rankings.top_growth_by_reliability(analytics.growth_table(energy_panel(spark, tables_dir)))


TOP_GROWTH_BY_RELIABILITY_SQL = with_panel("""
SELECT unreliable,
       CAST(row_number() OVER (PARTITION BY unreliable ORDER BY growth_rate_pct DESC, country) AS INT) AS rank,
       country, growth_rate_pct
FROM growth WHERE growth_rate_pct IS NOT NULL AND NOT isnan(growth_rate_pct) QUALIFY rank <= 15
""")


def yearly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total energy of all countries per year."""
    return analytics.yearly_totals(energy_panel(spark, tables_dir))


YEARLY_TOTALS_SQL = with_panel("""
SELECT CAST(year AS INT) AS year, total_twh, CAST(n_values AS BIGINT) AS n_countries FROM totals
""")


def yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of the all-country total from the previous observed year."""
    return analytics.yoy_growth(energy_panel(spark, tables_dir))


YOY_GROWTH_SQL = with_panel("""
SELECT CAST(year AS INT) AS year, total_twh,
       (total_twh - lag(total_twh) OVER (ORDER BY year)) / nullif(lag(total_twh) OVER (ORDER BY year), 0) * 100
         AS pct_change
FROM totals
""")


def peak_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year with the largest all-country total."""
    return analytics.peak_year(energy_panel(spark, tables_dir))


PEAK_YEAR_SQL = with_panel("""
SELECT CAST(year AS INT) AS year, total_twh FROM totals ORDER BY total_twh DESC, year ASC LIMIT 1
""")


def regional_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-year energy per region and its share."""
    return analytics.regional_totals(energy_panel(spark, tables_dir))


REGIONAL_TOTALS_SQL = with_panel("""
, r AS (SELECT region, coalesce(CAST(sum(CAST(total_energy_twh AS DECIMAL(38,9))) AS DOUBLE), 0.0) AS total_twh
        FROM snapshot WHERE region IS NOT NULL GROUP BY region)
SELECT region, total_twh, total_twh / nullif(sum(total_twh) OVER (), 0) * 100 AS share_pct FROM r
""")


# --- matrices and distributions -------------------------------------------

def pivot_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form country-by-year matrix of the 20 largest latest-year consumers."""
    return analytics.pivot_country_year(energy_panel(spark, tables_dir))


PIVOT_COUNTRY_YEAR_SQL = with_panel("""
, top AS (SELECT country FROM snapshot WHERE total_energy_twh IS NOT NULL
          ORDER BY total_energy_twh DESC, country LIMIT 20)
SELECT p.country, CAST(p.year AS INT) AS year, p.total_energy_twh AS value
FROM panel p WHERE p.total_energy_twh IS NOT NULL AND p.country IN (SELECT country FROM top)
""")


def pivot_country_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-year mean per-capita energy by country and region."""
    return analytics.pivot_country_region(snapshot_per_capita(spark, tables_dir))


PIVOT_COUNTRY_REGION_SQL = with_panel("""
SELECT country, region, avg(energy_per_capita_twh) AS mean_per_capita
FROM snap_pc WHERE region IS NOT NULL GROUP BY country, region
HAVING count(energy_per_capita_twh) > 0
""")


def regional_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean latest-year per-capita energy per region."""
    return analytics.regional_per_capita(snapshot_per_capita(spark, tables_dir))


REGIONAL_PER_CAPITA_SQL = with_panel("""
SELECT region, avg(energy_per_capita_twh) AS mean_per_capita
FROM snap_pc WHERE region IS NOT NULL GROUP BY region HAVING count(energy_per_capita_twh) > 0
""")


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-year Pearson correlations of energy, per capita, population and GDP."""
    joined = join_gdp(snapshot_per_capita(spark, tables_dir), gdp(spark, tables_dir))
    return analytics.correlation_matrix(joined)


_CORR_VARS = ["total_energy_twh", "energy_per_capita_twh", "population", "gdp"]
CORRELATION_MATRIX_SQL = with_panel(
    """
, j AS (SELECT s.total_energy_twh, s.energy_per_capita_twh, s.population, g.gdp
        FROM snap_pc s LEFT JOIN gdp_l g ON g.country = s.country AND g.year = s.year
        WHERE s.total_energy_twh IS NOT NULL AND s.energy_per_capita_twh IS NOT NULL
          AND s.population IS NOT NULL AND g.gdp IS NOT NULL)
"""
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS var_a, '{b}' AS var_b, "
        f"covar_samp({a}, {b}) / nullif(stddev_samp({a}) * stddev_samp({b}), 0) AS r FROM j"
        for a in _CORR_VARS for b in _CORR_VARS))


def value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width bins of latest-year energy."""
    return analytics.value_histogram(snapshot_of(energy_panel(spark, tables_dir)))


VALUE_HISTOGRAM_SQL = with_panel("""
, v AS (SELECT total_energy_twh AS x FROM snapshot WHERE total_energy_twh IS NOT NULL),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
w AS (SELECT lo, (hi - lo) / 30 AS w FROM b),
c AS (SELECT least(CAST(floor((x - lo) / w) AS INT) + 1, 30) AS bin, count(*) AS n FROM v, w GROUP BY 1)
SELECT CAST(g.bin AS INT) AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM w, (SELECT range AS bin FROM range(1, 31)) g LEFT JOIN c ON c.bin = g.bin
""")


def box_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box-plot figures of latest-year energy."""
    return analytics.box_statistics(snapshot_of(energy_panel(spark, tables_dir)), exact=True)


BOX_STATISTICS_SQL = with_panel("""
, v AS (SELECT total_energy_twh AS x FROM snapshot WHERE total_energy_twh IS NOT NULL),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3,
             avg(x) AS mean FROM v),
wk AS (SELECT q1, med, q3, mean,
              (SELECT min(x) FROM v WHERE x >= q1 - 1.5 * (q3 - q1)) AS lw,
              (SELECT max(x) FROM v WHERE x <= q3 + 1.5 * (q3 - q1)) AS uw FROM q)
SELECT q1, med AS median, q3, mean, lw AS lower_whisker, uw AS upper_whisker,
       CAST((SELECT count(*) FROM v WHERE x < lw OR x > uw) AS BIGINT) AS n_beyond
FROM wk
""")


def box_statistics_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures with approximate quartiles (rank error under 1%)."""
    return analytics.box_statistics(snapshot_of(energy_panel(spark, tables_dir)), exact=False)


def structural_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries whose mean after 2008 or 2020 differs by over 20% from before."""
    return analytics.structural_breaks(energy_panel(spark, tables_dir))


STRUCTURAL_BREAKS_SQL = with_panel("""
, m AS (SELECT country, b.break_year,
               avg(total_energy_twh) FILTER (WHERE year < b.break_year) AS mean_before,
               avg(total_energy_twh) FILTER (WHERE year > b.break_year) AS mean_after
        FROM panel, (VALUES (2008), (2020)) b(break_year) GROUP BY country, b.break_year)
SELECT country, CAST(break_year AS INT) AS break_year, mean_before, mean_after,
       (mean_after - mean_before) / mean_before * 100 AS change_pct
FROM m WHERE mean_before IS NOT NULL AND mean_after IS NOT NULL AND mean_before > 0
  AND abs((mean_after - mean_before) / mean_before * 100) > 20
""")


def country_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country span, flag counts, latest value and growth to its own last year."""
    return analytics.country_profile(energy_panel(spark, tables_dir))


COUNTRY_PROFILE_SQL = with_panel("""
, c AS (SELECT country, min(year) AS first_year, max(year) AS last_year, count(*) AS n_rows,
               count(*) FILTER (WHERE data_quality_flag = 0) AS n_original,
               count(*) FILTER (WHERE data_quality_flag = 1) AS n_interpolated,
               count(*) FILTER (WHERE data_quality_flag = 2) AS n_missing_block,
               count(*) FILTER (WHERE data_quality_flag = 3) AS n_outlier,
               arg_max_null(total_energy_twh, year) AS latest_twh,
               max(CASE WHEN year = 2000 THEN total_energy_twh END) AS base
        FROM panel GROUP BY country)
SELECT country, CAST(first_year AS INT) AS first_year, CAST(last_year AS INT) AS last_year,
       CAST(n_rows AS BIGINT) AS n_rows, CAST(n_original AS BIGINT) AS n_original,
       CAST(n_interpolated AS BIGINT) AS n_interpolated, CAST(n_missing_block AS BIGINT) AS n_missing_block,
       CAST(n_outlier AS BIGINT) AS n_outlier, latest_twh,
       CASE WHEN base > 0 AND latest_twh IS NOT NULL AND last_year > 2000
            THEN (pow(latest_twh / base, 1.0 / (last_year - 2000)) - 1) * 100 END AS growth_pct
FROM c
""")


def compare_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two largest latest-year consumers side by side per year."""
    return analytics.compare_countries(energy_panel(spark, tables_dir))


COMPARE_COUNTRIES_SQL = with_panel("""
, t AS (SELECT country, row_number() OVER (ORDER BY total_energy_twh DESC, country) AS rk
        FROM snapshot WHERE total_energy_twh IS NOT NULL QUALIFY rk <= 2),
ab AS (SELECT (SELECT country FROM t WHERE rk = 1) AS a, (SELECT country FROM t WHERE rk = 2) AS b)
SELECT CAST(p.year AS INT) AS year, ab.a AS country_a,
       max(CASE WHEN p.country = ab.a THEN p.total_energy_twh END) AS value_a,
       ab.b AS country_b, max(CASE WHEN p.country = ab.b THEN p.total_energy_twh END) AS value_b
FROM panel p, ab WHERE p.country = ab.a OR p.country = ab.b GROUP BY p.year, ab.a, ab.b
""")


def completeness_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country against every year with a missing-data score."""
    return analytics.completeness_matrix(energy_panel(spark, tables_dir))


COMPLETENESS_MATRIX_SQL = with_panel("""
, g AS (SELECT c.country, y.year FROM (SELECT DISTINCT country FROM panel) c, (SELECT DISTINCT year FROM panel) y)
SELECT g.country, CAST(g.year AS INT) AS year,
       CASE WHEN p.country IS NULL OR p.total_energy_twh IS NULL THEN 1.0
            WHEN p.data_quality_flag = 1 THEN 0.5 WHEN p.data_quality_flag = 2 THEN 0.75 ELSE 0.0 END AS score,
       CASE WHEN p.country IS NULL THEN 'absent' WHEN p.data_quality_flag = 2 THEN 'missing_block'
            WHEN p.total_energy_twh IS NULL THEN 'missing' WHEN p.data_quality_flag = 1 THEN 'interpolated'
            ELSE 'original' END AS status
FROM g LEFT JOIN panel p ON p.country = g.country AND p.year = g.year
""")


def interpolation_gap_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolated rows counted by the length of their gap between original values."""
    return analytics.interpolation_gap_lengths(energy_panel(spark, tables_dir))


INTERPOLATION_GAP_LENGTHS_SQL = with_panel("""
, a AS (SELECT country, year, data_quality_flag,
               max(CASE WHEN data_quality_flag = 0 THEN year END) OVER (
                   PARTITION BY country ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev0,
               min(CASE WHEN data_quality_flag = 0 THEN year END) OVER (
                   PARTITION BY country ORDER BY year ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next0
        FROM panel)
SELECT CAST(next0 - prev0 - 1 AS INT) AS gap_length, CAST(count(*) AS BIGINT) AS n_rows
FROM a WHERE data_quality_flag = 1 AND prev0 IS NOT NULL AND next0 IS NOT NULL GROUP BY 1
""")


# --- snapshot and rankings -----------------------------------------------

def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows of the table-wide latest year."""
    snap = snapshot_of(energy_panel(spark, tables_dir))
    return snap.select("country", F.col("year").cast("int"), V, "data_quality_flag")


LATEST_SNAPSHOT_SQL = with_panel("""
SELECT country, CAST(year AS INT) AS year, total_energy_twh, CAST(data_quality_flag AS INT) AS data_quality_flag
FROM snapshot
""")


def top_consumers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest consumers in the latest year."""
    return rankings.top_consumers(energy_panel(spark, tables_dir))


TOP_CONSUMERS_SQL = with_panel("""
SELECT CAST(row_number() OVER (ORDER BY total_energy_twh DESC, country) AS INT) AS rank, country, total_energy_twh
FROM snapshot WHERE total_energy_twh IS NOT NULL QUALIFY rank <= 10
""")


def top_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty highest per-capita consumers in the latest year."""
    return rankings.top_per_capita(snapshot_per_capita(spark, tables_dir))


TOP_PER_CAPITA_SQL = with_panel("""
SELECT CAST(row_number() OVER (ORDER BY energy_per_capita_twh DESC, country, population) AS INT) AS rank,
       country, energy_per_capita_twh
FROM snap_pc WHERE energy_per_capita_twh IS NOT NULL QUALIFY rank <= 20
""")


def ranking_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top tens by total energy and by per-capita energy, side by side."""
    panel = energy_panel(spark, tables_dir)
    snap = snapshot_of(panel)
    joined = add_per_capita(join_population(snap, population(spark, tables_dir)))
    return rankings.ranking_comparison(snap, joined)


RANKING_COMPARISON_SQL = with_panel("""
SELECT 'total' AS ranking, CAST(row_number() OVER (ORDER BY total_energy_twh DESC, country) AS INT) AS rank,
       country, total_energy_twh AS value
FROM snapshot WHERE total_energy_twh IS NOT NULL QUALIFY rank <= 10
UNION ALL
SELECT 'per_capita', CAST(row_number() OVER (ORDER BY energy_per_capita_twh DESC, country) AS INT),
       country, energy_per_capita_twh
FROM snap_pc WHERE energy_per_capita_twh IS NOT NULL
QUALIFY row_number() OVER (ORDER BY energy_per_capita_twh DESC, country) <= 10
""")


def top_by_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten countries with the largest all-time yearly energy."""
    return rankings.top_by_peak(energy_panel(spark, tables_dir))


_PEAKS = """
, pk AS (SELECT country, max(total_energy_twh) AS peak_twh,
                min(year) FILTER (WHERE total_energy_twh = peak) AS peak_year
         FROM (SELECT *, max(total_energy_twh) OVER (PARTITION BY country) AS peak FROM panel)
         WHERE total_energy_twh IS NOT NULL GROUP BY country)
"""

TOP_BY_PEAK_SQL = with_panel(_PEAKS + """
SELECT CAST(row_number() OVER (ORDER BY peak_twh DESC, country) AS INT) AS rank, country, peak_twh,
       CAST(peak_year AS INT) AS peak_year
FROM pk QUALIFY rank <= 10
""")


def top_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within every year, the ten largest consumers."""
    return rankings.top_per_period(energy_panel(spark, tables_dir))


TOP_PER_YEAR_SQL = with_panel("""
SELECT CAST(year AS INT) AS year,
       CAST(row_number() OVER (PARTITION BY year ORDER BY total_energy_twh DESC, country) AS INT) AS rank,
       country, total_energy_twh
FROM panel WHERE total_energy_twh IS NOT NULL QUALIFY rank <= 10
""")


def top_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full history of the ten countries with the largest all-time peak."""
    return rankings.top_series(energy_panel(spark, tables_dir))


TOP_SERIES_SQL = with_panel(_PEAKS + """
, t AS (SELECT country, row_number() OVER (ORDER BY peak_twh DESC, country) AS peak_rank FROM pk
        QUALIFY peak_rank <= 10)
SELECT p.country, CAST(p.year AS INT) AS year, p.total_energy_twh, CAST(t.peak_rank AS INT) AS peak_rank
FROM panel p JOIN t ON t.country = p.country
""")


def top_with_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 largest latest-year consumers classed by how the value was obtained."""
    return rankings.top_with_quality(energy_panel(spark, tables_dir))


TOP_WITH_QUALITY_SQL = with_panel("""
SELECT CAST(row_number() OVER (ORDER BY total_energy_twh DESC, country) AS INT) AS rank, country,
       total_energy_twh,
       CASE data_quality_flag WHEN 1 THEN 'interpolated' WHEN 2 THEN 'missing_block' ELSE 'original' END AS quality
FROM snapshot WHERE total_energy_twh IS NOT NULL QUALIFY rank <= 15
""")


def series_slice(spark: SparkSession, tables_dir: str, country: str | None = None,
                 start_year: int = 2000) -> DataFrame:
    """One country's series from a start year, split into original and interpolated points.

    By default the largest latest-year consumer from 2000.
    """
    panel = energy_panel(spark, tables_dir)
    if country is None:
        top = rankings.top_by_value(snapshot_of(panel), 1, V)
        who = top.select("country").scalar()
    else:
        who = F.lit(country)
    rows = panel.filter((F.col("country") == who) & (F.col("year") >= start_year))
    return rows.select("country", F.col("year").cast("int"), V,
                       (F.col("data_quality_flag") == 1).alias("is_interpolated"))


SERIES_SLICE_SQL = with_panel("""
, c AS (SELECT country FROM snapshot WHERE total_energy_twh IS NOT NULL ORDER BY total_energy_twh DESC, country LIMIT 1)
SELECT country, CAST(year AS INT) AS year, total_energy_twh, data_quality_flag = 1 AS is_interpolated
FROM panel WHERE country = (SELECT country FROM c) AND year >= 2000
""")


# --- ratios -----------------------------------------------------------------

def per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel joined to population with energy per million people."""
    joined = add_per_capita(join_population(energy_panel(spark, tables_dir), population(spark, tables_dir)))
    return joined.select("country", F.col("year").cast("int"), V, "population", "energy_per_capita_twh")


PER_CAPITA_SQL = with_panel("""
SELECT p.country, CAST(p.year AS INT) AS year, p.total_energy_twh, l.population,
       p.total_energy_twh / nullif(l.population, 0) AS energy_per_capita_twh
FROM panel p LEFT JOIN pop l ON l.country = p.country AND l.year = p.year
""")


def energy_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel joined to GDP with energy per unit of GDP."""
    joined = add_intensity(join_gdp(energy_panel(spark, tables_dir), gdp(spark, tables_dir)))
    return joined.select("country", F.col("year").cast("int"), V, "gdp", "energy_intensity_twh_per_gdp")


ENERGY_INTENSITY_SQL = with_panel("""
SELECT p.country, CAST(p.year AS INT) AS year, p.total_energy_twh, g.gdp,
       p.total_energy_twh / nullif(g.gdp, 0) AS energy_intensity_twh_per_gdp
FROM panel p LEFT JOIN gdp_l g ON g.country = p.country AND g.year = p.year
""")


def gdp_energy_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-year GDP and energy pairs with base-10 logarithms."""
    snap = snapshot_of(energy_panel(spark, tables_dir))
    joined = snap.join(gdp(spark, tables_dir).select("country", "year", "gdp"), ["country", "year"], "inner")
    pairs = joined.filter(F.col("gdp").isNotNull() & F.col(V).isNotNull())
    return pairs.select("country", "gdp", V, _log10_positive("gdp").alias("log_gdp"),
                        _log10_positive(V).alias("log_energy"))


def _log10_positive(c: str):
    return F.when(F.col(c) > 0, F.log10(c))


GDP_ENERGY_PAIRS_SQL = with_panel("""
SELECT s.country, g.gdp, s.total_energy_twh,
       CASE WHEN g.gdp > 0 THEN log10(g.gdp) END AS log_gdp,
       CASE WHEN s.total_energy_twh > 0 THEN log10(s.total_energy_twh) END AS log_energy
FROM snapshot s JOIN gdp_l g ON g.country = s.country AND g.year = s.year
WHERE g.gdp IS NOT NULL AND s.total_energy_twh IS NOT NULL
""")


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty rows of the standard panel in (country, year) order."""
    from panelworks.sinks.reports import preview as first_rows
    panel = energy_panel(spark, tables_dir)
    return first_rows(panel.select("country", F.col("year").cast("int"), "region", V, "data_quality_flag"))


PREVIEW_SQL = with_panel("""
SELECT country, CAST(year AS INT) AS year, region, total_energy_twh, CAST(data_quality_flag AS INT) AS data_quality_flag
FROM panel ORDER BY country, year LIMIT 20
""")

"""Queries without a fixed output, checked by their laws and by brute force."""

from __future__ import annotations

import bisect

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelworks.operators.panel import latest_snapshot
from panelworks.plans import energy_reports, pipelines, retrieval_jobs, series_checks
from tests.conftest import assert_same_rows, duck_over
from panelworks.plans.panel_sql import with_panel


def _rank_ok(sorted_vals, q, p, tol):
    """Whether some rank of ``q`` lies within ``tol`` of the exact rank p * (n - 1)."""
    lo = bisect.bisect_left(sorted_vals, q)
    hi = bisect.bisect_right(sorted_vals, q) - 1
    target = p * (len(sorted_vals) - 1)
    if lo > hi:  # an interpolated value between two order statistics
        return abs(lo - 0.5 - target) <= tol + 1
    return lo - tol <= target <= hi + tol


def test_box_statistics_approx_within_one_percent(spark, small_dir):
    snap = latest_snapshot(energy_reports.energy_panel(spark, small_dir))
    vals = sorted(r[0] for r in snap.filter(F.col("total_energy_twh").isNotNull()).select("total_energy_twh").collect())
    row = energy_reports.box_statistics_approx(spark, small_dir).first()
    tol = 0.01 * len(vals)
    for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
        assert _rank_ok(vals, row[name], p, tol), name
    assert row["mean"] == pytest.approx(float(np.mean(vals)), rel=1e-9)
    iqr = row["q3"] - row["q1"]
    inside = [v for v in vals if row["q1"] - 1.5 * iqr <= v <= row["q3"] + 1.5 * iqr]
    assert row["lower_whisker"] == min(inside) and row["upper_whisker"] == max(inside)
    assert row["n_beyond"] == sum(v < row["lower_whisker"] or v > row["upper_whisker"] for v in vals)


def test_table_wide_approx_agrees_away_from_the_limit(spark, small_dir):
    panel = energy_reports.energy_panel(spark, small_dir)
    vals = np.array([r[0] for r in panel.filter(F.col("total_energy_twh").isNotNull())
                     .select("total_energy_twh").collect()])
    n = len(vals)
    s = np.sort(vals)
    med = float(np.median(vals))
    dev = np.sort(np.abs(vals - med))
    mad = float(np.median(dev))
    k = max(1, int(0.01 * n))
    mid = (n - 1) // 2
    med_lo, med_hi = s[max(0, mid - k)], s[min(n - 1, mid + k + 1)]
    mad_hi = dev[min(n - 1, mid + k + 1)] * 1.5 + abs(med_hi - med_lo)
    upper = med_hi + 3 * mad_hi
    lower = med_lo + 3 * max(0.0, dev[max(0, mid - k)] - abs(med_hi - med_lo))
    got = {(r["country"], r["year"]) for r in series_checks.outliers_table_wide_approx(spark, small_dir).collect()}
    rows = panel.filter(F.col("total_energy_twh").isNotNull()).collect()
    for r in rows:
        key = (r["country"], r["year"])
        if r["total_energy_twh"] > upper:
            assert key in got
        if r["total_energy_twh"] <= lower:
            assert key not in got
    assert mad > 0


def test_document_facts_match_sql(spark, small_dir):
    con = duck_over(small_dir)
    df = retrieval_jobs.year_documents(spark, small_dir).drop("text")
    sql = with_panel("""
    , r AS (SELECT year, country, total_energy_twh,
                   row_number() OVER (PARTITION BY year ORDER BY total_energy_twh DESC, country) AS rk
            FROM panel WHERE total_energy_twh IS NOT NULL QUALIFY rk <= 10)
    SELECT CAST(t.year AS INT) AS year, t.total_twh,
           coalesce(list(r.country ORDER BY r.rk) FILTER (WHERE r.rk IS NOT NULL), []) AS top_countries,
           coalesce(list(r.total_energy_twh ORDER BY r.rk) FILTER (WHERE r.rk IS NOT NULL), []) AS top_values
    FROM totals t LEFT JOIN r ON r.year = t.year GROUP BY t.year, t.total_twh
    """)
    ref = con.sql(sql)
    assert_same_rows(df.collect(), ref.fetchall(), df.columns, ref.columns)
    df = retrieval_jobs.country_documents(spark, small_dir).drop("text")
    sql = with_panel("""
    , c AS (SELECT country, min(year) AS first_year, max(year) AS last_year, count(*) AS n_rows,
                   arg_max_null(total_energy_twh, year) AS latest_twh,
                   max(CASE WHEN year = 2000 THEN total_energy_twh END) AS base FROM panel GROUP BY country),
    p AS (SELECT country, year, min(population) AS population FROM pop WHERE population IS NOT NULL GROUP BY ALL)
    SELECT c.country, CAST(first_year AS INT) AS first_year, CAST(last_year AS INT) AS last_year,
           CAST(n_rows AS BIGINT) AS n_rows, latest_twh, latest_twh / nullif(p.population, 0) AS per_capita,
           CASE WHEN base > 0 AND last_year > 2000 THEN (pow(latest_twh / base, 1.0 / (last_year - 2000)) - 1) * 100 END
             AS growth_pct
    FROM c LEFT JOIN p ON p.country = c.country AND p.year = c.last_year
    """)
    ref = con.sql(sql)
    assert_same_rows(df.collect(), ref.fetchall(), df.columns, ref.columns)


def test_summary_document(spark, small_dir):
    row = retrieval_jobs.summary_document(spark, small_dir).first()
    ref = duck_over(small_dir).sql(
        "SELECT count(*), count(DISTINCT country), min(year), max(year) FROM energy_raw").fetchall()[0]
    assert (row["n_rows"], row["n_countries"], row["first_year"], row["last_year"]) == ref
    for value in ref:
        assert str(value) in row["text"]


def test_embed_chunks_one_unit_vector_per_chunk(spark, small_dir):
    vecs = retrieval_jobs.embed_chunks(spark, small_dir)
    chunks = retrieval_jobs.chunk_documents(spark, small_dir)
    assert vecs.count() == chunks.count()
    norms = vecs.select(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x).alias("n")).collect()
    assert all(abs(r["n"] - 1) < 1e-5 or r["n"] == 0 for r in norms)


def test_quick_cleaning_laws(spark, small_dir):
    cleaned = pipelines.quick_cleaning_job(spark, small_dir)
    stats = cleaned.agg(F.count_if(F.col("data_quality_flag") == 3).alias("outliers"),
                        F.min("total_energy_twh").alias("lo"), F.max("total_energy_twh").alias("hi")).first()
    assert stats["outliers"] == 0 and stats["lo"] >= 0 and stats["hi"] <= 50000
    # A country whose values are all missing is flagged as a missing block on every row.
    per_country = cleaned.groupBy("country").agg(F.count("total_energy_twh").alias("n"),
                                                 F.bool_and(F.col("data_quality_flag") == 2).alias("block"))
    assert per_country.filter("n = 0 AND NOT block").count() == 0


def test_audited_cleaning_laws(spark, small_dir):
    out = pipelines.audited_clean(*pipelines.audited_inputs(spark, small_dir)).panel
    # Supplied rows may already carry any code; only the rows this job changed are checked.
    masked = out.filter("original_twh IS NOT NULL AND total_energy_twh IS NULL")
    assert masked.filter("data_quality_flag <> 3").count() == 0
    filled = out.filter("original_twh IS NULL AND total_energy_twh IS NOT NULL")
    assert filled.filter("data_quality_flag <> 1").count() == 0
    assert out.filter("original_twh IS NOT NULL AND total_energy_twh IS NOT NULL "
                      "AND original_twh <> total_energy_twh").count() == 0
    assert out.select("iso_code", "country_normalized").count() == out.count()


def test_analytics_suite_catalogue(spark, small_dir):
    got = {r["table_name"]: r["n_rows"] for r in pipelines.analytics_suite_job(spark, small_dir).collect()}
    assert {"top_consumers", "growth_rates", "correlation_matrix", "regional_totals"} <= set(got)
    assert got["top_consumers"] == 10 and got["value_histogram"] == 30

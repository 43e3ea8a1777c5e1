"""Tables that the quick and analytics runs write, read back."""

from __future__ import annotations

import tempfile

import pytest

from panelworks.operators import analytics
from panelworks.plans import energy_reports, pipelines
from panelworks.session import stored
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def panel_and_totals(spark, tiny_dir):
    panel = energy_reports.energy_panel(spark, tiny_dir)
    return panel, analytics.PanelTotals(panel)


@pytest.mark.parametrize("report", [
    analytics.dataset_profile, analytics.missing_report, analytics.missing_vs_interpolated, analytics.quality_summary,
    analytics.completeness_by_year, analytics.growth_table, analytics.yearly_totals, analytics.yoy_growth, analytics.peak_year,
    analytics.structural_breaks, analytics.country_profile], ids=lambda f: f.__name__)
def test_reports_from_shared_totals_equal_those_from_the_panel(panel_and_totals, report):
    own, shared = (report(source) for source in panel_and_totals)
    assert own.count() > 0
    assert_same_rows(own.collect(), shared.collect(), own.columns, shared.columns)


def test_quick_run_writes_panel_and_reports(spark, tiny_dir):
    paths = pipelines.run_quick_cleaning(spark, tiny_dir, tempfile.mkdtemp(prefix="quick-"))
    cleaned = spark.read.parquet(paths["cleaned"])
    assert cleaned.count() == pipelines.quick_cleaning_job(spark, tiny_dir).count()
    assert cleaned.where("data_quality_flag = 3").count() == 0
    report = spark.read.parquet(paths["outlier_report"])
    assert report.exceptAll(energy_reports.energy_panel(spark, tiny_dir).selectExpr(
        "country", "year", "total_energy_twh AS value", "'outlier' AS reason")).count() == 0
    assert spark.read.parquet(paths["top_consumers"]).count() == 10


def test_analytics_run_writes_every_table(spark, tiny_dir):
    paths = pipelines.run_analytics_suite(spark, tiny_dir, tempfile.mkdtemp(prefix="analytics-"))
    cleaned = pipelines.quick_cleaning_job(spark, tiny_dir).select("country", "year", "total_energy_twh").distinct()
    last = cleaned.agg({"year": "max"}).first()[0]
    top = cleaned.where(cleaned.year == last).orderBy("total_energy_twh", ascending=False).first()
    written = spark.read.parquet(paths["top_consumers"]).where("rank = 1").first()
    assert (written.country, written.total_energy_twh) == (top.country, top.total_energy_twh)
    listed = {r.table_name: r.n_rows for r in pipelines.analytics_suite_job(spark, tiny_dir).collect()}
    assert set(listed) == set(paths) and listed["yearly_totals"] == cleaned.select("year").distinct().count()


def test_a_stored_table_keeps_its_rows_in_columns(spark):
    df = spark.range(1000).selectExpr("id % 7 AS country", "IF(id % 3 = 0, NULL, id / 2.0D) AS twh", "'same text in every row' AS region")
    kept = stored(df)
    assert kept.inputFiles() and all(name.endswith(".parquet") for name in kept.inputFiles())
    assert kept.dtypes == df.dtypes
    assert kept.exceptAll(df).isEmpty() and df.exceptAll(kept).isEmpty()

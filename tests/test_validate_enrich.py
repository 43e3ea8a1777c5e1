"""Validators, growth and break rules, and lookups."""

from __future__ import annotations

import pytest

from panelworks.operators import analytics, enrich


def _findings(df):
    return {(r["check"], r["subject"]): (r["severity"], r["n_rows"], r["valid"]) for r in df.collect()}


def _panel(spark, rows):
    return spark.createDataFrame([(c, y, v, 0) for c, y, v in rows],
                                 "country string, year int, total_energy_twh double, data_quality_flag int")


def test_growth_ten_percent(spark):
    p = _panel(spark, [("A", 2000, 100.0), ("A", 2002, 121.0)])
    assert analytics.growth_table(p).first()["growth_rate_pct"] == pytest.approx(10.0)


def test_growth_empty_when_latest_is_base(spark):
    assert analytics.growth_table(_panel(spark, [("A", 2000, 100.0)])).count() == 0


def test_structural_break(spark):
    p = _panel(spark, [("A", 2007, 100.0), ("A", 2008, 999.0), ("A", 2009, 130.0)])
    got = analytics.structural_breaks(p).collect()
    assert [(r["break_year"], round(r["change_pct"], 6)) for r in got] == [(2008, 30.0)]


def test_correlation_of_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "total_energy_twh double, population double")
    got = {(r["var_a"], r["var_b"]): r["r"] for r in analytics.correlation_matrix(df).collect()}
    assert got[("total_energy_twh", "population")] is None
    assert got[("total_energy_twh", "total_energy_twh")] == pytest.approx(1.0)


def test_per_capita_zero_or_missing_population(spark):
    p = _panel(spark, [("A", 2000, 10.0), ("B", 2000, 10.0)])
    pop = spark.createDataFrame([("A", 2000, 0.0)], "country string, year int, population double")
    got = {r["country"]: r["energy_per_capita_twh"] for r in enrich.per_capita(enrich.join_population(p, pop)).collect()}
    assert got == {"A": None, "B": None}


def test_iso_lookup(spark):
    # Made-up dictionary for the test.
    codes = spark.createDataFrame([("United States", "USA"), ("US", "USA")], "name string, iso_code string")
    raw = spark.createDataFrame([(" united states ",), ("US",), ("Atlantis",)], "country string")
    got = {r["country"]: (r["country_normalized"], r["iso_code"]) for r in enrich.iso_lookup(raw, codes).collect()}
    assert got == {" united states ": ("United States", "USA"), "US": ("US", "USA"), "Atlantis": ("Atlantis", None)}


def test_name_corrections_latest_wins(spark):
    corr = spark.createDataFrame([(1, "Frnace", "France", 1), (2, "Frnace", "Francia", 2), (3, "Spain", None, 1)],
                                 "mapping_id long, original string, normalized string, added_at int")
    raw = spark.createDataFrame([("Frnace",), ("Spain",), ("Italy",)], "country string")
    got = {r["country"]: (r["corrected"], r["changed"]) for r in enrich.name_corrections_applied(raw, corr).collect()}
    assert got == {"Frnace": ("Francia", True), "Spain": ("Spain", False), "Italy": ("Italy", False)}

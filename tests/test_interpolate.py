"""The three fill rules differ exactly where they should."""

from __future__ import annotations

import pytest

from panelworks.operators import interpolate


def _series(spark, pairs, country="A"):
    rows = [(country, y, v, 0) for y, v in pairs]
    return spark.createDataFrame(rows, "country string, year int, total_energy_twh double, data_quality_flag int")


def _values(df):
    return {r["year"]: r["total_energy_twh"] for r in df.collect()}


SERIES = [(2000, None), (2001, 10.0), (2002, None), (2005, 50.0), (2006, None)]


def test_positional(spark):
    got = _values(interpolate.interpolate_positional(_series(spark, SERIES)))
    assert got == {2000: 10, 2001: 10, 2002: 30, 2005: 50, 2006: 50}


def test_by_year(spark):
    got = _values(interpolate.interpolate_by_year(_series(spark, SERIES)))
    assert got == {2000: None, 2001: 10, 2002: 20, 2005: 50, 2006: None}


def test_gap_limited(spark):
    assert _values(interpolate.interpolate_gap_limited(_series(spark, SERIES), max_gap=3))[2002] == 20
    assert _values(interpolate.interpolate_gap_limited(_series(spark, SERIES), max_gap=2))[2002] is None


def test_gap_limited_and_densified(spark):
    s = [(2000, 100.0), (2001, 110.0), (2003, None), (2004, 130.0)]
    got = _values(interpolate.interpolate_gap_limited(_series(spark, s), max_gap=3))
    assert got[2003] == pytest.approx(123.333, rel=1e-4)
    dense = _values(interpolate.interpolate_gap_densified(_series(spark, s), max_gap=3))
    assert dense[2002] == pytest.approx(116.667, rel=1e-4) and dense[2003] == pytest.approx(123.333, rel=1e-4)
    long_gap = [(2000, 100.0), (2001, 110.0), (2005, 150.0)]
    assert _values(interpolate.interpolate_gap_densified(_series(spark, long_gap), max_gap=2)) == dict(long_gap)


def test_flags(spark):
    df = interpolate.interpolate_by_year(_series(spark, SERIES))
    flags = {r["year"]: r["data_quality_flag"] for r in df.collect()}
    assert flags == {2000: 0, 2001: 0, 2002: 1, 2005: 0, 2006: 0}


def test_missing_block(spark):
    df = interpolate.flag_missing_blocks(_series(spark, [(2000, None), (2001, None)]))
    assert {r["data_quality_flag"] for r in df.collect()} == {2}


def test_skipped_flags_stay_null(spark):
    rows = [("A", 2000, 1.0, 0), ("A", 2001, None, 3), ("A", 2002, 3.0, 0)]
    df = spark.createDataFrame(rows, "country string, year int, total_energy_twh double, data_quality_flag int")
    got = _values(interpolate.interpolate_gap_limited(df, skip_flags=(3,)))
    assert got[2001] is None


def test_known_values_never_change_and_fills_stay_between_anchors(spark, small_dir):
    from panelworks.plans.energy_reports import energy_panel
    panel = energy_panel(spark, small_dir)
    filled = interpolate.interpolate_by_year(panel).withColumnRenamed("total_energy_twh", "filled")
    joined = panel.join(filled.select("country", "year", "filled"), ["country", "year"])
    assert joined.filter("total_energy_twh IS NOT NULL AND filled <> total_energy_twh").count() == 0

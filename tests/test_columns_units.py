"""Header standardisation, unit conversion and unification."""

from __future__ import annotations

import pytest

from panelworks.functions.names import final_names, standard_name
from panelworks.operators import columns


def test_standard_names():
    raw = ["Country", "Year", "Energy (EJ)", "Primary Energy (EJ)", "Year-Value"]
    assert [standard_name(n) for n in raw] == ["country", "year", "energy_ej", "primary_energy_ej", "year_value"]


def test_standard_name_keeps_repeated_underscores():
    assert standard_name(" a  b ") == "_a__b_"


def test_aliases_first_wins_and_never_replace_existing():
    assert final_names(["total_energy", "energy_consumption"]) == ["primary_energy", "energy_consumption"]
    assert final_names(["primary_energy", "total_energy"]) == ["primary_energy", "total_energy"]
    assert final_names(["Electricity"]) == ["electricity_generation"]


def test_collision_raises(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a-b` int")
    with pytest.raises(ValueError):
        columns.standardize_columns(df)


def test_convert_by_name(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "energy_ej double")
    got = [r[0] for r in columns.unify_coalesce(df).select("total_energy_twh").collect()]
    assert got == pytest.approx([277.778, 555.556, 833.334], rel=1e-3)
    df = spark.createDataFrame([(10.0,), (20.0,)], "energy_mtoe double")
    got = [r[0] for r in columns.unify_coalesce(df).select("total_energy_twh").collect()]
    assert got == pytest.approx([116.3, 232.6], rel=1e-3)


def test_unify_takes_first_present_measure(spark):
    rows = [(1.0, None, None), (None, 10.0, None), (None, None, 100.0)]
    df = spark.createDataFrame(rows, "energy_ej double, energy_mtoe double, energy_twh double")
    got = [r[0] for r in columns.unify_coalesce(df).select("total_energy_twh").collect()]
    assert got == pytest.approx([277.778, 116.3, 100.0], rel=1e-6)


def test_lone_column_is_converted(spark):
    df = spark.createDataFrame([(1.0,)], "energy_ej double")
    assert columns.unify_coalesce(df).first()["total_energy_twh"] == pytest.approx(277.778)


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(float("nan"), 5.0)], "energy_ej double, energy_twh double")
    assert columns.unify_coalesce(df).first()["total_energy_twh"] == 5.0


def test_inferred_units_from_maxima(spark):
    data = [(10.0, 500.0, 1000.0, 5000.0, 10000.0)]
    df = spark.createDataFrame(data, "a double, b double, c double, d double, e double")
    got = {r["column_name"]: r["factor"] for r in columns.inferred_units(df).collect()}
    assert got == {"a": 1.0, "b": 11.63, "c": 1.0, "d": 277.778, "e": 1.0}


def test_priority_does_not_fall_through(spark):
    df = spark.createDataFrame([(None, 5.0)], "primary_energy double, electricity_generation double")
    assert columns.unify_priority(df).first()["total_energy_twh"] is None


def test_unknown_unit_raises(spark):
    df = spark.createDataFrame([(1.0,)], "x double")
    with pytest.raises(ValueError):
        columns.unify_coalesce(df, ["x"], units={"x": "btu"})

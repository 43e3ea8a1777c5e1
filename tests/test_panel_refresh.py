"""Refreshing a saved panel: equal to a full run, without cleaning untouched countries again."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from panelworks.plans import panel_refresh

SCHEMA = "country string, year int, electricity_generation_twh double, loaded_at timestamp"


def _rows(country, values, day=1, first=2000):
    return [(country, first + i, v, dt.datetime(2024, 1, day)) for i, v in enumerate(values)]


def _read(spark, folder):
    return {(r.country, r.year): r.total_energy_twh for r in spark.read.parquet(f"{folder}/panel").collect()}


def test_a_small_delivery(spark):
    d = tempfile.mkdtemp(prefix="refresh-")
    first = _rows("A", [10.0, None, 12.0, 11.0]) + _rows("B", [5.0, 6.0, 5.0, 90.0, 6.0]) + _rows(" C", [1.0, 2.0])
    # One revision in A, one new year in C, and a row without a country.
    later = [("A", 2002, 14.0, dt.datetime(2024, 2, 1)), ("C ", 2002, 3.0, dt.datetime(2024, 2, 1)), (None, 2002, 1.0, dt.datetime(2024, 2, 1))]
    panel_refresh.save_panel(spark.createDataFrame(first, SCHEMA), f"{d}/old")
    assert _read(spark, f"{d}/old") == {("A", 2000): 10.0, ("A", 2001): 11.0, ("A", 2002): 12.0, ("A", 2003): 11.0, ("B", 2000): 5.0,
                                        ("B", 2001): 6.0, ("B", 2002): 5.0, ("B", 2003): None, ("B", 2004): 6.0, ("C", 2000): 1.0, ("C", 2001): 2.0}
    everything = spark.createDataFrame(first + later, SCHEMA)
    changes = panel_refresh.refresh_panel(everything, f"{d}/old", f"{d}/new")
    assert sorted(tuple(r) for r in changes.collect()) == [
        ("A", 2001, "changed", 11.0, 12.0), ("A", 2002, "changed", 12.0, 14.0), ("C", 2002, "added", None, 3.0)]
    panel_refresh.save_panel(everything, f"{d}/full")
    assert _read(spark, f"{d}/new") == _read(spark, f"{d}/full")
    assert {r.country for r in spark.read.parquet(f"{d}/new/cleaned").collect()} == {"A", "C"}


def test_any_earlier_date_gives_the_full_panel(spark, tiny_dir):
    d = tempfile.mkdtemp(prefix="refresh-")
    raw = spark.read.parquet(f"{tiny_dir}/energy_raw.parquet")
    panel_refresh.save_panel(raw, f"{d}/full")
    for year in (2019, 2022, 2026):
        panel_refresh.save_panel(raw.where(F.year("loaded_at") < year), f"{d}/{year}")
        panel_refresh.refresh_panel(raw, f"{d}/{year}", f"{d}/{year}-new")
        assert _read(spark, f"{d}/{year}-new") == _read(spark, f"{d}/full")


def test_more_rows_are_cleaned_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(panel_refresh, "ROWS_PER_TASK", 5)
    raw = spark.createDataFrame([row for i in range(40) for row in _rows(f"C{i}", [1.0, None, 3.0])], SCHEMA)
    panel = panel_refresh.clean_panel(raw, panel_refresh.country_prints(raw))
    assert panel.rdd.getNumPartitions() == 24
    assert panel.count() == 120

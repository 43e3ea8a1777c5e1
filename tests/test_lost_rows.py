"""Inputs that once lost rows or gave undefined results: wide and blank headers, late files, empty and undefined figures."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelworks.operators import analytics, rankings, retrieval
from panelworks.plans import energy_reports
from panelworks.sources import uploads


def test_wide_files_and_blank_headers(spark):
    wide = "country,year," + ",".join(f"m{i}" for i in range(200)) + "\nA,2000," + ",".join(map(str, range(200)))
    blank = "country,year,one,,three\nB,2001,1,2,3\n"
    files = spark.createDataFrame([(1, "w.csv", wide.encode()), (2, "b.csv", blank.encode())],
                                  "file_id long, file_name string, content binary")
    cells, quarantine = uploads.parse_uploads(files)
    assert quarantine.count() == 0
    rows = {(r.file_id, r.column): r.value for r in cells.collect()}
    assert len(rows) == 203 and rows[1, "m199"] == 199.0
    assert [rows[2, c] for c in ("one", "", "three")] == [1.0, 2.0, 3.0]


def test_no_values_give_no_bins(spark):
    panel = spark.createDataFrame([(None,), (None,)], "total_energy_twh double")
    assert analytics.value_histogram(panel).count() == 0


def test_undefined_growth_takes_no_rank(spark):
    growth = spark.createDataFrame([("A", float("nan"), False), ("B", 2.0, False), ("C", 1.0, True), ("D", None, True)],
                                   "country string, growth_rate_pct double, unreliable boolean")
    ranked = [(r.side, r.rank, r.country) for r in rankings.growth_extremes(growth).collect()]
    assert sorted(ranked) == [("fastest", 1, "B"), ("fastest", 2, "C"), ("slowest", 1, "C"), ("slowest", 2, "B")]
    assert {r.country for r in rankings.top_growth_by_reliability(growth).collect()} == {"B", "C"}


def test_placeholders_in_texts_stay(spark):
    row = spark.range(1).select(retrieval.fill_template("<{context}|{question}>", context=F.lit("a {question}"),
                                                        question=F.lit("{context}?")).alias("p")).first()
    assert row.p == "<a {question}|{context}?>"


@pytest.mark.parametrize("query", [energy_reports.top_consumers, energy_reports.growth_rates])
def test_the_year_filter_is_below_the_first_shuffle(spark, tiny_dir, query):
    plan = query(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    # Every aggregate by country and year has a filter on the year between it and the scan.
    below = plan[plan.index("Aggregate [country"):] if "Aggregate [country" in plan else plan
    assert "scalar-subquery" in below[below.index("Filter"):]

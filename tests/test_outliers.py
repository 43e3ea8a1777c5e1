"""Outlier rules on the examples the rules were specified with."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelworks.operators import outliers


def _frame(spark, values, country="A"):
    rows = [(country, 2000 + i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "country string, year int, total_energy_twh double")


def _hits(df):
    return sorted(r["total_energy_twh"] for r in df.filter("is_outlier").collect())


def test_mad_upper_tail(spark):
    df = outliers.with_mad(_frame(spark, [100, 105, 98, 102, 1000]))
    assert _hits(df) == [1000]
    row = df.filter("total_energy_twh = 1000").first()
    assert (row["median_twh"], row["mad_twh"]) == (102, 3)


def test_mad_ignores_low_tail_and_zero_spread(spark):
    assert _hits(outliers.with_mad(_frame(spark, [100, 105, 98, 102, 1]))) == []
    assert _hits(outliers.with_mad(_frame(spark, [5, 5, 5, 5, 900]))) == []


def test_mad_by_group(spark):
    df = _frame(spark, [100, 105, 98, 1000], "USA").unionByName(_frame(spark, [50, 52, 48, 500], "China"))
    assert _hits(outliers.with_mad(df)) == [500, 1000]


def test_iqr(spark):
    df = outliers.with_iqr(_frame(spark, [10, 12, 11, 13, 50]))
    assert _hits(df) == [50]
    row = df.first()
    assert (row["lower_fence"], row["upper_fence"]) == (8, 16)
    assert _hits(outliers.with_iqr(_frame(spark, [5, 5, 5, 5, 900]))) == []


def test_fixed(spark):
    assert _hits(outliers.with_fixed(_frame(spark, [50, 75, 150, -10]), ceiling=100)) == [-10, 150]


def test_zscore(spark):
    assert _hits(outliers.with_zscore(_frame(spark, [0] * 10 + [100]))) == [100]
    assert _hits(outliers.with_zscore(_frame(spark, [0] * 9 + [100]))) == []


def test_null_is_never_an_outlier(spark):
    df = outliers.with_mad(_frame(spark, [100, 105, None, 98, 102, 1000]))
    assert df.filter("total_energy_twh IS NULL").first()["is_outlier"] is False


def test_unknown_method_is_rejected(spark):
    with pytest.raises(ValueError):
        outliers.detect(_frame(spark, [1, 2]), "median")


def test_table_wide_matches_grouped_on_one_group(spark):
    df = _frame(spark, [100, 105, 98, 102, 1000])
    assert _hits(outliers.with_table_wide_mad(df)) == [1000]


def test_mask_keeps_rows(spark):
    flagged = outliers.with_mad(_frame(spark, [100, 105, 98, 102, 1000])).withColumn("data_quality_flag", F.lit(0))
    masked = outliers.mask_outliers(flagged)
    row = masked.filter("original_twh = 1000").first()
    assert row["total_energy_twh"] is None and row["data_quality_flag"] == 3
    assert masked.count() == 5

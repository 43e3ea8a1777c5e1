"""Outlier rules over a panel value column.

Every rule compares strictly, skips NULLs in its statistics and never flags
a NULL.  Per-entity rules use windows partitioned by the entity alone, so a
stack of rules shares one exchange; the table-wide rule computes its
statistics with distributed selection instead of one giant group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.operators.quantiles import exact_quantiles
from panelworks.session import materialize

V = "total_energy_twh"
FLAG = "data_quality_flag"
METHODS = ("fixed", "mad", "iqr", "zscore")


def fixed_rule(value: Column | str = V, ceiling: float = 50000.0) -> Column:
    """Negative or above the fixed ceiling; never NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce((v < 0) | (v > ceiling), F.lit(False))


def _group(entity: str | list[str] | None) -> Window:
    if entity is None:
        raise ValueError("use the table-wide functions for ungrouped statistics")
    keys = [entity] if isinstance(entity, str) else entity
    return Window.partitionBy(*keys)


def with_mad(df: DataFrame, entity: str | list[str] = "country", value: str = V,
             k: float = 3.0) -> DataFrame:
    """Adds ``median_twh``, ``mad_twh`` and ``is_outlier`` (upper tail, unscaled MAD)."""
    g = _group(entity)
    med = F.percentile(F.col(value), 0.5).over(g)
    out = df.withColumn("median_twh", med)
    out = out.withColumn("mad_twh", F.percentile(F.abs(F.col(value) - F.col("median_twh")), 0.5).over(g))
    rule = (F.col("mad_twh") > 0) & (F.col(value) > F.col("median_twh") + k * F.col("mad_twh"))
    return out.withColumn("is_outlier", F.coalesce(rule, F.lit(False)))


def with_iqr(df: DataFrame, entity: str | list[str] = "country", value: str = V,
             k: float = 1.5) -> DataFrame:
    """Adds ``lower_fence``, ``upper_fence`` and ``is_outlier`` (interpolated quartiles)."""
    g = _group(entity)
    q = F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.75))).over(g)
    out = df.withColumn("_q", q)
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    iqr = q3 - q1
    out = out.withColumn("lower_fence", q1 - k * iqr).withColumn("upper_fence", q3 + k * iqr)
    rule = (iqr > 0) & ((F.col(value) < F.col("lower_fence")) | (F.col(value) > F.col("upper_fence")))
    return out.withColumn("is_outlier", F.coalesce(rule, F.lit(False))).drop("_q")


def with_zscore(df: DataFrame, entity: str | list[str] = "country", value: str = V,
                t: float = 3.0) -> DataFrame:
    """Adds the signed ``z`` (sample deviation) and ``is_outlier`` for |z| > t."""
    g = _group(entity)
    z = F.try_divide(F.col(value) - F.avg(value).over(g), F.stddev_samp(value).over(g))
    out = df.withColumn("z", z)
    return out.withColumn("is_outlier", F.coalesce(F.abs(F.col("z")) > t, F.lit(False)))


def with_fixed(df: DataFrame, value: str = V, ceiling: float = 50000.0) -> DataFrame:
    """Adds ``is_outlier`` for the fixed-ceiling rule."""
    return df.withColumn("is_outlier", fixed_rule(value, ceiling))


def detect(df: DataFrame, method: str = "mad", entity: str | list[str] | None = "country",
           value: str = V, **params) -> DataFrame:
    """Adds ``is_outlier`` by the chosen method, per entity or table-wide.

    Unknown methods are rejected rather than silently replaced.
    """
    if method not in METHODS:
        raise ValueError(f"unknown outlier method {method!r}; choose one of {METHODS}")
    if method == "fixed":
        return with_fixed(df, value, params.get("ceiling", 50000.0))
    if entity is None:
        if method == "mad":
            return with_table_wide_mad(df, value, params.get("k", 3.0))
        if method == "iqr":
            return with_table_wide_iqr(df, value, params.get("k", 1.5))
        return with_table_wide_zscore(df, value, params.get("t", 3.0))
    if method == "mad":
        return with_mad(df, entity, value, params.get("k", 3.0))
    if method == "iqr":
        return with_iqr(df, entity, value, params.get("k", 1.5))
    return with_zscore(df, entity, value, params.get("t", 3.0))


def table_wide_mad_stats(df: DataFrame, value: str = V) -> tuple[float | None, float | None]:
    """Exact median and MAD of a whole column, by distributed selection."""
    (med,) = exact_quantiles(df, value, [0.5])
    if med is None:
        return None, None
    dev = df.select(F.abs(F.col(value) - F.lit(med)).alias("_dev"))
    (mad,) = exact_quantiles(dev, "_dev", [0.5])
    return med, mad


def with_table_wide_mad(df: DataFrame, value: str = V, k: float = 3.0) -> DataFrame:
    """Adds table-wide ``median_twh``, ``mad_twh`` and ``is_outlier``.

    The input is checkpointed once: the median, the deviations and the final
    flagging each read it.
    """
    df = materialize(df)
    med, mad = table_wide_mad_stats(df, value)
    out = df.withColumn("median_twh", F.lit(med).cast("double")).withColumn("mad_twh", F.lit(mad).cast("double"))
    rule = (F.col("mad_twh") > 0) & (F.col(value) > F.col("median_twh") + k * F.col("mad_twh"))
    return out.withColumn("is_outlier", F.coalesce(rule, F.lit(False)))


def with_table_wide_iqr(df: DataFrame, value: str = V, k: float = 1.5) -> DataFrame:
    """Adds table-wide ``lower_fence``, ``upper_fence`` and ``is_outlier``; equal quartiles flag nothing.

    The quartiles are exact, by distributed selection; ``df`` is read for them and again for its rows.
    """
    q1, q3 = exact_quantiles(df, value, [0.25, 0.75])
    spread = None if q1 is None else q3 - q1
    lower, upper = (None, None) if spread is None else (q1 - k * spread, q3 + k * spread)
    out = df.withColumn("lower_fence", F.lit(lower).cast("double")).withColumn("upper_fence", F.lit(upper).cast("double"))
    rule = (F.col(value) < F.col("lower_fence")) | (F.col(value) > F.col("upper_fence"))
    return out.withColumn("is_outlier", F.coalesce(rule, F.lit(False)) if spread else F.lit(False))


def with_table_wide_zscore(df: DataFrame, value: str = V, t: float = 3.0) -> DataFrame:
    """Adds the signed table-wide ``z`` (sample deviation, NULL where that is 0) and ``is_outlier`` for |z| > t."""
    mean, deviation = df.agg(F.avg(value), F.stddev_samp(value)).first()
    z = F.try_divide(F.col(value) - F.lit(mean).cast("double"), F.lit(deviation).cast("double"))
    return df.withColumn("z", z).withColumn("is_outlier", F.coalesce(F.abs(F.col("z")) > t, F.lit(False)))


def with_table_wide_mad_approx(df: DataFrame, value: str = V, k: float = 3.0,
                               accuracy: int = 10000) -> DataFrame:
    """Table-wide MAD rule with approximate quantiles (rank error under 1% of n).

    Both statistics stay in the plan as scalar subqueries.
    """
    med = df.agg(F.percentile_approx(F.col(value), 0.5, accuracy)).scalar()
    mad = df.agg(F.percentile_approx(F.abs(F.col(value) - med), 0.5, accuracy)).scalar()
    rule = (mad > 0) & (F.col(value) > med + k * mad)
    return df.withColumn("is_outlier", F.coalesce(rule, F.lit(False)))


def mask_outliers(df: DataFrame, value: str = V, flag: str = FLAG,
                  keep_original: str | None = "original_twh") -> DataFrame:
    """Outlier rows keep their place with a NULL value and flag 3."""
    out = df
    if keep_original:
        out = out.withColumn(keep_original, F.col(value))
    hit = F.col("is_outlier")
    return out.withColumns({value: F.when(hit, F.lit(None).cast("double")).otherwise(F.col(value)),
                            flag: F.when(hit, F.lit(3)).otherwise(F.col(flag)).cast("int")})


def drop_outliers(df: DataFrame, flag: str = FLAG) -> DataFrame:
    """Remove rows whose flag marks a removed outlier."""
    return df.filter(F.col(flag) != 3)


def outlier_report(df: DataFrame, entity: str = "country", period: str = "year",
                   value: str = V, ceiling: float = 50000.0) -> DataFrame:
    """One row per fixed-rule hit with its value before masking."""
    hits = df.filter(fixed_rule(value, ceiling))
    return hits.select(entity, F.col(period).cast("int"), F.col(value).alias("value"),
                       F.lit("outlier").alias("reason"))

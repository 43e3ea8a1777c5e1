"""Top-k rankings.  Rankings skip NULL values and break ties by entity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.operators.panel import latest_snapshot


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank",
          partition: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k.

    Without ``partition`` Spark plans a distributed take-ordered (each task
    keeps its own k best) and the numbering runs over those k rows only.
    With ``partition`` the rank filter becomes a window group limit that
    also trims every task before the shuffle.
    """
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_by_value(df: DataFrame, k: int, value: str, entity: str = "country",
                 extra_ties: list[str] | None = None, partition: list[str] | None = None) -> DataFrame:
    """Rows with the ``k`` largest non-NULL ``value``, ties by entity ascending."""
    order = [F.col(value).desc(), F.col(entity).asc()] + [F.col(c).asc() for c in (extra_ties or [])]
    return top_k(df.filter(F.col(value).isNotNull()), k, order, partition=partition)


def top_consumers(panel: DataFrame, k: int = 10, value: str = "total_energy_twh",
                  entity: str = "country") -> DataFrame:
    """Latest-period top-k by value."""
    top = top_by_value(latest_snapshot(panel), k, value, entity)
    return top.select(F.col("rank").cast("int"), entity, value)


def peaks(panel: DataFrame, value: str = "total_energy_twh", entity: str = "country",
          period: str = "year") -> DataFrame:
    """Per entity: all-time maximum value and the earliest period it occurs."""
    best = panel.filter(F.col(value).isNotNull()).groupBy(entity).agg(
        F.max(F.struct(F.col(value).alias("v"), (-F.col(period)).alias("np"))).alias("_p"))
    return best.select(entity, F.col("_p.v").alias("peak_twh"), (-F.col("_p.np")).cast("int").alias("peak_year"))


def top_by_peak(panel: DataFrame, k: int = 10, value: str = "total_energy_twh",
                entity: str = "country", period: str = "year") -> DataFrame:
    """Entities with the largest all-time peak."""
    top = top_by_value(peaks(panel, value, entity, period), k, "peak_twh", entity)
    return top.select(F.col("rank").cast("int"), entity, "peak_twh", "peak_year")


def top_series(panel: DataFrame, k: int = 10, value: str = "total_energy_twh",
               entity: str = "country", period: str = "year") -> DataFrame:
    """Full history of the ``k`` entities with the largest peak, with their rank.

    The k chosen names are a bounded broadcast.
    """
    top = top_by_peak(panel, k, value, entity, period).select(entity, F.col("rank").alias("peak_rank"))
    return panel.join(F.broadcast(top), entity, "inner").select(
        entity, period, value, F.col("peak_rank").cast("int"))


def top_per_period(panel: DataFrame, k: int = 10, value: str = "total_energy_twh",
                   entity: str = "country", period: str = "year") -> DataFrame:
    """Within every period, the ``k`` largest values."""
    top = top_by_value(panel, k, value, entity, partition=[period])
    return top.select(F.col(period).cast("int"), F.col("rank").cast("int"), entity, value)


def top_with_quality(panel: DataFrame, k: int = 15, value: str = "total_energy_twh",
                     entity: str = "country", flag: str = "data_quality_flag") -> DataFrame:
    """Latest-period top-k, each classed by how its value was obtained."""
    top = top_by_value(latest_snapshot(panel), k, value, entity)
    quality = (F.when(F.col(flag) == 1, "interpolated").when(F.col(flag) == 2, "missing_block")
               .otherwise("original"))
    return top.select(F.col("rank").cast("int"), entity, value, quality.alias("quality"))


def top_per_capita(joined_snapshot: DataFrame, k: int = 20, entity: str = "country") -> DataFrame:
    """Top-k joined snapshot rows by per-capita value, ties by entity then population."""
    top = top_by_value(joined_snapshot, k, "energy_per_capita_twh", entity, extra_ties=["population"])
    return top.select(F.col("rank").cast("int"), entity, "energy_per_capita_twh")


def ranking_comparison(snapshot: DataFrame, joined_snapshot: DataFrame, k: int = 10,
                       value: str = "total_energy_twh", entity: str = "country") -> DataFrame:
    """Two independent top-k lists, by total and by per-capita value."""
    total = top_by_value(snapshot, k, value, entity).select(
        F.lit("total").alias("ranking"), F.col("rank").cast("int"), entity, F.col(value).alias("value"))
    per_cap = top_by_value(joined_snapshot, k, "energy_per_capita_twh", entity).select(
        F.lit("per_capita").alias("ranking"), F.col("rank").cast("int"), entity,
        F.col("energy_per_capita_twh").alias("value"))
    return total.unionByName(per_cap)


def _defined(value: str) -> Column:
    return F.col(value).isNotNull() & ~F.isnan(value)


def growth_extremes(growth: DataFrame, fastest: int = 15, slowest: int = 10,
                    entity: str = "country") -> DataFrame:
    """Fastest and slowest growth, ranked within each side; undefined figures take no rank."""
    g = growth.filter(_defined("growth_rate_pct"))
    fast = top_k(g, fastest, [F.col("growth_rate_pct").desc(), F.col(entity).asc()])
    slow = top_k(g, slowest, [F.col("growth_rate_pct").asc(), F.col(entity).asc()])
    cols = [F.col("rank").cast("int"), entity, "growth_rate_pct"]
    return (fast.select(F.lit("fastest").alias("side"), *cols)
            .unionByName(slow.select(F.lit("slowest").alias("side"), *cols)))


def top_growth_by_reliability(growth: DataFrame, k: int = 15, entity: str = "country") -> DataFrame:
    """Top-k growth within reliable and within unreliable figures; undefined figures take no rank."""
    top = top_k(growth.filter(_defined("growth_rate_pct")), k,
                [F.col("growth_rate_pct").desc(), F.col(entity).asc()], partition=["unreliable"])
    return top.select("unreliable", F.col("rank").cast("int"), entity, "growth_rate_pct")

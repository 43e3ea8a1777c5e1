"""Gap filling within each entity's series.

Three rules, kept apart on purpose: by row position, by period with no
limit, and by period only inside short gaps.  Anchors are the nearest
non-NULL rows found with running frames in both directions, so no frame ever
reaches to the end of a partition.  Every window partitions by the entity
only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

V = "total_energy_twh"
FLAG = "data_quality_flag"


def _anchors(df: DataFrame, entity: str, period: str, value: str, order_key: str) -> DataFrame:
    """Adds ``_prev`` and ``_next``: structs (k, v) of the nearest non-NULL rows."""
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(order_key).alias("k"), F.col(value).alias("v")))
    up = Window.partitionBy(entity).orderBy(F.col(period).asc()).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(entity).orderBy(F.col(period).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return (df.withColumn("_prev", F.last(known, ignorenulls=True).over(up))
              .withColumn("_next", F.last(known, ignorenulls=True).over(down)))


def _linear(at: Column) -> Column:
    p, n = F.col("_prev"), F.col("_next")
    return p["v"] + (at - p["k"]) / (n["k"] - p["k"]) * (n["v"] - p["v"])


def flag_missing_blocks(df: DataFrame, entity: str = "country", value: str = V,
                        flag: str = FLAG) -> DataFrame:
    """Rows of an entity whose values are all NULL get flag 2 and ``is_missing_block``."""
    block = F.count(value).over(Window.partitionBy(entity)) == 0
    return (df.withColumn("is_missing_block", block)
              .withColumn(flag, F.when(F.col("is_missing_block"), F.lit(2)).otherwise(F.col(flag)).cast("int")))


def interpolate_positional(df: DataFrame, entity: str = "country", period: str = "year",
                           value: str = V, flag: str = FLAG) -> DataFrame:
    """Linear fill by row position; leading and trailing NULLs take the nearest value.

    Filled rows with flag 0 get flag 1; other flags stay.
    """
    pos = F.row_number().over(Window.partitionBy(entity).orderBy(period))
    out = _anchors(df.withColumn("_pos", pos), entity, period, value, "_pos")
    fill = (F.when(F.col("_prev").isNotNull() & F.col("_next").isNotNull(), _linear(F.col("_pos")))
            .when(F.col("_prev").isNotNull(), F.col("_prev")["v"])
            .otherwise(F.col("_next")["v"]))
    filled = F.col(value).isNull() & fill.isNotNull()
    out = out.withColumn("_filled", filled)
    out = out.withColumns({
        value: F.when(F.col("_filled"), fill).otherwise(F.col(value)),
        flag: F.when(F.col("_filled") & (F.col(flag) == 0), F.lit(1)).otherwise(F.col(flag)).cast("int")})
    return out.drop("_pos", "_prev", "_next", "_filled")


def interpolate_by_year(df: DataFrame, entity: str = "country", period: str = "year",
                        value: str = V, flag: str = FLAG, max_gap: int | None = None,
                        min_rows: int = 0, skip_flags: tuple[int, ...] = (),
                        mark: str | None = None) -> DataFrame:
    """Linear fill in period between the nearest known periods; interior only.

    With ``max_gap`` a NULL is filled only when its anchors are at most
    ``max_gap`` periods apart (``next - prev - 1 <= max_gap``), and only in
    entities with at least ``min_rows`` rows; longer gaps stay wholly NULL.
    Rows whose flag is in ``skip_flags`` (such as masked outliers) keep
    their place in the gap but stay NULL.  Filled rows get flag 1; ``mark``
    names an optional boolean column telling which rows were filled.
    """
    out = _anchors(df, entity, period, value, period)
    both = F.col("_prev").isNotNull() & F.col("_next").isNotNull()
    ok = F.col(value).isNull() & both & (F.col("_next")["k"] > F.col("_prev")["k"])
    if max_gap is not None:
        ok = ok & ((F.col("_next")["k"] - F.col("_prev")["k"] - 1) <= max_gap)
    if min_rows > 1:
        ok = ok & (F.count(F.lit(1)).over(Window.partitionBy(entity)) >= min_rows)
    if skip_flags:
        ok = ok & ~F.coalesce(F.col(flag).isin(*skip_flags), F.lit(False))
    out = out.withColumn("_filled", F.coalesce(ok, F.lit(False)))
    out = out.withColumns({
        value: F.when(F.col("_filled"), _linear(F.col(period))).otherwise(F.col(value)),
        flag: F.when(F.col("_filled"), F.lit(1)).otherwise(F.col(flag)).cast("int")})
    if mark:
        out = out.withColumnRenamed("_filled", mark)
    return out.drop("_prev", "_next", "_filled")


def interpolate_gap_limited(df: DataFrame, max_gap: int = 3, min_rows: int = 2,
                            entity: str = "country", period: str = "year", value: str = V,
                            flag: str = FLAG, skip_flags: tuple[int, ...] = ()) -> DataFrame:
    """Fill NULLs linearly in period only inside gaps of at most ``max_gap`` periods."""
    return interpolate_by_year(df, entity, period, value, flag, max_gap=max_gap,
                               min_rows=min_rows, skip_flags=skip_flags)


def interpolate_gap_densified(df: DataFrame, max_gap: int = 3, min_rows: int = 2,
                              entity: str = "country", period: str = "year", value: str = V,
                              flag: str = FLAG) -> DataFrame:
    """Gap-limited fill that also inserts rows for absent periods in qualifying gaps.

    Each pair of consecutive known values at most ``max_gap`` periods apart
    expands to the periods strictly between them (a bounded sequence); those
    replace the NULL rows in the gap and add the absent ones.  Output columns:
    entity, period, value, flag.
    """
    base = df.select(entity, period, value, flag)
    n_rows = F.count(F.lit(1)).over(Window.partitionBy(entity))
    known_w = Window.partitionBy(entity).orderBy(period)
    marked = interpolate_by_year(base.withColumn("_n", n_rows), entity, period, value, flag,
                                 max_gap=max_gap, min_rows=min_rows, mark="_in_gap")
    kept = marked.filter(~F.col("_in_gap")).select(entity, period, value, flag)
    known = marked.filter(F.col(value).isNotNull() & ~F.col("_in_gap"))
    known = known.select(entity, period, value, "_n",
                         F.lead(period).over(known_w).alias("_y1"), F.lead(value).over(known_w).alias("_v1"))
    gap = F.col("_y1") - F.col(period) - 1
    spans = known.filter((gap >= 1) & (gap <= max_gap) & (F.col("_n") >= min_rows))
    added = spans.select(entity, F.col(period).alias("_y0"), F.col(value).alias("_v0"), "_y1", "_v1",
                         F.explode(F.sequence(F.col(period) + 1, F.col("_y1") - 1)).alias(period))
    added = added.select(
        entity, F.col(period).cast(base.schema[period].dataType),
        (F.col("_v0") + (F.col(period) - F.col("_y0")) / (F.col("_y1") - F.col("_y0"))
         * (F.col("_v1") - F.col("_v0"))).alias(value),
        F.lit(1).cast("int").alias(flag))
    return kept.unionByName(added)


def short_gaps(df: DataFrame, max_gap: int = 3, entity: str = "country", period: str = "year", value: str = V) -> DataFrame:
    """Only the NULL rows inside gaps of at most ``max_gap`` periods, filled linearly, with their ``gap_length``."""
    out = _anchors(df, entity, period, value, period).filter(F.col(value).isNull())
    length = F.col("_next")["k"] - F.col("_prev")["k"] - 1
    return (out.filter(length.between(1, max_gap))
            .select(entity, F.col(period).cast("int"), length.cast("int").alias("gap_length"), _linear(F.col(period)).alias(value)))


def fill_errors(df: DataFrame, max_gap: int = 3, entity: str = "country", period: str = "year", value: str = V) -> DataFrame:
    """How far the same linear fill misses known values, in percent: ``gap_length`` and ``error_pct``.

    Every run of consecutive known periods serves as a gap of each length that fits it: its inner values are
    estimated from the outer two. An inner value of 0 has no relative error and is left out.
    """
    w = Window.partitionBy(entity).orderBy(period)
    known = df.filter(F.col(value).isNotNull()).select(
        F.col(period).alias("_y"), *[F.lead(value, i).over(w).alias(f"_v{i}") for i in range(max_gap + 2)],
        *[F.lead(period, g + 1).over(w).alias(f"_y{g}") for g in range(1, max_gap + 1)])
    tests = []
    for gap in range(1, max_gap + 1):
        for i in range(1, gap + 1):
            inner, first, last = F.col(f"_v{i}"), F.col("_v0"), F.col(f"_v{gap + 1}")
            estimate = first + F.lit(i) / F.lit(gap + 1) * (last - first)
            error = F.try_divide(F.abs(estimate - inner), F.abs(inner)) * 100
            unbroken = F.col(f"_y{gap}") - F.col("_y") == gap + 1
            tests.append(F.struct(F.lit(gap).alias("gap_length"), F.when(unbroken, error).alias("error_pct")))
    return known.select(F.inline(F.array(*tests))).filter(F.col("error_pct").isNotNull())

"""Aggregate reports over a standard panel.

All inputs are panels as built by :func:`panelworks.operators.panel.standard_panel`.
Table-wide scalars (the latest period, grand totals) stay in the plan as
scalar subqueries; per-entity work partitions by the entity only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.functions.numbers import compound_growth_pct, exact_sum, safe_ratio
from panelworks.operators.columns import quality_label
from panelworks.operators.panel import latest_snapshot
from panelworks.operators.quantiles import approx_quantiles, exact_quantiles
from panelworks.session import materialize

V = "total_energy_twh"
FLAG = "data_quality_flag"
BREAK_YEARS = (2008, 2020)


def panel_figures(base_year: int = 2000, break_years: tuple[int, ...] = BREAK_YEARS, period: str = "year") -> dict[str, Column]:
    """Aggregates of panel rows that the reports below share, by name."""
    figures = {
        "n_rows": F.count(F.lit(1)), "n_values": F.count(V), "n_missing": F.count_if(F.col(V).isNull()),
        "n_original": F.count_if(F.col(FLAG) == 0), "n_interpolated": F.count_if(F.col(FLAG) == 1),
        "n_missing_block": F.count_if(F.col(FLAG) == 2), "n_outlier": F.count_if(F.col(FLAG) == 3),
        "total_twh": F.coalesce(exact_sum(V), F.lit(0.0)),
        "first_year": F.min(period).cast("int"), "last_year": F.max(period).cast("int"),
        "latest_twh": F.max_by(F.col(V), F.col(period)), "latest_flag": F.max_by(F.col(FLAG), F.col(period)),
        "base_twh": F.max(F.when(F.col(period) == base_year, F.col(V))),
        "base_flag": F.max(F.when(F.col(period) == base_year, F.col(FLAG))),
    }
    for b in break_years:
        figures[f"mean_before_{b}"] = F.avg(F.when(F.col(period) < b, F.col(V)))
        figures[f"mean_after_{b}"] = F.avg(F.when(F.col(period) > b, F.col(V)))
    return figures


class PanelTotals:
    """All shared figures of a panel by entity, by period and by quality flag, from one pass over its rows.

    Reports that take a panel also take this, and then read no panel rows. The panel has one row per entity and period.
    """

    def __init__(self, panel: DataFrame, base_year: int = 2000, break_years: tuple[int, ...] = BREAK_YEARS,
                 entity: str = "country", period: str = "year"):
        self.keys, self.entity, self.period, self.n_columns = [entity, period, FLAG], entity, period, len(panel.columns)
        figures = panel_figures(base_year, break_years, period)
        self.rows = materialize(panel.groupingSets([[k] for k in self.keys], *self.keys).agg(
            F.grouping_id().alias("_keys_left_out"), *[c.alias(name) for name, c in figures.items()]))

    def by(self, key: str) -> DataFrame:
        """One row per value of one key, with all figures."""
        left_out = sum(1 << i for i, k in enumerate(reversed(self.keys)) if k != key)
        return self.rows.where(F.col("_keys_left_out") == left_out).drop("_keys_left_out", *[k for k in self.keys if k != key])


def _by(panel: DataFrame | PanelTotals, key: str, names: list[str], **settings) -> DataFrame:
    if isinstance(panel, PanelTotals):
        return panel.by(key)
    figures = panel_figures(**settings)
    return panel.groupBy(key).agg(*[figures[n].alias(n) for n in names])


def dataset_profile(raw: DataFrame, entity: str = "country", period: str = "year") -> DataFrame:
    """Rows, columns, distinct entities and period span of a table as given."""
    if isinstance(raw, PanelTotals):
        return raw.by(entity).agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"), F.lit(raw.n_columns).cast("int").alias("n_columns"),
                                  F.count(entity).alias("n_countries"), F.min("first_year").alias("first_year"),
                                  F.max("last_year").alias("last_year"))
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(raw.columns)).cast("int").alias("n_columns"),
        F.count_distinct(entity).alias("n_countries"),
        F.min(period).cast("int").alias("first_year"),
        F.max(period).cast("int").alias("last_year"))


def missing_report(panel: DataFrame, entity: str = "country") -> DataFrame:
    """Per entity: NULL values and missing-block rows, for entities with NULLs."""
    agg = _by(panel, entity, ["n_missing", "n_missing_block"])
    return agg.filter(F.col("n_missing") > 0).select(
        entity, F.col("n_missing").alias("missing_values"), F.col("n_missing_block").alias("missing_blocks"))


def missing_vs_interpolated(panel: DataFrame, k: int = 15, entity: str = "country") -> DataFrame:
    """The ``k`` entities with most NULL values, with their interpolated-row counts."""
    from panelworks.operators.rankings import top_k
    agg = _by(panel, entity, ["n_missing", "n_interpolated"]).filter(F.col("n_missing") > 0)
    top = top_k(agg, k, [F.col("n_missing").desc(), F.col(entity).asc()])
    return top.select(F.col("rank").cast("int"), entity, "n_missing", "n_interpolated")


def quality_summary(panel: DataFrame) -> DataFrame:
    """Rows and share of all rows per quality flag, with its label."""
    per_flag = _by(panel, FLAG, ["n_rows"]).withColumnRenamed(FLAG, "flag")
    total = per_flag.agg(F.sum("n_rows")).scalar()
    return per_flag.select(
        F.col("flag").cast("int"), quality_label("flag").alias("label"), "n_rows",
        (safe_ratio(F.col("n_rows").cast("double"), total) * 100).alias("pct"))


def completeness_by_year(panel: DataFrame, period: str = "year") -> DataFrame:
    """Per period: non-NULL values, flag-0 rows and their ratio in percent."""
    agg = _by(panel, period, ["n_values", "n_original"]).select(
        period, F.col("n_values").alias("total"), F.col("n_original").alias("original"))
    return agg.select(F.col(period).cast("int"), "total", "original",
                      (safe_ratio(F.col("original").cast("double"), F.col("total")) * 100).alias("pct_original"))


def quality_caveats(panel: DataFrame, population: DataFrame, pop_col: str = "population") -> DataFrame:
    """Table-wide interpolated and missing-block counts, and whether population exists."""
    has_pop = population.agg((F.count(pop_col) > 0).alias("h")).scalar()
    return panel.agg(F.count_if(F.col(FLAG) == 1).alias("n_interpolated"),
                     F.count_if(F.col(FLAG) == 2).alias("n_missing_block")
                     ).select("*", has_pop.alias("has_population"))


def growth_table(panel: DataFrame, base_year: int = 2000, entity: str = "country",
                 period: str = "year") -> DataFrame:
    """Compound growth from ``base_year`` to the table-wide latest period.

    Per entity with both ends non-NULL and a positive base value; empty when
    the latest period is the base.  ``unreliable`` is true when either end
    was interpolated (flag 1).
    """
    if isinstance(panel, PanelTotals):
        totals = panel.by(entity)
        latest = totals.agg(F.max("last_year")).scalar()
        g = totals.filter(F.col("last_year") == latest).select(
            entity, F.col("base_twh").alias("value_2000"), F.col("latest_twh").alias("value_latest"),
            F.col("base_flag").alias("_f0"), F.col("latest_flag").alias("_f1"))
    else:
        latest = panel.agg(F.max(period)).scalar()
        at_base = F.col(period) == F.lit(base_year)
        at_last = F.col(period) == latest
        g = panel.filter(at_base | at_last).groupBy(entity).agg(
            F.max(F.when(at_base, F.col(V))).alias("value_2000"),
            F.max(F.when(at_last, F.col(V))).alias("value_latest"),
            F.max(F.when(at_base, F.col(FLAG))).alias("_f0"),
            F.max(F.when(at_last, F.col(FLAG))).alias("_f1"))
    g = g.filter((F.col("value_2000") > 0) & F.col("value_latest").isNotNull() & (latest != F.lit(base_year)))
    span = (latest - F.lit(base_year))
    return g.select(
        entity, "value_2000", "value_latest",
        (F.col("value_latest") - F.col("value_2000")).alias("absolute_change"),
        compound_growth_pct(F.col("value_2000"), F.col("value_latest"), span).alias("growth_rate_pct"),
        ((F.coalesce(F.col("_f0"), F.lit(0)) == 1) | (F.coalesce(F.col("_f1"), F.lit(0)) == 1)).alias("unreliable"))


def yearly_totals(panel: DataFrame, period: str = "year") -> DataFrame:
    """Per period: sum of non-NULL values (0 when none) and how many there are."""
    return _by(panel, period, ["total_twh", "n_values"]).select(
        F.col(period).cast("int"), "total_twh", F.col("n_values").alias("n_countries"))


def yoy_growth(panel: DataFrame, period: str = "year") -> DataFrame:
    """Change of the all-entity total from the previous observed period, in percent.

    The window runs over the per-period aggregate, which has one row per
    period.
    """
    totals = yearly_totals(panel, period).select(period, "total_twh")
    prev = F.lag("total_twh").over(Window.orderBy(period))
    return totals.select(period, "total_twh",
                         (safe_ratio(F.col("total_twh") - prev, prev) * 100).alias("pct_change"))


def peak_year(panel: DataFrame, period: str = "year") -> DataFrame:
    """The period with the largest total, ties to the earliest."""
    return (yearly_totals(panel, period).orderBy(F.col("total_twh").desc(), F.col(period).asc())
            .limit(1).select(period, "total_twh"))


def regional_totals(panel: DataFrame, region: str = "region") -> DataFrame:
    """Latest-period sum per region with each region's share of the total."""
    snap = latest_snapshot(panel).filter(F.col(region).isNotNull())
    per = snap.groupBy(region).agg(F.coalesce(exact_sum(V), F.lit(0.0)).alias("total_twh"))
    grand = F.sum("total_twh").over(Window.partitionBy())
    return per.select(region, "total_twh", (safe_ratio(F.col("total_twh"), grand) * 100).alias("share_pct"))


def pivot_country_year(panel: DataFrame, k: int = 20, entity: str = "country",
                       period: str = "year") -> DataFrame:
    """Long-form entity-by-period matrix for the ``k`` largest latest-period entities."""
    from panelworks.operators.rankings import top_by_value
    top = top_by_value(latest_snapshot(panel, period), k, V, entity).select(entity)
    rows = panel.filter(F.col(V).isNotNull()).join(F.broadcast(top), entity, "left_semi")
    return rows.select(entity, F.col(period).cast("int"), F.col(V).alias("value"))


def pivot_country_region(joined_snapshot: DataFrame, entity: str = "country",
                         region: str = "region") -> DataFrame:
    """Mean per-capita value per (entity, region) of the joined latest snapshot."""
    rows = joined_snapshot.filter(F.col(region).isNotNull())
    agg = rows.groupBy(entity, region).agg(F.avg("energy_per_capita_twh").alias("mean_per_capita"))
    return agg.filter(F.col("mean_per_capita").isNotNull())


def regional_per_capita(joined_snapshot: DataFrame, region: str = "region") -> DataFrame:
    """Unweighted mean per-capita value per region of the joined latest snapshot."""
    rows = joined_snapshot.filter(F.col(region).isNotNull())
    agg = rows.groupBy(region).agg(F.avg("energy_per_capita_twh").alias("mean_per_capita"))
    return agg.filter(F.col("mean_per_capita").isNotNull())


CORRELATION_VARS = ["total_energy_twh", "energy_per_capita_twh", "population", "gdp"]


def correlation_matrix(df: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """Pearson correlation for every ordered pair of the present variables.

    Rows with any NULL among them are dropped first; a constant variable or
    fewer than two rows gives NULL.  One aggregate pass computes every pair.
    """
    variables = [v for v in (variables or CORRELATION_VARS) if v in df.columns]
    if len(variables) < 2:
        raise ValueError("correlation needs at least two numeric variables")
    rows = df.select(*[F.col(v).cast("double") for v in variables]).dropna()
    aggs = []
    for i, a in enumerate(variables):
        aggs.append(F.stddev_samp(a).alias(f"sd_{i}"))
        for j, b in enumerate(variables):
            if j >= i:
                aggs.append(F.covar_samp(a, b).alias(f"cv_{i}_{j}"))
    stats = rows.agg(*aggs)
    pairs = []
    for i, a in enumerate(variables):
        for j, b in enumerate(variables):
            lo, hi = min(i, j), max(i, j)
            r = F.try_divide(F.col(f"cv_{lo}_{hi}"), F.col(f"sd_{i}") * F.col(f"sd_{j}"))
            pairs.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), r.alias("r")))
    return stats.select(F.inline(F.array(*pairs)))


def value_histogram(snapshot: DataFrame, bins: int = 30, value: str = V) -> DataFrame:
    """Equal-width bins over the non-NULL range; all bins returned, or none without a value.

    Bin b spans [lo + (b-1)w, lo + bw) and the last bin also holds the
    maximum; a constant column is widened by 0.5 on each side.
    """
    vals = snapshot.filter(F.col(value).isNotNull())
    stats = vals.agg(F.min(value).alias("mn"), F.max(value).alias("mx"))
    lo_hi = stats.select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi")
    ).filter(F.col("lo").isNotNull())
    bounds = lo_hi.select(F.struct("lo", ((F.col("hi") - F.col("lo")) / bins).alias("w")).alias("b")).scalar()
    lo, w = bounds.getField("lo"), bounds.getField("w")
    binned = vals.select(F.least(F.floor((F.col(value) - lo) / w).cast("int") + 1, F.lit(bins)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n_rows"))
    all_bins = lo_hi.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = all_bins.join(F.broadcast(counts), "bin", "left")
    return out.select(F.col("bin").cast("int"),
                      (lo + (F.col("bin") - 1) * w).alias("lower"),
                      (lo + F.col("bin") * w).alias("upper"),
                      F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"))


def _box_from_quartiles(vals: DataFrame, q1: Column, med: Column, q3: Column, value: str) -> DataFrame:
    iqr = q3 - q1
    lo_lim, hi_lim = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    stats = vals.agg(
        F.avg(value).alias("mean"),
        F.min(F.when(F.col(value) >= lo_lim, F.col(value))).alias("lower_whisker"),
        F.max(F.when(F.col(value) <= hi_lim, F.col(value))).alias("upper_whisker"))
    whiskers = stats.select(F.struct("lower_whisker", "upper_whisker").alias("w")).scalar()
    beyond = vals.agg(F.count_if((F.col(value) < whiskers.getField("lower_whisker")) |
                                 (F.col(value) > whiskers.getField("upper_whisker"))).alias("n")).scalar()
    return stats.select(q1.alias("q1"), med.alias("median"), q3.alias("q3"), "mean",
                        "lower_whisker", "upper_whisker", beyond.cast("long").alias("n_beyond"))


def box_statistics(snapshot: DataFrame, value: str = V, exact: bool = True) -> DataFrame:
    """Quartiles, mean, whiskers (extreme values within 1.5 IQR) and points beyond.

    ``exact`` uses distributed exact selection for the quartiles; otherwise
    ``percentile_approx`` with rank error under 1% of n, kept in the plan.
    The values are checkpointed once since several passes read them.
    """
    vals = materialize(snapshot.filter(F.col(value).isNotNull()).select(F.col(value).cast("double").alias(value)))
    if exact:
        q1, med, q3 = exact_quantiles(vals, value, [0.25, 0.5, 0.75])
        cols = [F.lit(q1).cast("double"), F.lit(med).cast("double"), F.lit(q3).cast("double")]
    else:
        q = approx_quantiles(vals, value, [0.25, 0.5, 0.75]).scalar()
        cols = [F.element_at(q, 1), F.element_at(q, 2), F.element_at(q, 3)]
    return _box_from_quartiles(vals, *cols, value=value)


def structural_breaks(panel: DataFrame, break_years: tuple[int, ...] = BREAK_YEARS,
                      threshold_pct: float = 20.0, entity: str = "country",
                      period: str = "year") -> DataFrame:
    """Entities whose mean after a break period differs from the mean before.

    The break period itself is in neither mean.  Reported when both means
    exist, the earlier is positive and the change exceeds the threshold.
    """
    means = [f"mean_{side}_{b}" for b in break_years for side in ("before", "after")]
    g = _by(panel, entity, means, break_years=break_years, period=period)
    per_break = F.array(*[F.struct(F.lit(b).alias("break_year"), F.col(f"mean_before_{b}").alias("mean_before"),
                                   F.col(f"mean_after_{b}").alias("mean_after")) for b in break_years])
    rows = g.select(entity, F.inline(per_break))
    change = (F.col("mean_after") - F.col("mean_before")) / F.col("mean_before") * 100
    rows = rows.filter(F.col("mean_before").isNotNull() & F.col("mean_after").isNotNull()
                       & (F.col("mean_before") > 0))
    return (rows.select(entity, F.col("break_year").cast("int"), "mean_before", "mean_after",
                        change.alias("change_pct"))
            .filter(F.abs(F.col("change_pct")) > threshold_pct))


def country_profile(panel: DataFrame, base_year: int = 2000, entity: str = "country",
                    period: str = "year") -> DataFrame:
    """Per entity: span, row and flag counts, latest value and growth to its own last period."""
    g = _by(panel, entity, ["first_year", "last_year", "n_rows", "n_original", "n_interpolated", "n_missing_block", "n_outlier",
                            "latest_twh", "base_twh"], base_year=base_year, period=period)
    ok = (F.col("base_twh") > 0) & F.col("latest_twh").isNotNull() & (F.col("last_year") > base_year)
    growth = F.when(ok, compound_growth_pct(F.col("base_twh"), F.col("latest_twh"),
                                            F.col("last_year") - F.lit(base_year)))
    return g.select(entity, "first_year", "last_year", "n_rows", "n_original", "n_interpolated",
                    "n_missing_block", "n_outlier", "latest_twh", growth.alias("growth_pct"))


def compare_countries(panel: DataFrame, a: str | None = None, b: str | None = None,
                      entity: str = "country", period: str = "year") -> DataFrame:
    """Two entities side by side per period; by default the two largest latest-period ones."""
    from panelworks.operators.rankings import top_by_value
    if a is None or b is None:
        top2 = top_by_value(latest_snapshot(panel, period), 2, V, entity)
        ca = top2.filter(F.col("rank") == 1).select(entity).scalar() if a is None else F.lit(a)
        cb = top2.filter(F.col("rank") == 2).select(entity).scalar() if b is None else F.lit(b)
    else:
        ca, cb = F.lit(a), F.lit(b)
    rows = panel.filter((F.col(entity) == ca) | (F.col(entity) == cb))
    g = rows.groupBy(period).agg(F.max(F.when(F.col(entity) == ca, F.col(V))).alias("value_a"),
                                 F.max(F.when(F.col(entity) == cb, F.col(V))).alias("value_b"))
    return g.select(F.col(period).cast("int"), ca.alias("country_a"), "value_a",
                    cb.alias("country_b"), "value_b")


def completeness_matrix(panel: DataFrame, entity: str = "country", period: str = "year") -> DataFrame:
    """Every entity against every observed period with a missing-data score.

    The observed periods form a bounded array (periods are range-checked),
    so each entity row is expanded locally instead of cross-joining tables.
    """
    periods = panel.agg(F.sort_array(F.collect_set(period)).alias("p")).scalar()
    grid = panel.select(entity).distinct().select(entity, F.explode(periods).alias(period))
    cells = grid.join(panel.select(entity, period, V, FLAG), [entity, period], "left")
    absent = F.col(FLAG).isNull()
    score = (F.when(absent | F.col(V).isNull(), 1.0).when(F.col(FLAG) == 1, 0.5)
             .when(F.col(FLAG) == 2, 0.75).otherwise(0.0))
    status = (F.when(absent, "absent").when(F.col(FLAG) == 2, "missing_block")
              .when(F.col(V).isNull(), "missing").when(F.col(FLAG) == 1, "interpolated")
              .otherwise("original"))
    return cells.select(entity, F.col(period).cast("int"), score.alias("score"), status.alias("status"))


def interpolation_gap_lengths(panel: DataFrame, entity: str = "country", period: str = "year") -> DataFrame:
    """Count flag-1 rows by the length of the flag-0 gap around them.

    Both anchors use running frames (ascending and descending) rather than
    frames to the end of the partition.
    """
    orig_year = F.when(F.col(FLAG) == 0, F.col(period))
    up = Window.partitionBy(entity).orderBy(F.col(period).asc()).rowsBetween(Window.unboundedPreceding, -1)
    down = Window.partitionBy(entity).orderBy(F.col(period).desc()).rowsBetween(Window.unboundedPreceding, -1)
    rows = panel.select(entity, period, FLAG,
                        F.max(orig_year).over(up).alias("prev0"),
                        F.min(orig_year).over(down).alias("next0"))
    gaps = rows.filter((F.col(FLAG) == 1) & F.col("prev0").isNotNull() & F.col("next0").isNotNull())
    return (gaps.groupBy((F.col("next0") - F.col("prev0") - 1).cast("int").alias("gap_length"))
            .agg(F.count(F.lit(1)).alias("n_rows")))

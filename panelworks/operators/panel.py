"""The standard panel: one row per (entity, period) with a unified TWh value.

Raw energy tables carry several unit columns, padded names, out-of-range
periods and revised rows.  ``standard_panel`` turns them into one row per
key with the most recently loaded version, which every analytic operator
then reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.functions.text import strip_ws
from panelworks.operators.columns import standardize_columns, unify_coalesce

# Energy measures of the raw panel, in the order that decides which one
# supplies the value when several are reported.
ENERGY_MEASURES = [
    "primary_energy_consumption_ej",
    "primary_energy_consumption_mtoe",
    "energy_consumption_ktoe",
    "electricity_generation_twh",
]

VALUE = "total_energy_twh"
FLAG = "data_quality_flag"


def latest_per_key(df: DataFrame, keys: list[str], order: list, payload: list[str]) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order`` tuple.

    Written as a ``max`` over a struct so Spark combines rows map-side
    before the shuffle: a key repeated across a third of the table still
    reaches the reducer as one row per input partition.  ``order`` holds
    columns or expressions compared left to right; ``payload`` columns
    follow as final tie-breakers and are returned.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(p) for p in payload]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def standard_panel(raw: DataFrame, measures: list[str] | None = None, entity: str = "country",
                   period: str = "year", loaded_col: str = "loaded_at",
                   period_range: tuple[int, int] = (1900, 2100),
                   keep: tuple[str, ...] = ("region",)) -> DataFrame:
    """Clean raw rows into the standard panel.

    - names standardised; rows without entity or with a period outside
      ``period_range`` (inclusive) dropped;
    - entity stripped of outer white space, case kept;
    - ``total_energy_twh`` = first non-NULL, non-NaN converted measure;
    - ``data_quality_flag`` = supplied flag, NULL as 0;
    - per key, the row with the latest ``loaded_col`` wins; ties go to the
      larger value, NULL last.

    Output columns: entity, period, ``keep`` columns, ``total_energy_twh``,
    ``data_quality_flag`` and the winning ``loaded_col``.
    """
    df = standardize_columns(raw)
    measures = measures or [m for m in ENERGY_MEASURES if m in df.columns]
    lo, hi = period_range
    df = df.filter(F.col(entity).isNotNull() & F.col(period).between(lo, hi))
    df = unify_coalesce(df.withColumn(entity, strip_ws(entity)), measures, value_col=VALUE)
    flag = F.coalesce(F.col(FLAG).cast("int"), F.lit(0)) if FLAG in df.columns else F.lit(0)
    df = df.withColumn(FLAG, flag)
    keep = tuple(k for k in keep if k in df.columns)
    # Compared in this order, NULL being least. Columns that can't change the result would only make the sort larger.
    loaded = [loaded_col] if loaded_col in df.columns else []
    out = latest_per_key(df, [entity, period], [], [*loaded, VALUE, FLAG, *keep])
    return out.select(entity, period, *keep, VALUE, FLAG,
                      *([loaded_col] if loaded_col in df.columns else []))


def latest_snapshot(panel: DataFrame, period: str = "year") -> DataFrame:
    """Rows of the table-wide latest period; entities without it drop out.

    The latest period is a scalar in the plan, so the filter on it moves below the
    panel's own aggregation to the scan, and only that period's rows are shuffled.
    """
    return panel.filter(F.col(period) == panel.agg(F.max(period)).scalar())

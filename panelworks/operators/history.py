"""Every figure ever reported for an (entity, period) key, with the time span in which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelworks.functions.numbers import safe_ratio
from panelworks.functions.text import strip_ws
from panelworks.operators.columns import standardize_columns, unify_coalesce
from panelworks.operators.panel import ENERGY_MEASURES

V = "total_energy_twh"


def reported_versions(raw: DataFrame, entity: str = "country", period: str = "year", loaded_col: str = "loaded_at",
                      period_range: tuple[int, int] = (1900, 2100)) -> DataFrame:
    """One row per (entity, period, load time) with its value in TWh; of several rows, the larger value.

    Rows without an entity or with a period outside ``period_range`` are left out. Copies are
    combined before the shuffle.
    """
    df = standardize_columns(raw)
    df = df.filter(F.col(entity).isNotNull() & F.col(period).between(*period_range)).withColumn(entity, strip_ws(entity))
    valued = unify_coalesce(df, [m for m in ENERGY_MEASURES if m in df.columns], value_col=V)
    return larger_versions(valued, entity, period, loaded_col)


def larger_versions(versions: DataFrame, entity: str = "country", period: str = "year",
                    loaded_col: str = "loaded_at") -> DataFrame:
    """Versions with the same key and load time merged into the one with the larger value."""
    return versions.groupBy(entity, period, loaded_col).agg(F.max(V).alias(V))


def version_periods(versions: DataFrame, entity: str = "country", period: str = "year",
                    loaded_col: str = "loaded_at") -> DataFrame:
    """Number the versions of each key by load time and add ``valid_from``, ``valid_to`` and ``change_pct``.

    A version holds until the next one is loaded, the last without end. ``change_pct`` is the change from the
    version before, NULL if either value is missing or the earlier one is 0.
    """
    w = Window.partitionBy(entity, period).orderBy(loaded_col)
    numbered = versions.select(
        entity, F.col(period).cast("int"), F.row_number().over(w).alias("version"), F.col(loaded_col).alias("valid_from"),
        F.lead(loaded_col).over(w).alias("valid_to"), V, F.lag(V).over(w).alias("_before"))
    change = (safe_ratio(V, "_before") - 1) * 100
    return numbered.withColumn("change_pct", F.round(change, 4)).drop("_before")

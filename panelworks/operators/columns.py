"""Header standardisation, measure selection and unit unification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from panelworks.functions.names import final_names, standard_name
from panelworks.functions.units import (NON_MEASURES, TWH_PER_UNIT, clean_double, factor_for,
                                        infer_unit_from_max, unit_from_name)

VALUE = "total_energy_twh"


def standardize_columns(df: DataFrame, aliases: bool = False) -> DataFrame:
    """Rename every column to its standard name (optionally aliased).

    Raises when two columns would end up with the same name.
    """
    names = final_names(df.columns) if aliases else [standard_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        dupes = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"standardised column names collide: {dupes}")
    return df.toDF(*names)


def alias_columns(df: DataFrame) -> DataFrame:
    """Apply the canonical aliases to already standardised names."""
    return df.toDF(*final_names(df.columns))


def header_mapping(df: DataFrame, table_name: str) -> list[tuple[str, int, str, str]]:
    """(table, position, raw name, final name) for each column of ``df``."""
    finals = final_names(df.columns)
    return [(table_name, i + 1, raw, fin) for i, (raw, fin) in enumerate(zip(df.columns, finals))]


def measure_columns(df: DataFrame, exclude: tuple[str, ...] = NON_MEASURES) -> list[str]:
    """Numeric columns treated as energy measures, in column order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def unify_coalesce(df: DataFrame, measures: list[str] | None = None,
                   units: dict[str, str] | None = None, value_col: str = VALUE,
                   unit_col: str | None = None, factors: dict[str, float] | None = None) -> DataFrame:
    """Total energy in TWh as the first converted measure that is set.

    Each measure is converted by its explicit unit or the unit in its name;
    NaN counts as missing; measures are never summed.  ``unit_col`` optionally
    names the unit that supplied the value.
    """
    measures = measures if measures is not None else measure_columns(df)
    if not measures:
        raise ValueError("no energy measure columns found")
    units = units or {}
    converted, chosen = [], []
    for m in measures:
        unit = units.get(m) or unit_from_name(m)
        conv = clean_double(m) * F.lit(factor_for(unit, factors))
        converted.append(conv)
        chosen.append((conv, unit or "twh"))
    out = df.withColumn(value_col, F.coalesce(*converted))
    if unit_col:
        expr = None
        for conv, unit in chosen:
            expr = (F.when(conv.isNotNull(), F.lit(unit)) if expr is None
                    else expr.when(conv.isNotNull(), F.lit(unit)))
        out = out.withColumn(unit_col, expr)
    return out


def unify_priority(df: DataFrame, value_col: str = VALUE) -> DataFrame:
    """Total energy chosen per table: primary_energy, else electricity, else coalesce.

    The choice is made once from the schema, so a NULL does not fall through
    to another column.
    """
    cols = set(df.columns)
    if "primary_energy" in cols:
        return df.withColumn(value_col, clean_double("primary_energy") *
                             F.lit(factor_for(unit_from_name("primary_energy"))))
    if "electricity_generation" in cols:
        return df.withColumn(value_col, clean_double("electricity_generation"))
    return unify_coalesce(df, value_col=value_col)


def inferred_units(df: DataFrame, exclude: tuple[str, ...] = NON_MEASURES) -> DataFrame:
    """Guess the unit of each measure whose name carries none, from its maximum.

    One aggregate pass computes all maxima; the guess is applied to the
    one-row result.
    """
    spark = df.sparkSession
    cols = [c for c in measure_columns(df, exclude) if unit_from_name(c) is None]
    schema = "column_name string, max_value double, inferred_unit string, factor double"
    if not cols:
        return spark.createDataFrame([], schema)
    maxima = df.agg(*[F.max(clean_double(c)).alias(c) for c in cols])
    rows = maxima.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("max_value")) for c in cols])))
    unit = (F.when((F.col("max_value") > 1000) & (F.col("max_value") < 10000), F.lit("ej"))
            .when((F.col("max_value") > 10) & (F.col("max_value") < 1000), F.lit("mtoe"))
            .otherwise(F.lit("twh")))
    factor = F.element_at(F.create_map(*[x for u, f in TWH_PER_UNIT.items()
                                          for x in (F.lit(u), F.lit(f))]), unit)
    return rows.select("column_name", "max_value", unit.alias("inferred_unit"), factor.alias("factor"))


def apply_inferred_units(df: DataFrame, exclude: tuple[str, ...] = NON_MEASURES) -> DataFrame:
    """Convert unit-less measures by the unit guessed from their maxima.

    Runs one small aggregate job to find the maxima; the result is folded
    into the plan as constants.
    """
    cols = [c for c in measure_columns(df, exclude) if unit_from_name(c) is None]
    if not cols:
        return df
    row = df.agg(*[F.max(clean_double(c)).alias(c) for c in cols]).first()
    return df.withColumns({c: clean_double(c) * F.lit(TWH_PER_UNIT[infer_unit_from_max(row[c])])
                           for c in cols})


def quality_label(flag: str = "data_quality_flag") -> "F.Column":
    """Readable label of a quality flag code; unknown codes print as flag_N."""
    c = F.col(flag)
    return (F.when(c == 0, "original").when(c == 1, "interpolated")
            .when(c == 2, "flagged_missing_block").when(c == 3, "removed_outlier")
            .when(c == 4, "invalid_unit").when(c == 5, "schema_violation")
            .otherwise(F.concat(F.lit("flag_"), c.cast("string"))))

"""Lookups: population and GDP ratios, name corrections and territory codes.

Lookup tables are joined with ordinary equi-joins; Spark broadcasts them
when its size estimate allows and falls back to a sort-merge join
otherwise, so no lookup is assumed to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.functions.numbers import safe_ratio
from panelworks.functions.text import strip_ws
from panelworks.functions.units import clean_double
from panelworks.operators.columns import standardize_columns
from panelworks.operators.panel import latest_per_key

V = "total_energy_twh"


def population_table(raw: DataFrame) -> DataFrame:
    """Population lookup with standard headers: country, year, population (millions)."""
    df = standardize_columns(raw)
    if not {"country", "year", "population"} <= set(df.columns):
        raise ValueError("population table needs country, year and population columns")
    return df.select("country", F.col("year").cast("int"), clean_double("population").alias("population"))


def gdp_table(raw: DataFrame) -> DataFrame:
    """GDP lookup with standard headers; currency and unit type kept when present."""
    df = standardize_columns(raw)
    if not {"country", "year", "gdp"} <= set(df.columns):
        raise ValueError("GDP table needs country, year and gdp columns")
    extra = [c for c in ("currency", "unit_type") if c in df.columns]
    return df.select("country", F.col("year").cast("int"), clean_double("gdp").alias("gdp"), *extra)


def join_population(panel: DataFrame, population: DataFrame, keys: tuple[str, ...] = ("country", "year")) -> DataFrame:
    """Left join on exact keys; repeated lookup keys multiply rows."""
    return panel.join(population.select(*keys, "population"), list(keys), "left")


def join_gdp(panel: DataFrame, gdp: DataFrame, keys: tuple[str, ...] = ("country", "year")) -> DataFrame:
    """Left join of ``gdp`` on exact keys; repeated lookup keys multiply rows."""
    return panel.join(gdp.select(*keys, "gdp"), list(keys), "left")


def per_capita(df: DataFrame, value: str = V) -> DataFrame:
    """``energy_per_capita_twh`` = value / population (TWh per million people).

    NULL when either side is NULL or the population is 0.
    """
    return df.withColumn("energy_per_capita_twh", safe_ratio(value, "population"))


def energy_intensity(df: DataFrame, value: str = V) -> DataFrame:
    """``energy_intensity_twh_per_gdp`` = value / gdp; NULL for NULL or zero GDP."""
    return df.withColumn("energy_intensity_twh_per_gdp", safe_ratio(value, "gdp"))


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """One correction per ``original``: latest ``added_at``, ties to the larger id."""
    if not {"original", "normalized"} <= set(corrections.columns):
        return corrections.sparkSession.createDataFrame([], "original string, normalized string")
    order = [F.col(c) for c in ("added_at", "mapping_id") if c in corrections.columns]
    return latest_per_key(corrections.filter(F.col("original").isNotNull()), ["original"],
                          order, ["normalized"])


def map_country_names(df: DataFrame, corrections: DataFrame, entity: str = "country",
                      out_col: str | None = None) -> DataFrame:
    """Replace names found in the corrections table by exact match.

    No match, or a NULL correction, keeps the name.  A table without
    ``original`` and ``normalized`` columns changes nothing.
    """
    fixes = latest_corrections(corrections)
    joined = df.join(fixes, F.col(entity) == F.col("original"), "left")
    mapped = F.coalesce(F.col("normalized"), F.col(entity))
    return joined.withColumn(out_col or entity, mapped).drop("original", "normalized")


def name_corrections_applied(raw: DataFrame, corrections: DataFrame, entity: str = "country") -> DataFrame:
    """Per distinct raw name: its corrected form and whether it changed."""
    names = raw.select(entity).where(F.col(entity).isNotNull()).distinct()
    mapped = map_country_names(names, corrections, entity, out_col="corrected")
    return mapped.select(entity, "corrected",
                         (~F.col("corrected").eqNullSafe(F.col(entity))).alias("changed"))


def _code_candidates(codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    exact = codes.groupBy(F.col("name").alias("_ename")).agg(F.min("iso_code").alias("_eiso"))
    folded = codes.groupBy(F.lower("name").alias("_lname")).agg(
        F.min(F.struct("iso_code", "name")).alias("_c"))
    folded = folded.select("_lname", F.col("_c.iso_code").alias("_liso"), F.col("_c.name").alias("_lmatch"))
    return exact, folded


def attach_iso_codes(df: DataFrame, codes: DataFrame, entity: str = "country") -> DataFrame:
    """Adds ``country_normalized`` and nullable ``iso_code``.

    The name is stripped of outer white space; an exact match wins (smallest
    code among several), else the first case-insensitive one (smallest code,
    then name).  Unicode forms are not unified.
    """
    exact, folded = _code_candidates(codes)
    s = strip_ws(entity)
    out = df.withColumn("_s", s)
    out = out.join(exact, F.col("_s") == F.col("_ename"), "left")
    out = out.join(folded, F.lower(F.col("_s")) == F.col("_lname"), "left")
    return (out.withColumn("country_normalized", F.coalesce("_ename", "_lmatch", "_s"))
               .withColumn("iso_code", F.coalesce("_eiso", "_liso"))
               .drop("_s", "_ename", "_eiso", "_lname", "_liso", "_lmatch"))


def iso_lookup(raw: DataFrame, codes: DataFrame, entity: str = "country") -> DataFrame:
    """Territory code for each distinct raw name."""
    names = raw.select(entity).where(F.col(entity).isNotNull()).distinct()
    return attach_iso_codes(names, codes, entity).select(entity, "country_normalized", "iso_code")


def unmapped_countries(raw: DataFrame, codes: DataFrame, entity: str = "country") -> DataFrame:
    """Stripped names with no territory code, exactly or ignoring case, with row counts."""
    names = (raw.where(F.col(entity).isNotNull()).groupBy(strip_ws(entity).alias("name"))
             .agg(F.count(F.lit(1)).alias("n_rows")))
    known = codes.select(F.lower("name").alias("_lname")).distinct()
    return names.join(known, F.lower(F.col("name")) == F.col("_lname"), "left_anti")

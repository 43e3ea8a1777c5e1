"""Two suppliers' figures side by side, one row per territory code and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.functions.numbers import safe_ratio
from panelworks.functions.units import clean_double
from panelworks.operators.columns import standardize_columns, unify_coalesce
from panelworks.operators.enrich import attach_iso_codes, map_country_names, unmapped_countries
from panelworks.operators.panel import ENERGY_MEASURES


def _coded(figures: DataFrame, corrections: DataFrame, codes: DataFrame) -> DataFrame:
    named = attach_iso_codes(map_country_names(figures, corrections), codes)
    return named.filter(F.col("iso_code").isNotNull())


def territory_panel(main: DataFrame, supplement: DataFrame, corrections: DataFrame, codes: DataFrame,
                    period_range: tuple[int, int] = (1900, 2100)) -> DataFrame:
    """The main supplier's latest figure and the supplement's mean for every territory code and year of either.

    ``total_energy_twh`` is the main figure, the other where that is missing; ``difference_pct``
    tells how far the supplement lies above the main figure. Figures are combined by reported name
    before the names are looked up, so a name that holds much of a table meets the lookups as one
    row per year.
    """
    main, supplement = standardize_columns(main), standardize_columns(supplement)
    valued = unify_coalesce(main.filter(F.col("year").between(*period_range)),
                            [m for m in ENERGY_MEASURES if m in main.columns], value_col="_v")
    newest = F.max(F.when(F.col("_v").isNotNull(), F.struct("loaded_at", "_v")))
    ours = (_coded(valued.groupBy("country", "year").agg(newest.alias("_best")), corrections, codes)
            .groupBy("iso_code", "year").agg(F.max("_best").alias("_best"))
            .select("iso_code", "year", F.col("_best._v").alias("main_twh")))
    other = supplement.filter(F.col("year").between(*period_range)).withColumn("_v", clean_double("total_energy"))
    theirs = (_coded(other.groupBy("country", "year").agg(F.sum("_v").alias("_sum"), F.count("_v").alias("_count")), corrections, codes)
              .groupBy("iso_code", "year").agg(safe_ratio(F.sum("_sum"), F.sum("_count")).alias("supplement_twh")))
    difference = (safe_ratio("supplement_twh", "main_twh") - 1) * 100
    return ours.join(theirs, ["iso_code", "year"], "full").select(
        "iso_code", F.col("year").cast("int"), "main_twh", "supplement_twh",
        F.coalesce("main_twh", "supplement_twh").alias("total_energy_twh"), F.round(difference, 4).alias("difference_pct"))


def names_without_code(main: DataFrame, supplement: DataFrame, corrections: DataFrame, codes: DataFrame) -> DataFrame:
    """Corrected names of either supplier that have no territory code, with their row counts."""
    names = standardize_columns(main).select("country").unionAll(standardize_columns(supplement).select("country"))
    return unmapped_countries(map_country_names(names, corrections), codes)

"""Jobs on headers, units, suppliers and country names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators import columns, enrich
from panelworks.operators.panel import ENERGY_MEASURES
from panelworks.sources.tables import read_table

_STRIP = r"regexp_replace(country, '^\s+|\s+$', '', 'g')"

HEADER_TABLES = ("energy_raw", "energy_supplement", "population_raw", "gdp_raw")


def standardize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised and aliased name of every column of the energy and lookup tables.

    Names come from the table schemas; no rows are read.
    """
    rows = []
    for t in HEADER_TABLES:
        rows += columns.header_mapping(read_table(spark, tables_dir, t), t)
    return spark.createDataFrame(rows, "table_name string, position int, raw_name string, final_name string")


def unified_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw row, total TWh from the first reported measure and its unit."""
    raw = read_table(spark, tables_dir, "energy_raw")
    df = columns.unify_coalesce(columns.standardize_columns(raw), ENERGY_MEASURES, unit_col="source_unit")
    return df.select("country", "year", "loaded_at", "source_unit", "total_energy_twh")


UNIFIED_ENERGY_SQL = """
WITH c AS (SELECT country, year, loaded_at,
                  CASE WHEN NOT isnan(primary_energy_consumption_ej) THEN primary_energy_consumption_ej * 277.778 END AS a,
                  CASE WHEN NOT isnan(primary_energy_consumption_mtoe) THEN primary_energy_consumption_mtoe * 11.63 END AS b,
                  CASE WHEN NOT isnan(energy_consumption_ktoe) THEN energy_consumption_ktoe * 0.01163 END AS c,
                  CASE WHEN NOT isnan(electricity_generation_twh) THEN electricity_generation_twh * 1.0 END AS d
           FROM energy_raw)
SELECT country, year, loaded_at,
       CASE WHEN a IS NOT NULL THEN 'ej' WHEN b IS NOT NULL THEN 'mtoe' WHEN c IS NOT NULL THEN 'ktoe'
            WHEN d IS NOT NULL THEN 'twh' END AS source_unit,
       coalesce(a, b, c, d) AS total_energy_twh
FROM c
"""


def unified_energy_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier total energy chosen by column priority, per table."""
    sup = columns.standardize_columns(read_table(spark, tables_dir, "energy_supplement"), aliases=True)
    return columns.unify_priority(sup).select("country", "year", "total_energy_twh")


UNIFIED_ENERGY_PRIORITY_SQL = """
SELECT country, year, CASE WHEN isnan(total_energy) THEN NULL ELSE total_energy END AS total_energy_twh
FROM energy_supplement
"""


def inferred_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit guessed from the maximum of each supplier measure without a unit in its name."""
    sup = columns.standardize_columns(read_table(spark, tables_dir, "energy_supplement"))
    return columns.inferred_units(sup)


INFERRED_UNITS_SQL = """
WITH m AS (SELECT 'total_energy' AS column_name, max(CASE WHEN isnan(total_energy) THEN NULL ELSE total_energy END) AS max_value
           FROM energy_supplement
           UNION ALL
           SELECT 'electricity', max(CASE WHEN isnan(electricity) THEN NULL ELSE electricity END) FROM energy_supplement)
SELECT column_name, max_value,
       CASE WHEN max_value > 1000 AND max_value < 10000 THEN 'ej'
            WHEN max_value > 10 AND max_value < 1000 THEN 'mtoe' ELSE 'twh' END AS inferred_unit,
       CAST(CASE WHEN max_value > 1000 AND max_value < 10000 THEN 277.778
            WHEN max_value > 10 AND max_value < 1000 THEN 11.63 ELSE 1.0 END AS DOUBLE) AS factor
FROM m
"""


def union_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both suppliers' rows appended by standard column name."""
    raw = columns.standardize_columns(read_table(spark, tables_dir, "energy_raw"), aliases=True)
    sup = columns.standardize_columns(read_table(spark, tables_dir, "energy_supplement"), aliases=True)
    both = (raw.withColumn("supplier", F.lit("energy_raw"))
            .unionByName(sup.withColumn("supplier", F.lit("energy_supplement")), allowMissingColumns=True))
    return both.select("supplier", *[c for c in both.columns if c != "supplier"])


UNION_SUPPLIERS_SQL = """
SELECT 'energy_raw' AS supplier, country, year, region, primary_energy_consumption_ej,
       primary_energy_consumption_mtoe, energy_consumption_ktoe, electricity_generation_twh, data_quality_flag,
       source_file, loaded_at, CAST(NULL AS DOUBLE) AS primary_energy, CAST(NULL AS DOUBLE) AS electricity_generation,
       CAST(NULL AS VARCHAR) AS source, CAST(NULL AS VARCHAR) AS note
FROM energy_raw
UNION ALL
SELECT 'energy_supplement', country, year, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       total_energy, electricity, source, note
FROM energy_supplement
"""


def name_corrections_applied(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw country names replaced by the hand-kept corrections, exact match."""
    return enrich.name_corrections_applied(read_table(spark, tables_dir, "energy_raw"),
                                           read_table(spark, tables_dir, "name_corrections"))


NAME_CORRECTIONS_APPLIED_SQL = """
WITH n AS (SELECT DISTINCT country FROM energy_raw WHERE country IS NOT NULL),
c AS (SELECT original, normalized FROM name_corrections
      QUALIFY row_number() OVER (PARTITION BY original ORDER BY added_at DESC, mapping_id DESC) = 1)
SELECT n.country, coalesce(c.normalized, n.country) AS corrected, coalesce(c.normalized, n.country) <> n.country AS changed
FROM n LEFT JOIN c ON c.original = n.country
"""


def iso_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territory code of each raw country name, exact match first, then ignoring case."""
    return enrich.iso_lookup(read_table(spark, tables_dir, "energy_raw"),
                             read_table(spark, tables_dir, "territory_codes"))


ISO_LOOKUP_SQL = rf"""
WITH n AS (SELECT DISTINCT country FROM energy_raw WHERE country IS NOT NULL),
s AS (SELECT country, {_STRIP} AS s FROM n),
e AS (SELECT name, min(iso_code) AS iso FROM territory_codes GROUP BY name),
l AS (SELECT lower(name) AS lname, min(struct_pack(i := iso_code, n := name)) AS m FROM territory_codes GROUP BY lower(name))
SELECT s.country, coalesce(e.name, l.m.n, s.s) AS country_normalized, coalesce(e.iso, l.m.i) AS iso_code
FROM s LEFT JOIN e ON e.name = s.s LEFT JOIN l ON l.lname = lower(s.s)
"""


def unmapped_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped names without a territory code, with their row counts."""
    return enrich.unmapped_countries(read_table(spark, tables_dir, "energy_raw"),
                                     read_table(spark, tables_dir, "territory_codes"))


UNMAPPED_COUNTRIES_SQL = rf"""
SELECT {_STRIP} AS name, CAST(count(*) AS BIGINT) AS n_rows FROM energy_raw WHERE country IS NOT NULL
GROUP BY {_STRIP} HAVING lower({_STRIP}) NOT IN (SELECT lower(name) FROM territory_codes)
"""

"""Integrity jobs over the raw tables: schema gate, duplicates, GDP rules, fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators import integrity, validate
from panelworks.sources.tables import read_table

_STRIP = r"regexp_replace(country, '^\s+|\s+$', '', 'g')"


def schema_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema gate findings over the raw energy table."""
    return validate.schema_findings(read_table(spark, tables_dir, "energy_raw"))


SCHEMA_FINDINGS_SQL = rf"""
WITH f AS (
  SELECT 'year_range' AS "check", 'warning' AS severity, 'year' AS subject,
         count(*) FILTER (WHERE year IS NOT NULL AND year NOT BETWEEN 1900 AND 2100) AS n FROM energy_raw
  UNION ALL SELECT 'required_null', 'error', 'country', count(*) FILTER (WHERE country IS NULL) FROM energy_raw
  UNION ALL SELECT 'required_null', 'error', 'year', count(*) FILTER (WHERE year IS NULL) FROM energy_raw
  UNION ALL SELECT 'duplicate_keys', 'error', 'country,year',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM energy_raw
          WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY {_STRIP}, year HAVING count(*) > 1)))
SELECT "check", severity, subject, CAST(n AS BIGINT) AS n_rows,
       NOT bool_or(severity = 'error') OVER () AS valid
FROM f WHERE n > 0
"""


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each repeated country-year key with its rows and distinct versions."""
    return validate.duplicate_keys(read_table(spark, tables_dir, "energy_raw"))


DUPLICATE_KEYS_SQL = rf"""
WITH d AS (SELECT *, count(*) AS copies FROM energy_raw GROUP BY ALL)
SELECT {_STRIP} AS country, CAST(year AS INT) AS year, CAST(sum(copies) AS BIGINT) AS n_rows,
       CAST(count(*) AS BIGINT) AS n_distinct
FROM d WHERE country IS NOT NULL AND year IS NOT NULL
GROUP BY {_STRIP}, year HAVING sum(copies) > 1
"""


def gdp_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GDP checks: negative, missing and large values, unknown currencies and unit types."""
    return validate.gdp_findings(read_table(spark, tables_dir, "gdp_raw")).select("check", "severity", "n_rows")


GDP_FINDINGS_SQL = """
SELECT 'negative_gdp' AS "check", 'error' AS severity, CAST(count(*) FILTER (WHERE gdp < 0) AS BIGINT) AS n_rows
FROM gdp_raw
UNION ALL SELECT 'null_gdp', 'warning', CAST(count(*) FILTER (WHERE gdp IS NULL OR isnan(gdp)) AS BIGINT) FROM gdp_raw
UNION ALL SELECT 'large_gdp', 'warning', CAST(count(*) FILTER (WHERE gdp > 100000) AS BIGINT) FROM gdp_raw
UNION ALL SELECT 'unknown_currency', 'warning', CAST(count(*) FILTER (
    WHERE NOT coalesce(currency IN ('USD', 'EUR', 'GBP', 'JPY', 'CNY', 'INR'), false)) AS BIGINT) FROM gdp_raw
UNION ALL SELECT 'unknown_unit_type', 'warning', CAST(count(*) FILTER (
    WHERE NOT coalesce(unit_type IN ('nominal', 'real', 'ppp', 'constant'), false)) AS BIGINT) FROM gdp_raw
"""


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw energy table with rows equal in every column kept once."""
    return validate.drop_exact_duplicates(read_table(spark, tables_dir, "energy_raw"))


EXACT_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM energy_raw"


def row_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after removing exact duplicates."""
    raw = read_table(spark, tables_dir, "energy_raw")
    return validate.row_count_reconciliation(raw, validate.drop_exact_duplicates(raw))


ROW_COUNT_RECONCILIATION_SQL = """
SELECT 'remove_duplicates' AS operation, CAST(b AS BIGINT) AS rows_before, CAST(a AS BIGINT) AS rows_after,
       CAST(b - a AS BIGINT) AS difference
FROM (SELECT (SELECT count(*) FROM energy_raw) AS b, (SELECT count(*) FROM (SELECT DISTINCT * FROM energy_raw)) AS a)
"""

FINGERPRINTED_TABLES = ("energy_raw", "population_raw", "gdp_raw")


def table_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-independent fingerprint of each input table."""
    parts = [integrity.fingerprint(read_table(spark, tables_dir, t), t) for t in FINGERPRINTED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def verify_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the raw table's fingerprint equals that of its duplicate-free copy."""
    raw = read_table(spark, tables_dir, "energy_raw")
    deduped = raw.dropDuplicates()
    expected = integrity.fingerprint(deduped, "energy_raw").select("fingerprint").scalar()
    return integrity.verify_fingerprint(raw, expected)


VERIFY_FINGERPRINT_SQL = """
SELECT (SELECT count(*) FROM energy_raw) = (SELECT count(*) FROM (SELECT DISTINCT * FROM energy_raw)) AS matches
"""

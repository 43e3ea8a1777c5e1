"""End-to-end cleaning pipelines and the analytics suite.

Quick pipeline: standard panel, missing blocks, fixed-ceiling outliers
reported and masked, positional fill, outliers dropped, population and GDP
ratios, summary reports.

Audited pipeline: schema gate, exact duplicates counted, hand-kept name
corrections, revisions resolved, fingerprint, per-country MAD outliers masked (rows kept),
gap-limited fill, per-capita ratio, territory codes, findings and an audit
log of every step's row count.

Both share one exchange on the entity for all per-country windows and cut
lineage (``materialize``) where several reports read the same panel.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators import (analytics, documents, enrich, integrity, interpolate, outliers, rankings,
                                  validate)
from panelworks.operators.columns import apply_inferred_units, standardize_columns
from panelworks.operators.panel import latest_snapshot, standard_panel
from panelworks.plans.panel_sql import PANEL_SQL
from panelworks.session import materialize, run_folder, stored
from panelworks.sinks.reports import write_cleaned, write_reports
from panelworks.sources.tables import read_table

V = "total_energy_twh"
FLAG = "data_quality_flag"
TABLES_AT_ONCE = 4


@dataclass
class Settings:
    """Pipeline settings with their defaults."""
    outlier_method: str = "mad"
    fixed_ceiling: float = 50000.0
    mad_k: float = 3.0
    iqr_k: float = 1.5
    z_threshold: float = 3.0
    max_gap: int = 3
    min_years: int = 2
    period_range: tuple[int, int] = (1900, 2100)
    base_year: int = 2000
    break_years: tuple[int, ...] = (2008, 2020)
    jump_pct: float = 50.0
    break_pct: float = 20.0
    plausible_max: float = 250000.0
    missing_population: str = "warn"
    # Schema errors that cleaning settles: revisions are resolved and rows without a key set aside.
    resolved_checks: tuple[str, ...] = ("duplicate_keys", "required_null")
    extra: dict = field(default_factory=dict)


# --- quick pipeline --------------------------------------------------------------

def quick_clean(raw: DataFrame, population: DataFrame | None, gdp: DataFrame | None,
                settings: Settings | None = None) -> tuple[DataFrame, DataFrame]:
    """Raw panel to cleaned TWh panel; returns (cleaned, outlier report).

    Measures whose name carries no unit are converted by the unit guessed from their largest value. Order
    matters: missing blocks are judged before masking, masked
    outliers hold their position in the positional fill but are not anchors,
    and they are dropped only after the fill.
    """
    s = settings or Settings()
    panel = standard_panel(apply_inferred_units(standardize_columns(raw)), period_range=s.period_range)
    blocks = interpolate.flag_missing_blocks(panel)
    report = outliers.outlier_report(blocks, ceiling=s.fixed_ceiling)
    masked = outliers.mask_outliers(outliers.with_fixed(blocks, ceiling=s.fixed_ceiling), keep_original=None)
    filled = interpolate.interpolate_positional(masked)
    cleaned = outliers.drop_outliers(filled).drop("is_outlier", "is_missing_block")
    if population is not None:
        cleaned = enrich.per_capita(enrich.join_population(cleaned, population))
    elif s.missing_population == "error":
        raise ValueError("no population table given")
    if gdp is not None:
        cleaned = enrich.energy_intensity(enrich.join_gdp(cleaned, gdp))
    return cleaned, report


def quick_cleaning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned TWh panel of the quick pipeline."""
    cleaned, _ = quick_clean(read_table(spark, tables_dir, "energy_raw"),
                             enrich.population_table(read_table(spark, tables_dir, "population_raw")),
                             enrich.gdp_table(read_table(spark, tables_dir, "gdp_raw")))
    return cleaned


def run_quick_cleaning(spark: SparkSession, tables_dir: str, out_dir: str,
                       settings: Settings | None = None) -> dict[str, str]:
    """Write the cleaned panel, in key order, and its summary reports; of empty ones only the top and outlier reports."""
    s = settings or Settings()
    cleaned, report = quick_clean(read_table(spark, tables_dir, "energy_raw"),
                                  enrich.population_table(read_table(spark, tables_dir, "population_raw")),
                                  enrich.gdp_table(read_table(spark, tables_dir, "gdp_raw")), s)
    cleaned = materialize(cleaned)
    written = {"cleaned": write_cleaned(cleaned, f"{out_dir.rstrip('/')}/cleaned")}
    return written | write_reports({
        "outlier_report": report,
        "top_consumers": rankings.top_consumers(cleaned),
        "growth_rates": analytics.growth_table(cleaned, s.base_year),
        "missing_report": analytics.missing_report(cleaned),
        "quality_summary": analytics.quality_summary(cleaned),
    }, out_dir, fmt="parquet")


# --- audited pipeline ------------------------------------------------------------

@dataclass
class AuditedRun:
    """Everything one audited run produces."""
    panel: DataFrame
    findings: DataFrame
    audit_log: DataFrame
    fingerprint: DataFrame


def audited_clean(raw: DataFrame, corrections: DataFrame | None, codes: DataFrame | None,
                  population: DataFrame | None, gdp_raw: DataFrame | None,
                  settings: Settings | None = None, run_id: str | None = None,
                  gate: bool = True, raw_findings: DataFrame | None = None) -> AuditedRun:
    """Raw panel to audited panel with findings and an audit log.

    The schema gate runs on the raw table before anything is cleaned.  It stops
    the job on every error that cleaning does not settle; ``resolved_checks``
    in the settings names those that it does. ``raw_findings`` are the raw table's schema findings, if
    they are known already. Exact duplicates are counted on their own; the standard panel collapses them.
    """
    s = settings or Settings()
    spark = raw.sparkSession
    run_id = run_id or uuid.uuid4().hex[:12]
    if raw_findings is None:
        raw_findings = materialize(validate.schema_findings(raw, period_range=s.period_range))
    if gate:
        validate.schema_gate(raw_findings, s.resolved_checks)
    named = standardize_columns(raw)
    if corrections is not None:
        named = enrich.map_country_names(named, corrections)
    panel = materialize(standard_panel(named, period_range=s.period_range))
    fp = integrity.fingerprint(panel, "panel")
    flagged = outliers.detect(panel, s.outlier_method, "country", mad_k=s.mad_k,
                              k=s.mad_k if s.outlier_method == "mad" else s.iqr_k, t=s.z_threshold,
                              ceiling=s.fixed_ceiling)
    filled = materialize(interpolate.interpolate_gap_limited(
        outliers.mask_outliers(flagged), max_gap=s.max_gap, min_rows=s.min_years, skip_flags=(3,))
        .select("country", "year", "region", "original_twh", V, FLAG, "is_outlier"))
    out = filled.drop("is_outlier")
    if population is not None:
        out = enrich.per_capita(enrich.join_population(out, population))
    if codes is not None:
        out = enrich.attach_iso_codes(out, codes)
    duplicates = validate.duplicate_counts(raw)
    findings = [raw_findings.drop("valid"),
                duplicates.select(
                    F.lit("exact_duplicates").alias("check"), F.lit("info").alias("severity"),
                    F.lit("all columns").alias("subject"), F.col("difference").alias("n_rows")),
                validate.continuity_gaps(panel, s.max_gap).agg(
                    F.count_if("is_large").alias("n")).select(
                    F.lit("large_gap").alias("check"), F.lit("warning").alias("severity"),
                    F.lit("country,year").alias("subject"), F.col("n").alias("n_rows")),
                validate.large_changes(panel, s.jump_pct).agg(F.count(F.lit(1)).alias("n")).select(
                    F.lit("large_change").alias("check"), F.lit("warning").alias("severity"),
                    F.lit(V).alias("subject"), F.col("n").alias("n_rows")),
                analytics.structural_breaks(panel, s.break_years, s.break_pct).agg(
                    F.count(F.lit(1)).alias("n")).select(
                    F.lit("structural_break").alias("check"), F.lit("warning").alias("severity"),
                    F.lit(V).alias("subject"), F.col("n").alias("n_rows")),
                validate.value_range_check(filled, V, 0.0, s.plausible_max).select(
                    F.lit("value_range").alias("check"),
                    F.when(F.col("valid"), "info").otherwise("warning").alias("severity"),
                    F.lit(V).alias("subject"), (F.col("n_below") + F.col("n_above")).alias("n_rows"))]
    if gdp_raw is not None:
        findings.append(validate.gdp_findings(gdp_raw))
    report = findings[0]
    for f in findings[1:]:
        report = report.unionByName(f)
    settings_rows = spark.createDataFrame(
        [(run_id, "settings", k, None, str(v)) for k, v in asdict(s).items()],
        "run_id string, step string, metric string, value double, text string")
    rows = F.count(F.lit(1))
    steps = [_logged(duplicates, load__rows=F.col("rows_before"), remove_duplicates__rows=F.col("rows_after")),
             _logged(filled.agg(rows.alias("n"), F.count_if("is_outlier").alias("masked"), F.count_if(F.col(FLAG) == 1).alias("filled")),
                     resolve_revisions__rows=F.col("n"), mask_outliers__masked=F.col("masked"),
                     interpolate__flag_1_rows=F.col("filled")),
             _logged(out.agg(rows.alias("n")), output__rows=F.col("n"))]
    log = settings_rows
    for counted in steps:
        log = log.unionByName(counted.withColumn("run_id", F.lit(run_id)), allowMissingColumns=True)
    return AuditedRun(out, report, log.withColumn("logged_at", F.current_timestamp()), fp)


def _logged(one_row: DataFrame, **values) -> DataFrame:
    """Rows of the audit log from one row of counts; each name is ``step__metric``."""
    entries = [F.struct(F.lit(step).alias("step"), F.lit(metric).alias("metric"), value.cast("double").alias("value"))
               for (step, metric), value in ((name.split("__"), v) for name, v in values.items())]
    return one_row.select(F.inline(F.array(*entries)))


AUDITED_TABLES = ("energy_raw", "name_corrections", "territory_codes", "population_raw", "gdp_raw")


def audited_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ...]:
    """The tables of one folder that :func:`audited_clean` takes, in its order."""
    return (read_table(spark, tables_dir, "energy_raw"), read_table(spark, tables_dir, "name_corrections"),
            read_table(spark, tables_dir, "territory_codes"),
            enrich.population_table(read_table(spark, tables_dir, "population_raw")),
            read_table(spark, tables_dir, "gdp_raw"))


def audited_cleaning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audited panel with its territory codes and energy per capita."""
    return audited_clean(*audited_inputs(spark, tables_dir)).panel.select(
        "country", F.col("year").cast("int"), "iso_code", V, F.col(FLAG).cast("int"), "population", "energy_per_capita_twh")


AUDITED_CLEANING_JOB_SQL = rf"""
WITH fix AS (SELECT original, normalized FROM name_corrections
             QUALIFY row_number() OVER (PARTITION BY original ORDER BY added_at DESC, mapping_id DESC) = 1),
named AS (SELECT r.* REPLACE (coalesce(normalized, r.country) AS country)
          FROM energy_raw r LEFT JOIN fix ON original = r.country),
panel AS ({PANEL_SQL.replace("FROM energy_raw", "FROM named")}),
s AS (SELECT *, median(total_energy_twh) OVER (PARTITION BY country) AS med FROM panel),
m AS (SELECT *, median(abs(total_energy_twh - med)) OVER (PARTITION BY country) AS mad FROM s),
k AS (SELECT country, year, coalesce(mad > 0 AND total_energy_twh > med + 3 * mad, false) AS hit,
             CASE WHEN NOT hit THEN total_energy_twh END AS v, CASE WHEN hit THEN 3 ELSE data_quality_flag END AS flag FROM m),
a AS (SELECT *, last_value(CASE WHEN v IS NOT NULL THEN year END IGNORE NULLS) OVER up AS y0, last_value(v IGNORE NULLS) OVER up AS v0,
             first_value(CASE WHEN v IS NOT NULL THEN year END IGNORE NULLS) OVER down AS y1, first_value(v IGNORE NULLS) OVER down AS v1
      FROM k WINDOW up AS (PARTITION BY country ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    down AS (PARTITION BY country ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
f AS (SELECT country, year, v IS NULL AND flag <> 3 AND coalesce(y1 - y0 <= 4, false) AS fill,
             CASE WHEN fill THEN v0 + (year - y0) / (y1 - y0) * (v1 - v0) ELSE v END AS v, CASE WHEN fill THEN 1 ELSE flag END AS flag FROM a),
pop AS (SELECT "Country" AS country, "Year" AS year, CASE WHEN NOT isnan("Population") THEN "Population" END AS population FROM population_raw),
code AS (SELECT name, min(iso_code) AS iso_code FROM territory_codes GROUP BY name),
folded AS (SELECT lower(name) AS name, min(iso_code) AS iso_code FROM territory_codes GROUP BY lower(name))
SELECT f.country, CAST(f.year AS INT) AS year, coalesce(code.iso_code, folded.iso_code) AS iso_code, v AS total_energy_twh,
       CAST(flag AS INT) AS data_quality_flag, population, v / nullif(population, 0) AS energy_per_capita_twh
FROM f LEFT JOIN pop ON pop.country = f.country AND pop.year = f.year
LEFT JOIN code ON code.name = f.country LEFT JOIN folded ON folded.name = lower(f.country)
"""


def run_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The settings and each step's row counts of one audited run."""
    return audited_clean(*audited_inputs(spark, tables_dir)).audit_log


def validation_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All schema, GDP, series and integrity findings of one audited run in one table."""
    return audited_clean(*audited_inputs(spark, tables_dir), gate=False).findings


def run_audited_cleaning(spark: SparkSession, tables_dir: str, out_dir: str,
                         settings: Settings | None = None) -> dict[str, str]:
    """Write the audited panel, findings, audit log and integrity report, rows without a usable key and names without a code.

    The raw table's schema findings are written first, so they are there when the gate stops the job.
    The integrity report has one dated fingerprint for each input table and one for the standard panel.
    """
    inputs = audited_inputs(spark, tables_dir)
    raw, corrections, codes = inputs[:3]
    paths = {"schema_findings": f"{out_dir.rstrip('/')}/schema_findings"}
    period_range = (settings or Settings()).period_range
    found = materialize(validate.schema_findings(raw, period_range=period_range))
    found.write.mode("overwrite").json(paths["schema_findings"])
    run = audited_clean(*inputs, settings=settings, raw_findings=found)
    usable = F.col("country").isNotNull() & F.coalesce(F.col("year").between(*period_range), F.lit(False))
    prints = run.fingerprint
    for name in AUDITED_TABLES:
        prints = prints.unionByName(integrity.fingerprint(read_table(spark, tables_dir, name), name))
    tables = {"panel": run.panel, "findings": run.findings, "audit_log": run.audit_log,
              "rows_without_key": standardize_columns(raw).filter(~usable),
              "names_without_code": enrich.unmapped_countries(enrich.map_country_names(raw, corrections), codes),
              "integrity": prints.withColumn("created_at", F.current_timestamp())}
    for name, df in tables.items():
        paths[name] = f"{out_dir.rstrip('/')}/{name}"
        writer = df.write.mode("overwrite")
        (writer.json if name in ("findings", "audit_log", "integrity") else writer.parquet)(paths[name])
    return paths


# --- analytics suite -------------------------------------------------------------

def analytics_tables(cleaned: DataFrame, population: DataFrame | None = None,
                     settings: Settings | None = None) -> dict[str, DataFrame]:
    """Every analytic table whose input columns exist in ``cleaned``."""
    s = settings or Settings()
    cols = set(cleaned.columns)
    # Repeated lookup keys repeat panel rows; the tables that need no lookup share one row per key.
    base = stored(cleaned.select(*[c for c in ("country", "year", "region", V, FLAG) if c in cols]).dropDuplicates(
        ["country", "year"])) if "population" in cols else cleaned
    # One pass over the panel serves all tables of totals; those of the latest year read its rows only.
    totals = analytics.PanelTotals(base, s.base_year, s.break_years)
    latest = materialize(latest_snapshot(base))
    growth = analytics.growth_table(totals, s.base_year)
    out = {
        "dataset_profile": analytics.dataset_profile(totals),
        "missing_report": analytics.missing_report(totals),
        "missing_vs_interpolated": analytics.missing_vs_interpolated(totals),
        "quality_summary": analytics.quality_summary(totals),
        "completeness_by_year": analytics.completeness_by_year(totals),
        "completeness_matrix": analytics.completeness_matrix(base),
        "growth_rates": growth,
        "growth_extremes": rankings.growth_extremes(growth),
        "top_growth_by_reliability": rankings.top_growth_by_reliability(growth),
        "yearly_totals": analytics.yearly_totals(totals),
        "yoy_growth": analytics.yoy_growth(totals),
        "peak_year": analytics.peak_year(totals),
        "pivot_country_year": analytics.pivot_country_year(base),
        "value_histogram": analytics.value_histogram(latest),
        "box_statistics": analytics.box_statistics(latest),
        "structural_breaks": analytics.structural_breaks(totals, s.break_years, s.break_pct),
        "country_profile": analytics.country_profile(totals, s.base_year),
        "interpolation_gap_lengths": analytics.interpolation_gap_lengths(base),
        "top_consumers": rankings.top_consumers(latest),
        "top_by_peak": rankings.top_by_peak(base),
        "top_per_year": rankings.top_per_period(base),
        "top_series": rankings.top_series(base),
        "top_with_quality": rankings.top_with_quality(latest),
        "year_documents": documents.year_documents(base),
    }
    if "region" in cols:
        out["regional_totals"] = analytics.regional_totals(latest)
    if "energy_per_capita_twh" in cols:
        snap = latest_snapshot(cleaned)
        out["top_per_capita"] = rankings.top_per_capita(snap)
        out["ranking_comparison"] = rankings.ranking_comparison(latest, snap)
        if "region" in cols:
            out["regional_per_capita"] = analytics.regional_per_capita(snap)
            out["pivot_country_region"] = analytics.pivot_country_region(snap)
        present = [c for c in analytics.CORRELATION_VARS if c in cols]
        if len(present) >= 2:
            out["correlation_matrix"] = analytics.correlation_matrix(snap, present)
    return out


def analytics_suite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every analytic table over the cleaned panel and list them: name, rows and columns.

    The tables go to a fresh folder under the session's ``spark.checkpoint.dir``.
    """
    paths = run_analytics_suite(spark, tables_dir, run_folder(spark, "analytics"))
    parts = []
    for name, path in paths.items():
        table = spark.read.parquet(path)
        parts.append(table.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(table.columns)).alias("n_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_analytics_suite(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write every analytic table as a named Parquet table, all from one stored panel.

    Most tables are small and end in a single task, so several are written at a time.
    """
    tables = analytics_tables(stored(quick_cleaning_job(spark, tables_dir)))
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in tables}

    def write(name: str) -> None:
        tables[name].write.mode("overwrite").parquet(paths[name])

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        list(pool.map(write, tables))
    return paths

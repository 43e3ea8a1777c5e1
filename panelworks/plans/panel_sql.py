"""Shared SQL text: the standard panel and its lookups, for the statements that state job results.

The statements mirror :func:`panelworks.operators.panel.standard_panel` and
the population and GDP readers.  ``with_panel`` prefixes a statement body
with these common table expressions.
"""

PANEL_SQL = r"""
SELECT country, year, region, total_energy_twh, data_quality_flag, loaded_at FROM (
  SELECT *, row_number() OVER (
      PARTITION BY country, year
      ORDER BY loaded_at DESC, total_energy_twh DESC NULLS LAST, data_quality_flag DESC,
               region DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM (
    SELECT regexp_replace(country, '^\s+|\s+$', '', 'g') AS country, year, region,
           coalesce(CASE WHEN NOT isnan(primary_energy_consumption_ej) THEN primary_energy_consumption_ej * 277.778 END,
                    CASE WHEN NOT isnan(primary_energy_consumption_mtoe) THEN primary_energy_consumption_mtoe * 11.63 END,
                    CASE WHEN NOT isnan(energy_consumption_ktoe) THEN energy_consumption_ktoe * 0.01163 END,
                    CASE WHEN NOT isnan(electricity_generation_twh) THEN electricity_generation_twh * 1.0 END)
             AS total_energy_twh,
           coalesce(data_quality_flag, 0) AS data_quality_flag, loaded_at, source_file
    FROM energy_raw
    WHERE country IS NOT NULL AND year BETWEEN 1900 AND 2100) s) r
WHERE rn = 1
"""

LOOKUPS_SQL = r"""
snapshot AS (SELECT * FROM panel WHERE year = (SELECT max(year) FROM panel)),
pop AS (SELECT "Country" AS country, "Year" AS year,
               CASE WHEN isnan("Population") THEN NULL ELSE "Population" END AS population
        FROM population_raw),
gdp_l AS (SELECT country, year, CASE WHEN isnan(gdp) THEN NULL ELSE gdp END AS gdp FROM gdp_raw),
snap_pc AS (SELECT s.*, p.population,
                   s.total_energy_twh / nullif(p.population, 0) AS energy_per_capita_twh
            FROM snapshot s LEFT JOIN pop p ON p.country = s.country AND p.year = s.year),
totals AS (SELECT year, coalesce(CAST(sum(CAST(total_energy_twh AS DECIMAL(38,9))) AS DOUBLE), 0.0) AS total_twh,
                  count(total_energy_twh) AS n_values
           FROM panel GROUP BY year),
growth AS (
  SELECT country, v0 AS value_2000, v1 AS value_latest, v1 - v0 AS absolute_change,
         (pow(v1 / v0, 1.0 / ((SELECT max(year) FROM panel) - 2000)) - 1) * 100 AS growth_rate_pct,
         (coalesce(f0, 0) = 1 OR coalesce(f1, 0) = 1) AS unreliable
  FROM (SELECT country,
               max(CASE WHEN year = 2000 THEN total_energy_twh END) AS v0,
               max(CASE WHEN year = (SELECT max(year) FROM panel) THEN total_energy_twh END) AS v1,
               max(CASE WHEN year = 2000 THEN data_quality_flag END) AS f0,
               max(CASE WHEN year = (SELECT max(year) FROM panel) THEN data_quality_flag END) AS f1
        FROM panel GROUP BY country) g
  WHERE v0 > 0 AND v1 IS NOT NULL AND (SELECT max(year) FROM panel) <> 2000)
"""


def with_panel(body: str) -> str:
    """Prefix ``body`` with the panel, snapshot, lookup, totals and growth CTEs."""
    return f"WITH panel AS ({PANEL_SQL}),\n{LOOKUPS_SQL}\n{body}"

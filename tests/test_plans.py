"""Plan shape: work stays in the JVM, scans are pruned, windows are partitioned."""

from __future__ import annotations

import json

import pytest

from panelworks.plans import energy_reports, series_checks

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

REPORTS = [energy_reports.top_consumers, energy_reports.growth_rates, energy_reports.yearly_totals,
           energy_reports.regional_totals, energy_reports.per_capita, energy_reports.completeness_matrix,
           series_checks.outliers_mad, series_checks.interpolate_gap_limited, series_checks.interpolate_positional,
           series_checks.continuity_gaps, series_checks.interpolate_gap_densified]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_nodes(df) -> list[dict]:
    """The executed physical plan after adaptive re-planning, as a pre-order node list."""
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan()
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        plan = plan.executedPlan()
    return json.loads(plan.toJSON())


def _subtree(nodes: list[dict], i: int) -> list[dict]:
    """Nodes of the subtree rooted at position ``i`` of a pre-order list."""
    end, pending = i, 1
    while pending:
        pending += nodes[end]["num-children"] - 1
        end += 1
    return nodes[i:end]


@pytest.mark.parametrize("job", REPORTS, ids=lambda f: f.__name__)
def test_no_python_and_no_unpartitioned_window_on_base(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    nodes = _final_nodes(job(spark, tiny_dir))
    for i, node in enumerate(nodes):
        if node["class"].endswith("WindowExec") and not node.get("partitionSpec"):
            # An unpartitioned window may only run over a top-k or an aggregate's output.
            below = {n["class"].rsplit(".", 1)[1] for n in _subtree(nodes, i)[1:]}
            assert below & {"TakeOrderedAndProjectExec", "HashAggregateExec", "SortAggregateExec",
                            "ObjectHashAggregateExec", "ShuffleQueryStageExec", "AQEShuffleReadExec"}


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    plan = energy_reports.top_consumers(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    schemas = [line.split("ReadSchema: ", 1)[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert "struct<country:string,year:int>" in schemas  # the latest-year scalar reads two columns
    plan = energy_reports.population(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<Country:string,Year:int,Population:double>" in plan


def test_period_filter_reaches_the_scan(spark, tiny_dir):
    plan = _plan(energy_reports.per_capita(spark, tiny_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert all("PushedFilters: [" in s for s in scans)
    assert any("GreaterThanOrEqual(year,1900)" in s for s in scans)
    assert any("GreaterThanOrEqual(Year,1900)" in s for s in scans)


def test_per_country_windows_share_one_exchange(spark, tiny_dir):
    plan = _plan(series_checks.interpolate_gap_limited(spark, tiny_dir))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2  # dedup by (country, year), then all windows by country

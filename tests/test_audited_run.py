"""The audited run's gate and written reports."""

from __future__ import annotations

import os
import tempfile

import pytest

from panelworks.plans import pipelines


def test_the_gate_stops_after_writing_its_findings(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="gate-")
    with pytest.raises(ValueError, match="duplicate_keys"):
        pipelines.run_audited_cleaning(spark, tiny_dir, out, pipelines.Settings(resolved_checks=()))
    found = {r.check for r in spark.read.json(f"{out}/schema_findings").collect()}
    assert "duplicate_keys" in found and os.listdir(out) == ["schema_findings"]


def test_a_missing_column_stops_the_run(spark, tiny_dir):
    raw = spark.read.parquet(f"{tiny_dir}/energy_raw.parquet").drop("year")
    with pytest.raises(ValueError, match="missing_column"):
        pipelines.audited_clean(raw, None, None, None, None)


def test_written_reports(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="audited-")
    paths = pipelines.run_audited_cleaning(spark, tiny_dir, out)
    raw = spark.read.parquet(f"{tiny_dir}/energy_raw.parquet")
    prints = {r.dataset: r for r in spark.read.json(paths["integrity"]).collect()}
    assert set(prints) == {"panel", *pipelines.AUDITED_TABLES}
    assert prints["energy_raw"].n_rows == raw.count() and all(p.created_at for p in prints.values())
    findings = {r.check: r.n_rows for r in spark.read.json(paths["findings"]).collect()}
    assert findings["exact_duplicates"] == raw.count() - raw.distinct().count()
    assert spark.read.parquet(paths["panel"]).count() > 0

"""Revision history, territory panel, gap errors and upload panel on small inputs worked out by hand."""

from __future__ import annotations

import csv
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from panelworks.operators import interpolate, outliers, suppliers
from panelworks.plans import panel_jobs
from panelworks.sources import uploads

RAW = "country string, year int, primary_energy_consumption_ej double, electricity_generation_twh double, loaded_at timestamp"


def _day(n):
    return datetime(2024, 1, n)


def test_history_does_not_depend_on_batches(spark):
    rows = [(" A", 2000, None, 10.0, _day(1)), ("A", 2000, None, 12.0, _day(3)), ("A", 2000, None, 11.0, _day(2)),
            ("A", 2000, None, 9.0, _day(2)), ("A", 2001, None, 0.0, _day(1)), ("A", 2001, None, 5.0, _day(4)), (None, 2000, None, 1.0, _day(1))]
    root = tempfile.mkdtemp(prefix="history-")
    assert panel_jobs.kept_revision_history(spark, root) is None
    for i, row in enumerate([rows[1], rows[0], *rows[2:], rows[0]]):  # out of order, one twice
        assert panel_jobs.add_to_revision_history(spark.createDataFrame([row], RAW), root, compact_every=3) == i
    got = [tuple(r) for r in panel_jobs.kept_revision_history(spark, root).orderBy("country", "year", "version").collect()]
    assert got == [("A", 2000, 1, _day(1), _day(2), 10.0, None), ("A", 2000, 2, _day(2), _day(3), 11.0, 10.0),
                   ("A", 2000, 3, _day(3), None, 12.0, 9.0909), ("A", 2001, 1, _day(1), _day(4), 0.0, None),
                   ("A", 2001, 2, _day(4), None, 5.0, None)]


def test_territory_panel(spark):
    main = spark.createDataFrame([("Ahland", 2000, None, 10.0, _day(1)), ("AHLAND ", 2000, None, None, _day(2)),
                                  ("Aland", 2001, None, None, _day(1)), ("Nowhere", 2000, None, 1.0, _day(1))], RAW)
    supplement = spark.createDataFrame([("Aland", 2000, 12.0), ("aland", 2000, 10.0), ("Aland", 2001, 3.0), ("Aland", 2002, float("nan"))],
                                       "country string, year int, total_energy double")
    fixes = spark.createDataFrame([(1, "Ahland", "Aland", _day(1)), (2, "AHLAND ", "Aland", _day(1)), (3, "Aland", None, _day(1))],
                                  "mapping_id long, original string, normalized string, added_at timestamp")
    codes = spark.createDataFrame([("Aland", "B"), ("Aland", "A")], "name string, iso_code string")
    got = suppliers.territory_panel(main, supplement, fixes, codes).orderBy("year").collect()
    assert [tuple(r) for r in got] == [("A", 2000, 10.0, 11.0, 10.0, 10.0), ("A", 2001, None, 3.0, 3.0, None), ("A", 2002, None, None, None, None)]
    assert [tuple(r) for r in suppliers.names_without_code(main, supplement, fixes, codes).collect()] == [("Nowhere", 1)]


def test_fill_errors_use_unbroken_runs_only(spark):
    panel = spark.createDataFrame([("A", 2000, 10.0), ("A", 2001, 10.0), ("A", 2002, 30.0), ("A", 2003, None), ("A", 2004, 50.0),
                                   ("B", 2000, 1.0), ("B", 2001, 0.0), ("B", 2002, 1.0)], "country string, year int, total_energy_twh double")
    assert [tuple(r) for r in interpolate.fill_errors(panel).collect()] == [(1, 100.0)]
    accuracy = panel_jobs.fill_accuracy(panel)
    assert [tuple(r) for r in accuracy.collect()] == [(1, 1, 100.0, 100.0), (2, 0, None, None), (3, 0, None, None)]
    assert [tuple(r) for r in panel_jobs.fill_with_error_bars(panel, accuracy).collect()] == [("A", 2003, 1, 40.0, 100.0, 0.0, 80.0)]


def test_table_wide_rules_without_spread_or_values(spark):
    for values in ([5.0, 5.0, 5.0, None], [None], [5.0]):
        df = spark.createDataFrame([(v,) for v in values], "total_energy_twh double")
        for method in ("iqr", "zscore"):
            assert outliers.detect(df, method, None).where("is_outlier").count() == 0
    spread = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]], "total_energy_twh double")
    assert [r[0] for r in outliers.detect(spread, "iqr", None).where("is_outlier").select("total_energy_twh").collect()] == [100.0]


# Made-up upload files: columns in any place, quoted names, tokens, a file without a year and one without measures.
UPLOADS = [
    (1, _day(1), 'Country,Year,Energy (EJ),Electricity\n"A, B",2000,1,5\nC,2000,NA,7\n ,2001,1,1\nD,20x,1,1\n'.encode()),
    (2, _day(2), "Electricity,Region,Year,Country\r\n8,R,2000, C \r\n9,R,2000,C\r\n-,R,2001,C\r\n".encode()),
    (3, _day(2), "Country,Year,Mtoe\nC,2001,2\nÉ,2001,2\n".encode("latin-1")),
    (4, _day(3), b"Country,Energy\nC,1\n"),
    (5, _day(3), b"Country,Year,Population\nC,2000,1\n"),
]


def test_upload_panel(spark):
    files = spark.createDataFrame([(i, f"{i}.csv", at, bytearray(content)) for i, at, content in UPLOADS],
                                  "file_id long, file_name string, received_at timestamp, content binary")
    made = uploads.upload_panel(files)
    got = sorted(tuple(r) for r in made.panel.collect())
    assert got == [("A, B", 2000, 277.778, 1), ("C", 2000, 9.0, 2), ("C", 2001, 23.26, 3), ("É", 2001, 23.26, 3)]
    assert {r.file_id: r.reason for r in made.files_aside.collect()} == {4: "no year column", 5: "no measure"}
    assert sorted(r.line for r in made.lines_aside.collect()) == [3, 4]
    assert {(r.file_id, r.column) for r in made.unitless.collect()} == {(1, "electricity"), (2, "electricity")}


def test_upload_panel_matches_the_csv_module(spark, small_dir):
    factors = {"ej": 277.778, "exajoule": 277.778, "mtoe": 11.63, "million_tonnes": 11.63, "ktoe": 0.01163, "thousand_tonnes": 0.01163}
    best = {}
    files = spark.read.parquet(f"{small_dir}/upload_files.parquet")
    for f in files.collect():
        try:
            text = f.content.decode("utf-8").removeprefix("﻿")
        except UnicodeDecodeError:
            text = f.content.decode("latin-1")
        header, *lines = list(csv.reader(text.replace("\r\n", "\n").split("\n")))
        names = ["".join(ch for ch in h.lower().replace(" ", "_").replace("-", "_") if ch in "abcdefghijklmnopqrstuvwxyz0123456789_")
                 for h in header]
        for n, fields in enumerate(line for line in lines if line):
            value = None
            for name, cell in zip(names, fields):
                if value is None and name not in ("country", "year", "region", "population", "gdp", "data_quality_flag"):
                    if cell not in ("", "NA", "N/A", "n/a", "null", "nan", "NaN", "-", "#N/A"):
                        value = float(cell) * next((v for k, v in factors.items() if k in name), 1.0)
            row = dict(zip(names, fields))
            key = (row["country"].strip(), int(row["year"]))
            best[key] = max(best.get(key, ((f.received_at, -1, 0), None)), ((f.received_at, f.file_id, n), value), key=lambda x: x[0])
    got = {(r.country, r.year): (r.file_id, r.total_energy_twh) for r in uploads.upload_panel(files).panel.collect()}
    assert got == {k: (place[1], value) for k, (place, value) in best.items()}

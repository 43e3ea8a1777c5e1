"""Readers and writers, checked by round trips through files written in the test."""

from __future__ import annotations

import os
import random
import tempfile
import warnings
import zipfile

import pytest
from pyspark.sql import functions as F

from panelworks.sinks import reports
from panelworks.sources import files
from panelworks.sources.csv_records import file_lines, file_parts


def _tmp():
    return tempfile.mkdtemp(prefix="files-")


def test_csv_round_trip_with_na_tokens(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/energy_raw.parquet").drop("loaded_at")
    path = os.path.join(_tmp(), "raw_csv")
    raw.write.option("header", True).option("nullValue", "NA").option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    back = files.read_csv(spark, path)
    assert dict(back.dtypes)["year"] == "int"
    assert dict(back.dtypes)["primary_energy_consumption_ej"] == "double"
    cols = ["country", "year", "primary_energy_consumption_ej", "electricity_generation_twh", "source_file"]
    doubles = ["primary_energy_consumption_ej", "electricity_generation_twh"]
    # NaN is written as the text NaN, an NA token, so it reads back as NULL.
    clean = raw.select(*cols).withColumns({c: F.nanvl(c, F.lit(None)) for c in doubles})
    got = back.select(*cols)
    assert got.exceptAll(clean).count() == 0 and clean.exceptAll(got).count() == 0


def test_declared_types_null_misfits(spark):
    d = _tmp()
    with open(os.path.join(d, "a.csv"), "w") as f:
        f.write("country,year,v\nA,2000,1.5\nB,x,N/A\n")
    got = {r["country"]: (r["year"], r["v"]) for r in files.read_csv(spark, d, {"year": "int", "v": "double"}).collect()}
    assert got == {"A": (2000, 1.5), "B": (None, None)}


def test_mixed_encodings(spark):
    d = _tmp()
    # Made-up files for the test: one Latin-1, one UTF-8 with a byte-order mark.
    with open(os.path.join(d, "a.csv"), "wb") as f:
        f.write("country,v\r\nCôte,1\r\n".encode("latin-1"))
    with open(os.path.join(d, "b.csv"), "wb") as f:
        f.write("﻿country,v\nÅland,2\n".encode("utf-8"))
    got = sorted(tuple(r) for r in files.read_csv_encoded(spark, d).collect())
    assert got == [("Côte", 1), ("Åland", 2)]


MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _xlsx(path, sheets, order=None):
    """A workbook with ``sheets`` (number to rows); ``order`` lists them, or the workbook has no list."""
    shared = sorted({c for rows in sheets.values() for r in rows for c in r if isinstance(c, str)})
    def cell(ref, v):
        if v is None:
            return ""
        return f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>' if isinstance(v, str) else f'<c r="{ref}"><v>{v}</v></c>'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        for n, rows in sheets.items():
            body = "".join(f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r)) + "</row>"
                           for i, r in enumerate(rows))
            z.writestr(f"xl/worksheets/sheet{n}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
        if order:
            z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets>' + "".join(
                f'<sheet name="s{n}" sheetId="{n}" r:id="id{n}"/>' for n in order) + "</sheets></workbook>")
            z.writestr("xl/_rels/workbook.xml.rels", "<Relationships>" + "".join(
                f'<Relationship Id="id{n}" Target="worksheets/sheet{n}.xml"/>' for n in order) + "</Relationships>")


def test_workbooks(spark):
    d = _tmp()
    # Made-up workbooks for the test.
    _xlsx(os.path.join(d, "a.xlsx"), {1: [["Country", "Year", "Energy"], ["A", 2000, 1.5], ["B", 2001, None]]})
    _xlsx(os.path.join(d, "b.xlsx"), {1: [["Energy", "Country", "Year"], [3, "C", 2002]]})
    df = files.read_workbooks(spark, d)
    assert sorted(df.columns) == ["Country", "Energy", "Year"]
    got = sorted(tuple(r) for r in df.select("Country", "Year", "Energy").collect())
    assert got == [("A", 2000, 1.5), ("B", 2001, None), ("C", 2002, 3.0)]


def test_workbooks_keep_repeated_headers_and_their_own_sheet_order(spark):
    d = _tmp()
    # Made-up workbooks for the test: listed first is sheet 2; without a list, sheet 2 comes before sheet 10.
    _xlsx(os.path.join(d, "a.xlsx"), {1: [["k"], ["no"]], 2: [["k", "v", "v", None, "at"], ["x", 1, 2, 7, 45292.5], [" NA", None, "NA"]]}, [2, 1])
    _xlsx(os.path.join(d, "b.xlsx"), {10: [["k"], ["no"]], 2: [["k", "v", "v"], ["y", 3, 4], [None, None, None]]})
    df = files.read_workbooks(spark, d, {"v": "double", "v.1": "int", "at": "timestamp"})
    assert df.columns == ["k", "v", "v.1", "_c3", "at"]
    assert sorted(tuple(r) for r in df.selectExpr("k", "v", "`v.1`", "_c3", "cast(at AS string)").collect()) == [
        (" NA", None, None, None, None), ("x", 1.0, 2, "7", "2024-01-01 12:00:00"), ("y", 3.0, 4, None, None)]


def test_workbook_rows_leave_the_reader_as_columns(spark):
    d = _tmp()
    # Made-up workbooks for the test, with their columns in different places.
    _xlsx(os.path.join(d, "a.xlsx"), {1: [["k", "v"], ["x", 1]]})
    _xlsx(os.path.join(d, "b.xlsx"), {1: [["v", "w", "k"], [2, None, "y"]]})
    df = files.read_workbooks(spark, d, {"v": "int"})
    assert sorted(tuple(r) for r in df.select("k", "v", "w").collect()) == [("x", 1, None), ("y", 2, None)]
    # No header travels with each row to be searched for every cell.
    assert "array" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_unknown_extension_raises(spark):
    with pytest.raises(ValueError):
        files.read_table_file(spark, "/nowhere/data.xls")


def test_lookup_policies(spark, small_dir):
    missing = os.path.join(_tmp(), "none.csv")
    with pytest.raises(FileNotFoundError):
        files.read_population(spark, missing, "error")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        assert files.read_population(spark, missing, "warn") is None
        assert caught
    assert files.read_population(spark, missing, "skip") is None
    pop = files.read_population(spark, f"{small_dir}/population_raw.parquet")
    assert pop.columns == ["country", "year", "population"]


def test_reports_skip_empty_but_always_write_outliers(spark):
    d = _tmp()
    empty = spark.createDataFrame([], "country string, year int, value double, reason string")
    some = spark.createDataFrame([("A", 1)], "country string, n int")
    paths = reports.write_reports({"outlier_report": empty, "missing_report": empty.select("country"),
                                   "growth_rates": some}, d)
    assert set(paths) == {"outlier_report", "growth_rates"}
    assert os.path.exists(paths["outlier_report"])


def test_read_cleaned_takes_first_existing(spark):
    d = _tmp()
    spark.createDataFrame([("A", 2000)], "country string, year int").write.parquet(os.path.join(d, "b"))
    df = files.read_cleaned(spark, [os.path.join(d, "a"), os.path.join(d, "b")])
    assert df.count() == 1
    with pytest.raises(FileNotFoundError):
        files.read_cleaned(spark, [os.path.join(d, "a")])


def test_folder_with_two_column_orders(spark):
    d = _tmp()
    # Made-up files for the test: other column orders, a column of its own, a quoted line break and a token look-alike.
    for name, text in {"a.csv": 'country,year,v\n"A\nB",2000,1.5\n', "b.csv": "v,country,year\n2.5,Na,2001\n", "c.csv": "year,w\nNULL,x\n"}.items():
        with open(os.path.join(d, name), "w") as f:
            f.write(text)
    got = files.read_csv(spark, d, {"country": "string", "year": "int", "v": "double"}, multi_line=True)
    assert got.columns == ["country", "year", "v", "w"]
    assert {tuple(r) for r in got.collect()} == {("A\nB", 2000, 1.5, None), ("Na", 2001, 2.5, None), (None, None, None, "x")}


@pytest.mark.parametrize("part_bytes", [700, 150])
def test_quoted_line_breaks_across_parts_of_a_file(spark, part_bytes):
    d = _tmp()
    rng = random.Random(part_bytes)
    # Made-up texts for the test: quotes, commas and line breaks, some longer than a part of the file.
    rows = [(i, "".join(rng.choice(['ab', '"', ',', '\n', '\r\n', 'é', ' ']) for _ in range(rng.choice([3, 9, 200])))) for i in range(200)]
    rows = [(i, f"<{t}>") for i, t in rows]
    with open(os.path.join(d, "a.csv"), "w", newline="", encoding="utf-8") as f:
        f.write("n,t\r\n" + "".join('%d,"%s"\r\n' % (i, t.replace('"', '""')) for i, t in rows))
    with open(os.path.join(d, "b.csv"), "w", newline="", encoding="latin-1") as f:
        f.write("t,n\n" + "".join('"%s",%d\n' % (t.replace('"', '""'), -i) for i, t in rows[1:]))
    settings = {"spark.sql.files.maxPartitionBytes": part_bytes, "spark.sql.files.openCostInBytes": 1}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        one = files.read_csv(spark, os.path.join(d, "a.csv"), {"n": "int", "t": "string"}, multi_line=True)
        assert file_parts(file_lines(spark, os.path.join(d, "a.csv"))).count() > 10
        assert sorted(tuple(r) for r in one.collect()) == rows
        both = files.read_csv_encoded(spark, d).select("n", "t").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(tuple(r) for r in both) == sorted(rows + [(-i, t) for i, t in rows[1:]])

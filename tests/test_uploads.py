"""Uploaded CSV bytes: encoding choice and parsing, checked against Python's csv module."""

from __future__ import annotations

import csv

from pyspark.sql import functions as F

from panelworks.sources import uploads

NA = {"", "NA", "N/A", "n/a", "null", "nan", "NaN", "-", "#N/A"}


def _expected(file_id, content: bytes):
    try:
        text = content.decode("utf-8")
        enc = "utf-8"
    except UnicodeDecodeError:
        text, enc = content.decode("latin-1"), "latin-1"
    text = text.removeprefix("﻿")
    lines = [ln for ln in text.replace("\r\n", "\n").split("\n")]
    header = [uploads_name(h) for h in next(csv.reader([lines[0]]))]
    data = [ln for ln in lines[1:] if ln != ""]
    cells = []
    for i, ln in enumerate(data, start=1):
        fields = next(csv.reader([ln]))
        try:
            year = int(fields[1])
        except ValueError:
            year = None
        for j, col in enumerate(header[2:], start=2):
            raw = fields[j] if j < len(fields) else None
            try:
                value = None if raw is None or raw in NA else float(raw)
            except ValueError:
                value = None
            cells.append((file_id, i, col, fields[0], year, value))
    return enc, len(data), cells


def uploads_name(h: str) -> str:
    from panelworks.functions.names import standard_name
    return standard_name(h)


def _files(spark):
    # Made-up files for the test: a Latin-1 file with CRLF ends, a UTF-8 file with a BOM and quotes.
    a = "Country,Year,Energy (EJ)\r\nCôte,2001,1.5\r\n\"Côte\",2002,NA\r\n".encode("latin-1")
    b = "﻿Country,Year,Total Energy,Population\n\"A, \"\"B\"\"\",2001,#N/A,3\nC,x,4,nan\n".encode("utf-8")
    return spark.createDataFrame([(1, "a.csv", a), (2, "b.csv", b)], "file_id long, file_name string, content binary")


def test_encoding_and_header(spark):
    got = {r["file_id"]: r for r in uploads.upload_encoding(_files(spark)).collect()}
    assert got[1]["encoding"] == "latin-1" and got[2]["encoding"] == "utf-8" and got[2]["has_bom"]
    assert got[2]["header"] == ["country", "year", "total_energy", "population"]
    assert got[1]["n_lines"] == 2


def test_cells_match_python_csv(spark, small_dir):
    made_up = _files(spark).select((F.col("file_id") + 1000).alias("file_id"), "file_name",
                                   F.current_timestamp().cast("timestamp_ntz").alias("received_at"), "content")
    files = spark.read.parquet(f"{small_dir}/upload_files.parquet").unionByName(made_up)
    cells, quarantine = uploads.parse_uploads(files)
    got = sorted(tuple(r) for r in cells.collect())
    want = []
    for r in files.collect():
        want += _expected(r["file_id"], bytes(r["content"]))[2]
    assert got == sorted(want)
    assert quarantine.count() == 0

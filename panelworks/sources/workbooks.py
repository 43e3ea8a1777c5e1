"""The first sheet of every ``.xlsx`` workbook of a folder as one table.

Spark lists and reads the workbooks, so they may lie in any store that it reaches; each is unzipped and parsed as a
stream on an executor.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import islice, zip_longest

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
ROWS_AT_ONCE = 5_000
#: Day 0 of date cells, which hold days as numbers.
FIRST_DAY = "1899-12-30"


def first_sheet(book: zipfile.ZipFile) -> str:
    """The file of the sheet that the workbook lists first; without such a list, that of the lowest number."""
    names = book.namelist()
    if "xl/workbook.xml" in names and "xl/_rels/workbook.xml.rels" in names:
        sheet = ET.fromstring(book.read("xl/workbook.xml")).find(f"{MAIN}sheets/{MAIN}sheet")
        for link in ET.fromstring(book.read("xl/_rels/workbook.xml.rels")):
            if sheet is not None and link.get("Id") == sheet.get(LINK):
                return posixpath.normpath(posixpath.join("/xl", link.get("Target"))).lstrip("/")
    sheets = [n for n in names if re.fullmatch(r"xl/worksheets/sheet\d+\.xml", n)]
    return min(sheets, key=lambda n: int(re.search(r"\d+", n)[0]))


def _text(node: ET.Element) -> str:
    """The text of a string item with all its runs, without reading aids."""
    return "".join(t.text or "" for part in [node, *node.findall(f"{MAIN}r")] for t in part.findall(f"{MAIN}t"))


def _column(reference: str) -> int:
    place = 0
    for letter in reference.rstrip("0123456789"):
        place = place * 26 + ord(letter.upper()) - 64
    return place - 1


def _cell(cell: ET.Element, shared: list[str]) -> str | None:
    value, inline = cell.find(f"{MAIN}v"), cell.find(f"{MAIN}is")
    text = _text(inline) if inline is not None else None if value is None else value.text
    return shared[int(text)] if cell.get("t") == "s" and text is not None else text


def sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """The cells of a workbook's first sheet as texts, row by row; cells that the file leaves out are None."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            with book.open("xl/sharedStrings.xml") as strings:
                for _, node in ET.iterparse(strings):
                    if node.tag == f"{MAIN}si":
                        shared.append(_text(node))
                        node.clear()
        row_tag, cell_tag, value_tag, places = f"{MAIN}row", f"{MAIN}c", f"{MAIN}v", {}
        with book.open(first_sheet(book)) as sheet:
            for _, row in ET.iterparse(sheet):
                if row.tag != row_tag:
                    continue
                cells = []
                for cell in row:
                    if cell.tag != cell_tag:
                        continue
                    letters = cell.get("r", "").rstrip("0123456789")
                    if letters and letters not in places:
                        places[letters] = _column(letters)
                    place = places[letters] if letters else len(cells)
                    if place >= len(cells):
                        cells += [None] * (place + 1 - len(cells))
                    # Most cells are a plain number.
                    plain = len(cell) == 1 and cell[0].tag == value_tag and cell.get("t") != "s"
                    cells[place] = cell[0].text if plain else _cell(cell, shared)
                yield cells
                row.clear()


def column_names(header: list[str | None]) -> list[str]:
    """Names of a header row: repeated ones are numbered from ``.1``, missing ones named by their place."""
    names: list[str] = []
    for i, name in enumerate(header):
        name = name if name else f"_c{i}"
        free, n = name, 0
        while free in names:
            n += 1
            free = f"{name}.{n}"
        names.append(free)
    return names


def cell_as(cell: Column, kind: str) -> Column:
    """A cell's text in the declared type, NULL if it does not fit. Times may be texts or numbers of days."""
    value = cell.try_cast(kind)
    if kind not in ("timestamp", "date"):
        return value
    micros = F.round(cell.try_cast("double") * 86_400_000_000).cast("long") + F.unix_micros(F.lit(FIRST_DAY).cast("timestamp"))
    return F.coalesce(value, F.timestamp_micros(micros).cast(kind))


def workbook_table(spark: SparkSession, path: str) -> DataFrame:
    """All rows below the headers as text columns; each value stands under the name that its own workbook gives it.

    Workbooks may order their columns differently. Only their different header rows reach the driver.
    """
    books = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", True).load(path)

    def headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"header": [column_names(next(sheet_rows(bytes(c)), [])) for c in batch["content"]]})

    content = books.select("content")
    layouts = [r["header"] for r in content.mapInPandas(headers, "header array<string>").where("size(header) > 0").distinct()
               .orderBy(F.size("header").desc(), "header").toLocalIterator()]
    if not layouts:
        raise ValueError(f"no header row in any workbook under {path}")
    names = list(dict.fromkeys(name for layout in layouts for name in layout))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                cells = sheet_rows(content.as_py())
                header = column_names(next(cells, []))
                places = [header.index(name) if name in header else None for name in names]
                filled = (row for row in cells if any(cell is not None for cell in row))
                while part := list(islice(filled, ROWS_AT_ONCE)):
                    columns = list(zip_longest(*part))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[p], pa.string()) if p is not None and p < len(columns) else pa.nulls(len(part), pa.string())
                         for p in places], [f"c{i}" for i in range(len(names))])

    found = content.mapInArrow(rows, ", ".join(f"c{i} string" for i in range(len(names))))
    return found.select(*[F.col(f"c{i}").alias(name) for i, name in enumerate(names)])

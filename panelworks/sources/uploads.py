"""Uploaded CSV files held as bytes in a table: decode, inspect and parse.

Each file is decoded as UTF-8 when its bytes are valid UTF-8 (a leading
byte-order mark dropped), else as Latin-1, which accepts any byte.  Lines
are split on LF or CRLF and every line is parsed by Spark's CSV parser
(double quotes, ``""`` as an escaped quote), so no Python touches the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.functions.text import strip_ws
from panelworks.functions.units import NON_MEASURES, TWH_PER_UNIT, UNIT_MARKERS
from panelworks.operators.panel import latest_per_key

# Cell texts that mean "no value".
NA_TOKENS = ["", "NA", "N/A", "n/a", "null", "nan", "NaN", "-", "#N/A"]
# Marks the end of a header line, so that blank names before it can be told from absent ones.
_END = "\u0001"
_BOM = "﻿"
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _standard_name(c: Column) -> Column:
    lowered = F.translate(F.lower(c), " -", "__")
    return F.regexp_replace(lowered, "[^a-z0-9_]", "")


def decode_uploads(files: DataFrame, content: str = "content") -> DataFrame:
    """Adds ``encoding``, ``has_bom`` and decoded ``text_body`` to each file row."""
    valid = F.is_valid_utf8(F.col(content))
    text = F.when(valid, F.decode(F.col(content), "UTF-8")).otherwise(F.decode(F.col(content), "ISO-8859-1"))
    bom = F.hex(F.substring(F.col(content), 1, 3)) == F.lit("EFBBBF")
    return files.select("*", F.when(valid, "utf-8").otherwise("latin-1").alias("encoding"),
                        bom.alias("has_bom"),
                        F.regexp_replace(text, f"^{_BOM}", "").alias("text_body"))


def _lines(text: Column) -> Column:
    return F.split(text, "\r?\n")


def _data_lines(text: Column) -> Column:
    lines = _lines(text)
    rest = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    return F.filter(rest, lambda x: x != "")


def _parse(line: Column, width: int) -> Column:
    """The line parsed once by Spark's CSV parser into a struct of ``width`` string fields."""
    return F.from_csv(line, ", ".join(f"f{i} string" for i in range(width)), _CSV_OPTIONS)


def _as_array(parsed: str, width: int) -> Column:
    return F.array(*[F.col(f"{parsed}.f{i}") for i in range(width)])


def upload_encoding(files: DataFrame) -> DataFrame:
    """Per file: chosen encoding, byte-order mark, standardised header and data line count."""
    d = decode_uploads(files)
    header = F.transform(F.split(F.element_at(_lines(F.col("text_body")), 1), ","), _standard_name)
    return d.select("file_id", "encoding", "has_bom", header.alias("header"),
                    F.size(_data_lines(F.col("text_body"))).cast("long").alias("n_lines"))


def _widest(d: DataFrame) -> int:
    """Fields of the widest header, its end mark included."""
    commas = F.size(F.split(F.element_at(_lines(F.col("text_body")), 1), ","))
    return (d.agg(F.max(commas)).first()[0] or 0) + 1


def _header_names(d: DataFrame, width: int) -> DataFrame:
    """Adds ``_header``, the standard column names; a blank name stays in its place as an empty one."""
    first = F.element_at(_lines(F.col("text_body")), 1)
    parsed = d.withColumn("_hp", _parse(F.concat(first, F.lit("," + _END)), width)).withColumn("_hp", _as_array("_hp", width))
    names = F.slice("_hp", 1, F.greatest(F.array_position("_hp", F.lit(_END)).cast("int") - 1, F.lit(0)))
    return parsed.withColumn("_header", F.transform(names, lambda x: F.coalesce(_standard_name(x), F.lit("")))).drop("_hp")


def _number(text: Column) -> Column:
    """The text as a double; NULL for NA tokens, NaN and anything that is not a number."""
    number = F.nanvl(text.try_cast("double"), F.lit(None).cast("double"))
    return F.when(~text.isin(*NA_TOKENS), number)


def _parsed_lines(headed: DataFrame, width: int, *keep: str) -> DataFrame:
    """One row per data line of ``headed`` files: ``file_id``, ``_header``, ``line``, the fields ``_f`` and ``keep``."""
    rows = headed.select("file_id", "_header", *keep, F.posexplode(_data_lines(F.col("text_body"))).alias("_pos", "_line"))
    rows = rows.select("file_id", "_header", *keep, (F.col("_pos") + 1).cast("int").alias("line"),
                       _parse(F.col("_line"), width).alias("_p"))
    return rows.withColumn("_f", _as_array("_p", width)).drop("_p")


def parse_uploads(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Long typed cells of every parsable file, and the quarantined files.

    Cells: ``(file_id, line, column, country, year, value)`` for each data
    line and each column after the first two.  A file is quarantined when it
    has no data lines or fewer than three header fields.  The parser is as
    wide as the widest header.
    """
    decoded = decode_uploads(files)
    width = _widest(decoded)
    d = _header_names(decoded, width)
    reason = (F.when(F.col("text_body").isNull() | (F.size(_data_lines(F.col("text_body"))) == 0), "no data lines")
              .when(F.size("_header") < 3, "fewer than three columns"))
    d = d.withColumn("_reason", reason)
    quarantine = d.filter(F.col("_reason").isNotNull()).select("file_id", "file_name", "encoding",
                                                               F.col("_reason").alias("reason"))
    rows = _parsed_lines(d.filter(F.col("_reason").isNull()), width)
    measures = F.slice("_header", 3, F.size("_header") - 2)
    cells = rows.select("file_id", "line", "_f", F.posexplode(measures).alias("_j", "column"))
    return cells.select("file_id", "line", "column", F.element_at("_f", 1).alias("country"),
                        F.element_at("_f", 2).try_cast("int").alias("year"),
                        _number(F.element_at("_f", F.col("_j") + 3)).alias("value")), quarantine


def _factor(name: Column) -> Column:
    """TWh per unit of a measure, by the unit that its name carries; without one it counts as TWh."""
    factor = None
    for marker, unit in UNIT_MARKERS:
        hit = name.contains(marker)
        value = F.lit(TWH_PER_UNIT[unit])
        factor = F.when(hit, value) if factor is None else factor.when(hit, value)
    return factor.otherwise(F.lit(1.0))


@dataclass
class UploadPanel:
    """One panel over all uploaded files, and what was set aside on the way."""
    panel: DataFrame
    files_aside: DataFrame
    lines_aside: DataFrame
    unitless: DataFrame


def upload_panel(files: DataFrame) -> UploadPanel:
    """The newest line of every country and year over all files, in TWh.

    Country and year are found by their headers; every other column that is not known to hold something
    else is a measure, and a line's value is its first measure that is set. The line from the file
    received last wins, then that of the larger ``file_id``, then the later line. Files without country, year
    or any measure are set aside, as are lines without a country or an integer year. ``unitless``
    lists measures whose names carry no unit and are taken as TWh.
    """
    decoded = decode_uploads(files)
    width = _widest(decoded)
    names = F.col("_header")
    other = F.array(*[F.lit(c) for c in NON_MEASURES])
    d = _header_names(decoded, width).withColumn("_measures", F.filter(
        F.sequence(F.lit(0), F.greatest(F.size(names) - 1, F.lit(0))),
        lambda i: ~F.array_contains(other, F.get(names, i))))
    d = d.withColumn("_reason", F.when(F.coalesce(F.array_position(names, F.lit("country")), F.lit(0)) == 0, "no country column")
                     .when(F.array_position(names, F.lit("year")) == 0, "no year column")
                     .when(F.size("_measures") == 0, "no measure"))
    good = d.filter(F.col("_reason").isNull())
    factors = F.transform("_measures", lambda i: _factor(F.get(names, i)))
    lines = _parsed_lines(good.withColumn("_factors", factors), width, "received_at", "_measures", "_factors")

    def field(name: str) -> Column:
        return F.get("_f", F.array_position(names, F.lit(name)).cast("int") - 1)

    values = F.transform("_measures", lambda i, k: _number(F.get("_f", i)) * F.get("_factors", k))
    lines = lines.select("file_id", "line", "received_at", strip_ws(field("country")).alias("country"),
                         field("year").try_cast("int").alias("year"),
                         F.get(F.filter(values, lambda v: v.isNotNull()), F.lit(0)).alias("total_energy_twh"))
    keyed = F.coalesce(F.col("country") != "", F.lit(False)) & F.col("year").isNotNull()
    newest = latest_per_key(lines.filter(keyed), ["country", "year"], [F.col("received_at"), F.col("file_id"), F.col("line")],
                            ["total_energy_twh", "file_id"])
    named = good.select("file_id", F.explode(F.transform("_measures", lambda i: F.get(names, i))).alias("column"))
    marked = F.lit(False)
    for marker, _ in UNIT_MARKERS:
        marked = marked | F.col("column").contains(marker)
    return UploadPanel(newest, d.filter(F.col("_reason").isNotNull()).select("file_id", "file_name", F.col("_reason").alias("reason")),
                       lines.filter(~keyed), named.filter(~marked))

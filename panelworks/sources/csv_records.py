"""Records of CSV files whose quoted texts hold line breaks, found in all parts of a file at once.

A line break ends a record only outside quotes. Whether a part of a file starts inside quotes depends on how many quotes
stand before it, so the quotes of all parts are counted first and summed along the file. Every part then knows its
records; one that runs over the end of its part is put together from the pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.session import materialize


def file_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of text as bytes, with its ``file`` and the ``start`` of the part of the file that holds it."""
    return spark.read.option("lineSep", "\n").text(paths).select(
        F.col("value").cast("binary").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"))


def file_parts(lines: DataFrame) -> DataFrame:
    """Per part of a file: whether it and the next part start ``inside`` quotes, and whether the whole file is UTF-8."""
    text = F.col("line").cast("string")
    quotes = F.octet_length("line") - F.octet_length(F.replace(text, F.lit('"'), F.lit("")))
    parts = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"), F.bool_and(F.is_valid_utf8(text)).alias("utf8"))
    return materialize(parts.selectExpr(
        "file", "start", "sum(quotes) OVER (PARTITION BY file ORDER BY start) % 2 = 1 AS next_inside",
        "(sum(quotes) OVER (PARTITION BY file ORDER BY start) - quotes) % 2 = 1 AS inside",
        "bool_and(utf8) OVER (PARTITION BY file) AS utf8"))


class _Joiner:
    """Joins the lines of one part of a file to records; lines come in order, some at a time."""

    def __init__(self, file: str, start: int, inside: bool):
        self.file, self.start, self.inside = file, start, inside
        self.begun_before, self.open, self.header = inside, [], start == 0

    def add(self, lines: pa.Array) -> tuple[pa.Array, list[tuple]]:
        """The records of one line each, and the others as ``(text, piece)``; a piece is 0 if begun before this part."""
        after = (np.cumsum(pc.count_substring(lines, '"').to_numpy()) + self.inside) % 2
        before = np.concatenate(([self.inside], after[:-1]))
        single = (before == 0) & (after == 0)
        others = []
        if self.header and single[0]:
            single[0], self.header, first = False, False, 1
        else:
            first = 0
        for i in np.flatnonzero(~single[first:]) + first:
            self.open.append(lines[int(i)].as_py())
            if not after[i]:
                others += self.close(0 if self.begun_before else None)
        self.inside = bool(after[-1])
        return lines.filter(pa.array(single)), others

    def close(self, piece: int | None) -> list[tuple]:
        text, self.open, self.begun_before = "\n".join(self.open), [], False
        if self.header:
            self.header = False
            return []
        return [(text, piece)]

    def end(self) -> list[tuple]:
        return self.close(0 if self.begun_before else 1) if self.open else []


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = None

    def rows(part: _Joiner, singles: pa.Array, others: list[tuple]) -> pa.RecordBatch:
        n = len(singles) + len(others)
        return pa.RecordBatch.from_arrays([
            pa.array([part.file] * n, pa.string()), pa.array(np.full(n, part.start, dtype=np.int64)),
            pa.concat_arrays([pa.nulls(len(singles), pa.int32()), pa.array([p for _, p in others], pa.int32())]),
            pa.concat_arrays([singles.cast(pa.string()), pa.array([t for t, _ in others], pa.string())]),
        ], names=["file", "start", "piece", "record"])

    none = pa.array([], pa.string())
    for batch in batches:
        files, starts, inside, lines = batch.columns
        if not len(lines):
            continue
        place = np.stack([files.dictionary_encode().indices.to_numpy(), starts.to_numpy()])
        cuts = [0, *(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1).tolist(), len(lines)]
        for a, b in zip(cuts, cuts[1:]):
            here = (files[a].as_py(), starts[a].as_py())
            if part is None or here != (part.file, part.start):
                if part:
                    yield rows(part, none, part.end())
                part = _Joiner(*here, inside[a].as_py())
            yield rows(part, *part.add(lines.slice(a, b - a)))
    if part:
        yield rows(part, none, part.end())


def csv_records(spark: SparkSession, paths: str | list[str], encoding: str | None = None) -> DataFrame:
    """``file`` and ``record``: every record of headed CSV files as one text, without the headers and empty lines.

    Without an ``encoding`` each file counts as UTF-8 if it is valid, else as Latin-1. Quotes within quoted texts
    are doubled. Large files are read by several tasks.
    """
    lines = file_lines(spark, paths)
    parts = F.broadcast(file_parts(lines))  # one row for each part, by default 128 MB of text
    missing = F.raise_error(F.lit("the files were cut into other parts while they were read"))
    decoded = F.decode("line", encoding) if encoding and encoding.upper() != "UTF-8" else F.col("line").cast("string")
    if not encoding:
        decoded = F.when(F.col("utf8"), decoded).otherwise(F.decode("line", "ISO-8859-1"))
    told = lines.join(parts, ["file", "start"], "left").select(
        "file", "start", F.coalesce("inside", missing.cast("boolean")).alias("inside"), "next_inside", decoded.alias("line"))
    schema = "file string, start long, piece int, record string"
    whole = told.drop("next_inside").mapInArrow(_joined, schema).where("piece IS NULL").select("file", "record")
    pieces = told.where("inside OR next_inside").drop("next_inside").mapInArrow(_joined, schema).where("piece IS NOT NULL")
    # A piece that begins a record comes last in its part; those begun before follow it in later parts.
    numbered = pieces.withColumn("number", F.expr("sum(piece) OVER (PARTITION BY file ORDER BY start, piece)"))
    mended = (numbered.groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("start", "piece", "record"))).alias("p"))
              .select("file", F.array_join("p.record", "\n").alias("record")))
    ended = F.regexp_replace("record", "\r$", "")
    return whole.union(mended).select("file", ended.alias("record")).where("record <> ''")

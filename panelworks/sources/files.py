"""File readers: headed CSV, CSV in mixed encodings, workbooks, and the lookup tables.

CSV cells are read as text, NA tokens become NULL, and each column takes the
narrowest of integer, double or text that every non-NULL cell fits, found
with one aggregate pass of ``try_cast`` checks.
"""

from __future__ import annotations

import csv
import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators.columns import standardize_columns
from panelworks.operators.enrich import gdp_table, population_table
from panelworks.session import materialize
from panelworks.sources.csv_records import csv_records, file_lines
from panelworks.sources.uploads import NA_TOKENS
from panelworks.sources.workbooks import cell_as, workbook_table

# Cell texts that mean "no value" in CSV files.
CSV_NA_TOKENS = ["", "NA", "N/A", "n/a", "#N/A", "null", "NULL", "nan", "NaN"]
BROADCAST_FILES = 100_000
CSV_EXTENSIONS = (".csv", ".txt")
WORKBOOK_EXTENSIONS = (".xlsx",)


def null_na_tokens(df: DataFrame, tokens: list[str] = NA_TOKENS) -> DataFrame:
    """Text cells equal to an NA token become NULL."""
    return df.select(*[F.when(F.col(f"`{c}`").isin(*tokens), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
                       for c in df.columns])


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each text column to int, double or keep it as text, by what all its values fit.

    One aggregate job decides every column at once.
    """
    checks = []
    for c in df.columns:
        v = F.col(f"`{c}`")
        checks.append(F.bool_and(v.isNull() | F.expr(f"try_cast(`{c}` AS bigint)").isNotNull()).alias(f"i_{c}"))
        checks.append(F.bool_and(v.isNull() | F.expr(f"try_cast(`{c}` AS double)").isNotNull()).alias(f"d_{c}"))
        checks.append(F.count(v).alias(f"n_{c}"))
    row = df.agg(*checks).first()
    out = []
    for c in df.columns:
        if row[f"n_{c}"] and row[f"i_{c}"]:
            out.append(F.expr(f"try_cast(`{c}` AS bigint)").cast("int" if c.lower() == "year" else "bigint").alias(c))
        elif row[f"n_{c}"] and row[f"d_{c}"]:
            out.append(F.expr(f"try_cast(`{c}` AS double)").alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(*out)


def _header_lines(spark: SparkSession, paths: str | list[str], encoding: str | None) -> DataFrame:
    """The first line of every file: ``_file`` and ``_head``. Without an encoding, headers are UTF-8 if valid, else Latin-1."""
    first = file_lines(spark, paths).withColumn("place", F.monotonically_increasing_id()).where("start = 0")
    heads = first.groupBy(F.col("file").alias("_file")).agg(F.min_by("line", "place").alias("_head"))
    text = F.decode("_head", encoding) if encoding else F.when(
        F.is_valid_utf8(F.col("_head").cast("string")), F.decode("_head", "UTF-8")).otherwise(F.decode("_head", "ISO-8859-1"))
    return heads.withColumn("_head", F.regexp_replace(text, "^\ufeff|\r$", ""))


def _column_names(header_line: str) -> list[str]:
    """Names in a header line; a blank or repeated one gets its position."""
    names = []
    for i, name in enumerate(next(csv.reader([header_line]), [])):
        names.append(f"_c{i}" if not name else f"{name}{i}" if name in names else name)
    return names


def _headed(spark: SparkSession, paths: str | list[str], encoding: str | None, multi_line: bool) -> DataFrame:
    """All CSV files as text columns, every value under the name that its own file gives the column.

    Header lines are found in one pass over the plain text. Only files whose headers differ need the
    lookup from file to header, which is broadcast up to ``BROADCAST_FILES`` files.
    """
    heads = materialize(_header_lines(spark, paths, encoding))
    layouts = {r["_head"]: _column_names(r["_head"]) for r in heads.select("_head").distinct().orderBy("_head").toLocalIterator()}
    width = max(map(len, layouts.values()), default=0)
    if not width:
        raise ValueError(f"no header line in {paths}")
    schema = ", ".join(f"_f{i} string" for i in range(width))
    if multi_line or not encoding:
        parsed = F.from_csv("record", schema, {"escape": '"', "multiLine": "true"})
        cells = csv_records(spark, paths, encoding).select(F.col("file").alias("_path"), parsed.alias("cells")).select("_path", "cells.*")
    else:
        cells = spark.read.option("header", True).option("encoding", encoding).option("escape", '"').schema(schema).csv(paths)
        cells = cells.withColumn("_path", F.col("_metadata.file_path"))
    if len(layouts) == 1:
        return cells.drop("_path").toDF(*next(iter(layouts.values())))
    lookup = F.broadcast(heads) if heads.count() <= BROADCAST_FILES else heads
    cells = cells.join(lookup, F.col("_path") == F.col("_file"))
    return cells.select(*[
        F.coalesce(*[F.when(F.col("_head") == head, F.col(f"_f{names.index(c)}")) for head, names in layouts.items() if c in names])
        .alias(c) for c in dict.fromkeys(c for names in layouts.values() for c in names)])


def read_csv(spark: SparkSession, path: str, types: dict[str, str] | None = None, encoding: str = "UTF-8",
             multi_line: bool = False) -> DataFrame:
    """A headed CSV file or folder with NA tokens as NULL and inferred (or declared) types.

    Files may order their columns differently. ``types`` maps column names to Spark SQL types; a cell
    that does not fit its declared type becomes NULL, and so does NaN.  The declared columns come first.
    With ``multi_line`` quoted texts may hold line breaks (see ``csv_records``).
    """
    raw = null_na_tokens(_headed(spark, path, encoding, multi_line), CSV_NA_TOKENS)
    if types is None:
        return infer_types(raw)
    declared = [F.expr(f"try_cast(`{c}` AS {t})").alias(c) for c, t in types.items() if c in raw.columns]
    return raw.select(*declared, *[F.col(f"`{c}`") for c in raw.columns if c not in types])


def read_csv_encoded(spark: SparkSession, path: str) -> DataFrame:
    """CSV files whose encoding varies per file: UTF-8 when valid, else Latin-1.

    One aggregate over all lines decides each file's encoding; lines are decoded one by one.
    """
    return infer_types(null_na_tokens(_headed(spark, path, None, True)))


def read_workbooks(spark: SparkSession, path: str, types: dict[str, str] | None = None) -> DataFrame:
    """The first sheet of every ``.xlsx`` workbook under ``path`` as one table, with the first row as header.

    All columns are kept: a repeated header gets a number (``v``, ``v.1``). NA tokens are NULL. Types are inferred as in
    :func:`read_csv` unless ``types`` declares them by name; a cell that does not fit becomes NULL.
    """
    raw = null_na_tokens(workbook_table(spark, path), CSV_NA_TOKENS)
    if types is None:
        return infer_types(raw)
    return raw.select(*[cell_as(F.col(f"`{c}`"), types[c]).alias(c) if c in types else F.col(f"`{c}`") for c in raw.columns])


def read_table_file(spark: SparkSession, path: str) -> DataFrame:
    """Pick the reader by extension; an unknown extension raises."""
    ext = os.path.splitext(path.rstrip("/"))[1].lower()
    if ext in CSV_EXTENSIONS:
        return read_csv(spark, path)
    if ext in WORKBOOK_EXTENSIONS:
        return read_workbooks(spark, path)
    if ext == ".parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unsupported file type {ext!r}: {path}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_lookup(spark: SparkSession, path: str | None, kind: str, policy: str = "warn") -> DataFrame | None:
    """Population or GDP lookup with standard headers; a missing file follows ``policy``.

    ``error`` raises, ``warn`` warns and returns None, ``skip`` returns None.
    A table without the needed columns also gives None under warn and skip.
    """
    if policy not in ("error", "warn", "skip"):
        raise ValueError(f"unknown policy {policy!r}")
    if path is None or not _exists(spark, path):
        if policy == "error":
            raise FileNotFoundError(f"{kind} table not found: {path}")
        if policy == "warn":
            warnings.warn(f"{kind} table not found: {path}; ratios are skipped", stacklevel=2)
        return None
    raw = standardize_columns(read_table_file(spark, path))
    try:
        return population_table(raw) if kind == "population" else gdp_table(raw)
    except ValueError:
        if policy == "error":
            raise
        if policy == "warn":
            warnings.warn(f"{kind} table {path} lacks the needed columns", stacklevel=2)
        return None


def read_population(spark: SparkSession, path: str | None, policy: str = "warn") -> DataFrame | None:
    return read_lookup(spark, path, "population", policy)


def read_gdp(spark: SparkSession, path: str | None, policy: str = "warn") -> DataFrame | None:
    return read_lookup(spark, path, "gdp", policy)


def read_cleaned(spark: SparkSession, candidates: list[str]) -> DataFrame:
    """The first cleaned table that exists among ``candidates``; none raises."""
    for path in candidates:
        if _exists(spark, path):
            return read_table_file(spark, path) if os.path.splitext(path)[1] else spark.read.parquet(path)
    raise FileNotFoundError(f"no cleaned table among {candidates}")

"""Panels turned into text documents, and documents cut into chunks.

Documents are rows ``(doc_id, doc_type, country, year, text)``; chunks keep
the document's metadata plus ``chunk_no`` and the character offset
``start``.  A greedy cut needs a loop, so a small Arrow-batched helper
finds each text's boundaries and returns the chunks themselves, some at a
time: neither the output nor the memory grows with the chunks of a long document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from panelworks.functions.numbers import SUM_TYPE, safe_ratio
from panelworks.operators.columns import quality_label
from panelworks.operators.rankings import top_by_value

V = "total_energy_twh"
FLAG = "data_quality_flag"

CHUNK_SIZE = 1000
CHUNK_OVERLAP = 200
#: Groups of entities for each place of a period's list of largest values.
GROUPS_PER_PLACE = 8
#: Characters of chunks that a task holds at a time.
CHARS_AT_ONCE = 1_000_000
# Preferred cut points, best first: paragraph break, line break, space.
SEPARATORS = ("\n\n", "\n", " ")


def _num(c: Column, decimals: int) -> Column:
    return F.format_number(c, decimals)


def _or_na(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("N/A"))


def _line(label: str, c: str, decimals: int, unit: str = "") -> Column:
    """A labelled number line, NULL (and so left out by concat_ws) when the value is NULL."""
    return F.when(F.col(c).isNotNull(), F.concat(F.lit(label), _num(F.col(c), decimals), F.lit(unit)))


def summary_document(raw: DataFrame, entity: str = "country", period: str = "year") -> DataFrame:
    """One document describing a table: rows, entities, period span and column names."""
    cols = F.array(*[F.lit(c) for c in raw.columns])
    agg = raw.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(entity).alias("n_countries"),
                  F.min(period).cast("int").alias("first_year"), F.max(period).cast("int").alias("last_year"))
    text = F.concat_ws("\n",
                       F.lit("Energy dataset summary"),
                       F.concat(F.lit("Total records: "), _or_na("n_rows")),
                       F.concat(F.lit("Countries: "), _or_na("n_countries")),
                       F.concat(F.lit("Years covered: "), _or_na("first_year"), F.lit(" to "), _or_na("last_year")),
                       F.concat(F.lit("Columns: "), F.array_join(cols, ", ")))
    return agg.select(F.lit("summary").alias("doc_type"), "n_rows", "n_countries", "first_year", "last_year",
                      cols.alias("columns"), text.alias("text"))


def country_facts(panel: DataFrame, population: DataFrame | None, base_year: int = 2000,
                  entity: str = "country", period: str = "year") -> DataFrame:
    """Per entity: span, rows, latest value, per-capita value and growth since ``base_year``.

    Population is matched at the entity's own last period; repeated lookup
    keys take the smallest non-NULL population, so the join cannot multiply
    entities.
    """
    g = panel.groupBy(entity).agg(
        F.min(period).cast("int").alias("first_year"), F.max(period).cast("int").alias("last_year"),
        F.count(F.lit(1)).alias("n_rows"), F.max_by(F.col(V), F.col(period)).alias("latest_twh"),
        F.max(F.when(F.col(period) == base_year, F.col(V))).alias("_base"))
    if population is not None:
        pop = (population.filter(F.col("population").isNotNull())
               .groupBy(entity, F.col(period).alias("last_year")).agg(F.min("population").alias("_pop")))
        g = g.join(pop, [entity, "last_year"], "left")
    else:
        g = g.withColumn("_pop", F.lit(None).cast("double"))
    span = F.try_divide(F.lit(1.0), (F.col("last_year") - F.lit(base_year)).cast("double"))
    growth = F.when(F.col("_base") > 0,
                    (F.pow(F.col("latest_twh") / F.col("_base"), span) - 1) * 100)
    return g.select(entity, "first_year", "last_year", "n_rows", "latest_twh",
                    safe_ratio("latest_twh", "_pop").alias("per_capita"), growth.alias("growth_pct"))


def quality_notes(panel: DataFrame, entity: str = "country", flag: str = "data_quality_flag") -> DataFrame:
    """Per entity, ``quality``: its rows counted by quality label, such as ``original 58, interpolated 2``."""
    counts = panel.groupBy(entity, F.col(flag).alias("_flag")).agg(F.count(F.lit(1)).alias("_n"))
    listed = F.array_sort(F.collect_list(F.struct("_flag", F.concat_ws(" ", quality_label("_flag"), F.col("_n")).alias("note"))))
    return counts.groupBy(entity).agg(F.array_join(listed["note"], ", ").alias("quality"))


def country_documents(facts: DataFrame, entity: str = "country", notes: DataFrame | None = None) -> DataFrame:
    """One document per entity from :func:`country_facts`; lines for NULL values are left out.

    With ``notes`` from :func:`quality_notes` it also tells how the entity's rows are flagged.
    """
    if notes is not None:
        facts = facts.join(notes, entity, "left")
    quality = [F.concat(F.lit("Data quality: "), F.col("quality"))] if notes is not None else []
    text = F.concat_ws("\n",
                       F.concat(F.lit("Country: "), F.col(entity)),
                       F.concat(F.lit("Years covered: "), F.col("first_year").cast("string"), F.lit(" to "),
                                F.col("last_year").cast("string"), F.lit(" ("),
                                F.col("n_rows").cast("string"), F.lit(" records)")),
                       _line("Latest energy consumption: ", "latest_twh", 2, " TWh"),
                       _line("Energy per capita: ", "per_capita", 4, " TWh per million people"),
                       _line("Average annual growth since 2000: ", "growth_pct", 2, "%"), *quality)
    return facts.withColumn("text", text).drop("quality")


def year_documents(panel: DataFrame, k: int = 10, entity: str = "country", period: str = "year") -> DataFrame:
    """One document per period: its ``k`` largest values and the total over all entities.

    Only values that can be among the ``k`` largest are sorted: each period's entities are dealt into groups, and the
    ``k``-th largest of the groups' maxima is a value that the ``k`` largest all reach.
    """
    groups = panel.groupBy(period, F.pmod(F.xxhash64(entity), F.lit(GROUPS_PER_PLACE * k)).alias("_group")).agg(
        F.sum(F.col(V).cast(SUM_TYPE)).alias("_sum"), F.max(V).alias("_max"))
    totals = groups.groupBy(period).agg(F.coalesce(F.sum("_sum").cast("double"), F.lit(0.0)).alias("total_twh"),
                                        F.get(F.sort_array(F.collect_list("_max"), asc=False), F.lit(k - 1)).alias("_least"))
    least = totals.select(F.col(period).alias("_period"), "_least")
    high = panel.join(F.broadcast(least), F.col(period) == F.col("_period")).where(F.col("_least").isNull() | (F.col(V) >= F.col("_least")))
    totals = totals.drop("_least")
    top = top_by_value(high, k, V, entity, partition=[period])
    lists = top.groupBy(period).agg(F.array_sort(F.collect_list(F.struct("rank", entity, V))).alias("_t"))
    out = totals.join(lists, period, "left")
    out = out.select(F.col(period).cast("int"), "total_twh",
                     F.coalesce(F.col(f"_t.{entity}"), F.array().cast("array<string>")).alias("top_countries"),
                     F.coalesce(F.col(f"_t.{V}"), F.array().cast("array<double>")).alias("top_values"))
    ranked = F.transform(
        F.arrays_zip("top_countries", "top_values"),
        lambda x, i: F.concat((i + 1).cast("string"), F.lit(". "), x["top_countries"], F.lit(": "),
                              _num(x["top_values"], 2), F.lit(" TWh")))
    text = F.concat_ws("\n",
                       F.concat(F.lit("Year: "), F.col(period).cast("string")),
                       F.concat(F.lit("Total energy consumption of all countries: "), _num(F.col("total_twh"), 2),
                                F.lit(" TWh")),
                       F.lit("Top consumers:"), F.array_join(ranked, "\n"))
    return out.select("*", text.alias("text"))


def chunk_bounds(text: str | None, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> list[int]:
    """Greedy chunk boundaries of one text as a flat list [start0, end0, start1, end1, ...].

    A chunk ends after the last paragraph break, else line break, else space
    found in the second half of its window, else at the window's end.  The
    next chunk starts just after the first space within ``overlap``
    characters before that end, else at the end itself.
    """
    if not text:
        return []
    n, start, out = len(text), 0, []
    while True:
        if n - start <= size:
            out += [start, n]
            return out
        limit = start + size
        end = limit
        for sep in SEPARATORS:
            i = text.rfind(sep, start + size // 2, limit)
            if i != -1:
                end = i + len(sep)
                break
        out += [start, end]
        lo = max(start + 1, end - overlap)
        j = text.find(" ", lo, end)
        start = j + 1 if j != -1 else end


def _chunk_rows(size: int, overlap: int):
    """Batches of ``(*other columns, text)`` to batches of ``(*other columns, chunk_no, start, text)``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others, texts = batch.columns[:-1], batch.column(batch.num_columns - 1)
            lengths = pc.utf8_length(texts)
            if (pc.max(lengths).as_py() or 0) <= size:  # every text is a chunk of its own
                filled = np.flatnonzero(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False))
                yield _chunk_batch(others, filled, np.zeros(len(filled), np.int32), np.zeros(len(filled), np.int32), texts.take(pa.array(filled)))
                continue
            row, number, start, text, held = [], [], [], [], 0
            for i in range(batch.num_rows):
                whole = texts[i].as_py()
                bounds = chunk_bounds(whole, size, overlap)
                for no in range(len(bounds) // 2):
                    first, end = bounds[2 * no:2 * no + 2]
                    row.append(i)
                    number.append(no)
                    start.append(first)
                    text.append(whole[first:end])
                    held += end - first
                    if held >= CHARS_AT_ONCE:
                        yield _chunk_batch(others, row, number, start, text)
                        row, number, start, text, held = [], [], [], [], 0
            if row:
                yield _chunk_batch(others, row, number, start, text)
    return cut


def _chunk_batch(others: list[pa.Array], row: Sequence[int], number: Sequence[int], start: Sequence[int], text: Sequence[str]) -> pa.RecordBatch:
    columns = [*[c.take(pa.array(row)) for c in others], pa.array(number, pa.int32()), pa.array(start, pa.int32()), pa.array(text, pa.string())]
    return pa.RecordBatch.from_arrays(columns, [f"c{i}" for i in range(len(columns))])


def chunk_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                    keep: list[str] | None = None) -> DataFrame:
    """One row per chunk: id, ``chunk_no`` from 0, ``start`` offset and chunk text.

    Chunks have 1 to ``size`` characters, overlap the previous one by at most
    ``overlap`` and cover the whole text; an empty text gives none.  Offsets
    and lengths count Unicode code points.
    """
    others = [id_col, *(keep or [])]
    texts = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(others)], F.col(text_col).cast("string").alias("text"))
    schema = StructType([StructField(f.name, f.dataType) for f in texts.schema.fields[:-1]])
    n = len(others)
    schema = schema.add(f"c{n}", IntegerType()).add(f"c{n + 1}", IntegerType()).add(f"c{n + 2}", StringType())
    rows = texts.mapInArrow(_chunk_rows(size, overlap), schema)
    return rows.select(F.col("c0").alias(id_col), F.col(f"c{n}").alias("chunk_no"), *[F.col(f"c{i}").alias(c) for i, c in enumerate(others) if i],
                       F.col(f"c{n + 1}").alias("start"), F.col(f"c{n + 2}").alias(text_col))

"""Removal of passages that an earlier document, or the same one, already has.

Texts are cut into parts: their lines, and within a line its sentences. Every run of three
consecutive parts is a window, and so are one or two parts that are as long as a passage by
themselves, and a whole text of fewer than three parts. Windows overlap, so a longer repeated
passage shows as a chain of repeated windows, whose parts together are its text.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from panelworks.llm.frames import bound_batches, packed, text_key
from panelworks.session import materialize

WINDOW = 3
#: One or two parts of at least so many characters are a passage.
LONG = 250
#: One document in so many is looked at for frequent windows, before all windows are moved.
LOOKED_AT = 32
#: A window found so often among these documents is spread over tasks, so many of its places in each.
FREQUENT = 64
#: Frequent windows that are spread. Any other one holds less than one place in so many.
MOST_SPREAD = 10_000
#: Places where a part starts: after a line feed, and after a sentence. Its last characters must hold no other end
#: mark, so that abbreviations and initials ("Proc. Natl. Acad.") are not taken for sentences. Only the line itself
#: decides on its parts, so that equal lines have equal ones.
#: The first condition only saves time: it rules out places after letters, digits and most marks.
PART_START = (r"""(?<![!-\u3001\u3003-\uFF00])(?:(?<=\n)|(?<=[.!?…"”’») \t][ \t])(?=\S)(?<=[.!?…]["”’»)]?[ \t]{1,2})"""
              r"""(?<=[^.!?…\n]{20}[.!?…]["”’»)]?[ \t]{1,2})|(?<=[。！？])(?=\S)(?<=[^。！？\n]{8}[。！？]))""")


def text_parts(text: Column) -> Column:
    """The lines and sentences of a text, each with the white space after it; joined they are the text."""
    return F.split(text, PART_START)


def _windows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per window that has a letter or digit: its 128-bit hash, document, first part and number of parts.

    White space at the end of a part does not count. Each part is hashed once per document; windows combine these
    hashes, and only they leave the row.
    """
    trimmed = F.transform(text_parts(F.col(text)), lambda part: F.rtrim(part, F.lit(" \t\r\n")))
    parts = docs.where(F.col(text).isNotNull()).select(
        F.col(doc_id).alias("_doc"), _name(text).alias("_text"),
        F.transform(trimmed, lambda part: F.struct(
            F.xxhash64(part).alias("a"), F.xxhash64(F.lit("second"), part).alias("b"), F.length(part).alias("size"),
            F.rlike(part, F.lit(r"[\p{L}\p{N}]")).alias("filled"))).alias("_parts"))

    def window(n: int, counts: str) -> str:
        a, b = (", ".join(f"_parts[i + {k}].{name}" for k in range(n)) for name in "ab")
        filled = " OR ".join(f"_parts[i + {k}].filled" for k in range(n))
        return (f"CASE WHEN i + {n} <= size(_parts) AND ({counts}) THEN named_struct('part', i, 'n', {n}, "
                f"'filled', {filled}, 'a', xxhash64({n}, {a}), 'b', xxhash64({n}, {b})) END")

    one, two = "_parts[i].size", "_parts[i + 1].size"
    windows = [window(1, f"size(_parts) = 1 OR {one} >= {LONG}"),
               window(2, f"size(_parts) = 2 OR ({one} < {LONG} AND {two} < {LONG} AND {one} + {two} >= {LONG})"),
               window(WINDOW, "true")]
    found = f"flatten(transform(sequence(0, size(_parts) - 1), i -> array({', '.join(windows)})))"
    return parts.select("_doc", "_text", F.expr(f"inline_outer({found})")).where("filled").drop("filled")


def _name(text: str) -> Column:
    """``text_key`` as 16 bytes, never NULL."""
    return F.coalesce(F.unhex(text_key(F.col(text))), F.lit(b""))


def _frequent(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The most frequent windows ``a``, ``b``, at most ``MOST_SPREAD``, and over how many tasks to spread each.

    This only balances the work: a window that is missed here is treated alike, in one task. The rows are written,
    so that a repeated task spreads its windows as the first one did.
    """
    some = docs.where(F.pmod(F.xxhash64(F.col(doc_id), F.length(text)), F.lit(LOOKED_AT)) == 0)
    counts = _windows(some, doc_id, text).groupBy("a", "b").agg(F.count("*").alias("_n")).where(F.col("_n") >= FREQUENT)
    return materialize(counts.orderBy(F.desc("_n"), "a", "b").limit(MOST_SPREAD)
                       .select("a", "b", F.ceil(F.col("_n") / FREQUENT + 1).alias("_tasks")))


def _spread_windows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """All windows, equal ones together, but frequent ones spread by their documents; ``_task`` tells their shares apart."""
    share = F.coalesce(F.pmod(F.xxhash64("_doc", "_text"), "_tasks"), F.lit(-1))
    return (_windows(docs, doc_id, text).where("a IS NOT NULL AND b IS NOT NULL")
            .join(F.broadcast(_frequent(docs, doc_id, text)), ["a", "b"], "left")
            .select("a", "b", "_doc", "_text", "part", "n", share.alias("_task")).repartition("a", "b", "_task"))


def repeated_parts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document with repeated passages, the sorted numbers of the parts to remove.

    A window is repeated if the same parts start earlier: in a document with a smaller
    id (NULL ids come last, equal ids are ordered by a hash of the text), or further up.
    Fully equal rows count as one document. Columns: ``_doc``, ``_text`` (a hash of the text), ``_removed``.
    """
    # All uses of the windows read the same columns of one shuffle, so that windows are made and moved once.
    windows = _spread_windows(docs, doc_id, text)
    place = F.struct(F.col("_doc").isNull().alias("no_id"), "_doc", "_text", "part", "n")
    own = windows.groupBy("a", "b", "_task").agg(F.min(place).alias("_first"), F.max(place).alias("_last"),
                                                 F.max("_task").alias("_spread"))
    frequent = own.where("_spread >= 0").groupBy("a", "b").agg(F.min("_first").alias("_of_all"))
    first = (own.join(F.broadcast(frequent), ["a", "b"], "left").where("_of_all IS NOT NULL OR _first != _last")
             .select("a", "b", "_task", F.coalesce("_of_all", "_first").alias("_first")))
    later = windows.join(first, ["a", "b", "_task"]).where(place != F.col("_first"))
    covered = F.flatten(F.collect_set(F.sequence("part", F.col("part") + F.col("n") - 1)))
    return later.groupBy("_doc", "_text").agg(F.sort_array(F.array_distinct(covered)).alias("_removed"))


@F.pandas_udf(StructType([StructField("text", StringType()), StructField("lines", IntegerType())]))
def without_parts(parts: pd.Series, removed: pd.Series) -> pd.DataFrame:
    """The text without the parts whose numbers are given, and how many lines lost some; NULL without parts."""
    def one(whole, numbers):
        if whole is None:
            return None, 0
        gone = set(numbers.tolist())
        lines, kept, lost, shorter = [], [], False, 0
        for i, part in enumerate(whole):
            if i in gone:
                lost = True
            else:
                kept.append(part)
            if part.endswith("\n") or i == len(whole) - 1:
                if kept:
                    line = "".join(kept)
                    lines.append(line.rstrip() if i in gone else line.removesuffix("\n"))
                shorter += lost
                kept, lost = [], False
        return "\n".join(lines), shorter
    return pd.DataFrame([one(p, r) for p, r in zip(parts, removed)], columns=["text", "lines"])


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace ``text`` by what is left without repeated passages and add ``removed_lines``.

    ``removed_lines`` counts the lines that went or lost sentences. Texts without a letter or digit and NULL texts
    stay as they are. A document made up of repeated passages only, such as a copy, keeps an empty text. What is left
    keeps its order and spelling.
    """
    bound_batches(docs.sparkSession)
    removed = repeated_parts(docs, doc_id, text).hint("shuffle_hash")
    results = [text, "removed_lines"]
    joined = packed(docs, ["removed_lines"], _id=F.col(doc_id), _own=_name(text), _whole=F.col(text)).join(
        removed, F.col("_id").eqNullSafe(F.col("_doc")) & (F.col("_own") == F.col("_text")), "left")
    parts = F.when(F.col("_removed").isNotNull(), text_parts(F.col("_whole")))
    left = joined.withColumn("_left", without_parts(parts, "_removed"))
    return left.select(*[F.coalesce("_left.text", "_whole").alias(c) if c == text else F.col(f"row.`{c}`")
                         for c in docs.columns if c not in results[1:]],
                       F.coalesce("_left.lines", F.lit(0)).alias("removed_lines"))

"""Byte-level BPE encoding of whole texts, long ones in overlapping windows, and decoding back to bytes.

A long text is cut into windows that overlap. Each window is split into pre-tokens on its
own. The pattern looks only ahead, so where a window and the one before it start a pre-token
at the same place, they agree from there on; the text is cut there, and every piece is encoded
by itself. No cut follows white space, which the pattern splits by what comes after it. The ids equal those of the whole text encoded at once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.llm.frames import bound_batches, packed, text_key

#: The split pattern that belongs to the public byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LARGEST_VOCABULARY = 64 * 1024 * 1024


class ByteBpe:
    """A vocabulary of byte strings and their ranks, read from a ``.tiktoken`` file of at most 64 MB."""

    def __init__(self, spark: SparkSession, ranks_file: str, pattern: str = SPLIT_PATTERN) -> None:
        with open(ranks_file, "rb") as f:
            data = f.read(LARGEST_VOCABULARY + 1)
        if len(data) > LARGEST_VOCABULARY:
            raise ValueError(f"{ranks_file} is larger than {LARGEST_VOCABULARY} bytes")
        self._file = spark.sparkContext.broadcast(data)
        self._pattern = pattern
        bound_batches(spark, 2 * 1024 * 1024)

    def ids(self, text: Column) -> Column:
        """The token ids of each text, without special tokens; NULL for NULL."""
        file, pattern = self._file, self._pattern

        @F.pandas_udf("array<int>")
        def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoding = _encoding(file.value, pattern)
            for texts in batches:
                yield pd.Series([None if t is None else np.array(encoding.encode_ordinary(t), dtype=np.int32)
                                 for t in texts], dtype=object)
        return encoded(text)

    def bytes(self, ids: Column) -> Column:
        """The bytes that the ids stand for; NULL for NULL. An id outside the vocabulary is an error."""
        file = self._file

        @F.pandas_udf("binary")
        def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            piece = {rank: token for token, rank in _ranks(file.value).items()}
            for rows in batches:
                yield pd.Series([None if r is None else b"".join(map(piece.__getitem__, r.tolist())) for r in rows],
                                dtype=object)
        return decoded(ids)

    def encode(self, docs: DataFrame, text: str = "text", window: int = 50_000, overlap: int = 2_000) -> DataFrame:
        """Add ``token_ids`` to ``docs``.

        Texts of more than ``window`` characters are encoded in pieces that different tasks take. If the
        windows of a text do not agree anywhere in an overlap, as in one endless word, it is encoded
        as a whole. Equal long texts are encoded once. NULL counts as an empty text.
        """
        whole = F.coalesce(F.col(text), F.lit(""))
        rows = packed(docs, ["token_ids"], _text=whole)
        short = rows.where(F.length("_text") <= window).select("row.*", self.ids(F.col("_text")).alias("token_ids"))
        long = rows.where(F.length("_text") > window).withColumn("_name", text_key(F.col("_text")))
        pieces = self._pieces(long.select("_name", "_text").dropDuplicates(["_name"]), window, overlap)
        joined = (pieces.withColumn("_ids", self.ids(F.col("_piece"))).groupBy("_name")
                  .agg(F.sort_array(F.collect_list(F.struct("_k", "_ids"))).alias("_parts"))
                  .select(F.col("_name").alias("_of"), F.expr("flatten(transform(_parts, p -> p._ids))").alias("_joined")))
        rest = (long.join(joined, F.col("_name") == F.col("_of"), "left")
                .withColumn("_whole", self.ids(F.when(F.col("_joined").isNull(), F.col("_text"))))
                .select("row.*", F.coalesce("_joined", "_whole").alias("token_ids")))
        return short.unionByName(rest)

    def _pieces(self, texts: DataFrame, window: int, overlap: int) -> DataFrame:
        """``_name``, ``_k`` and ``_piece``: the pieces of every text whose windows all agree with their neighbours."""
        pattern = self._pattern

        @F.pandas_udf("array<string>")
        def windows(text: pd.Series) -> pd.Series:
            return pd.Series([window_texts(t, window, overlap) for t in text], dtype=object)

        @F.pandas_udf("head array<int>, tail array<int>")
        def starts(part: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([pretoken_starts(t, window, overlap, pattern) for t in part], columns=["head", "tail"])

        parts = (texts.select("_name", F.posexplode_outer(windows("_text")).alias("_k", "_part"))
                 .where(F.col("_part").isNotNull()).repartition("_name", "_k"))
        marks = parts.select("_name", "_k", starts("_part").alias("_starts")).select("_name", "_k", "_starts.*")
        along = "OVER (PARTITION BY _name ORDER BY _k)"
        cuts = (marks.withColumn("_next", F.expr(f"lead(head) {along}"))
                .withColumn("_cut", F.array_min(F.array_intersect("tail", "_next")))
                .withColumn("_lost", F.expr("max(_next IS NOT NULL AND _cut IS NULL) OVER (PARTITION BY _name)"))
                .select(F.col("_name").alias("_n"), F.col("_k").alias("_i"), "_lost",
                        F.expr(f"coalesce(lag(_cut) {along}, 0)").alias("_from"),
                        F.coalesce(F.col("_cut") + window, F.lit(window + overlap)).alias("_to"))
                .where(~F.col("_lost")))
        return (parts.join(cuts, (F.col("_name") == F.col("_n")) & (F.col("_k") == F.col("_i")))
                .select("_name", "_k", F.expr("substring(_part, _from + 1, _to - _from)").alias("_piece")))


def _ranks(file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}


def _encoding(file: bytes, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=_ranks(file), special_tokens={})


def window_texts(text: str, window: int, overlap: int) -> list[str]:
    """Windows that start every ``window`` characters and run ``overlap`` into the next; the last is never shorter."""
    count = max(1, -(-(len(text) - overlap) // window))
    return [text[k * window:(k + 1) * window + overlap] for k in range(count)]


def pretoken_starts(part: str, window: int, overlap: int, pattern: str) -> tuple[list[int], list[int]]:
    """Where pre-tokens start in the first ``overlap`` characters, and in those after ``window``, counted from there.

    The latter leave out starts after white space: a piece that ends there would take a run of it as one pre-token.
    """
    head, tail = [], []
    for match in regex.finditer(pattern, part):
        at = match.start()
        if at < overlap:
            head.append(at)
        if at >= window and not part[at - 1].isspace():
            tail.append(at - window)
    return head, tail

"""Ranked lexical search: for each query, the documents whose terms weigh most.

A term weighs more the fewer documents hold it, and counts for less with every repeat and in long documents
(BM25 in whole numbers, so that results repeat to the last digit).

Documents are searched in blocks. Every query term has a bitmap of the block's documents that hold it; intersecting
these groups the documents by the terms that they match. A group's terms bound the score of its members, so groups
are taken by descending bound, and a query is finished once no open group can reach its tenth best document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush, heappushpop

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.llm.frames import bound_batches
from panelworks.session import materialize

#: Queries searched in one pass over the documents: at most about so many, and about so many bytes of text.
QUERIES_AT_ONCE, QUERY_BYTES_AT_ONCE = 2_000, 16 * 1024 * 1024
#: Groups of at most so many documents are scored without splitting them further.
FEW = 32
#: Letters and digits of ASCII and all bytes of other characters stay; A-Z become lower case, the rest blanks.
FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text in order: runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(FOLDED).split() if text else []


def _postings(text: Column, vocabulary: dict[bytes, int]) -> Column:
    """``n_terms`` of a text, and the numbers and counts of those that the vocabulary holds."""
    @F.pandas_udf("n_terms long, terms array<int>, counts array<int>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = terms_of(text)
            held = Counter(found).items()
            known = [(vocabulary[t], n) for t, n in held if t in vocabulary]
            rows.append((len(found), [t for t, _ in known], [n for _, n in known]))
        return pd.DataFrame(rows, columns=["n_terms", "terms", "counts"])
    return counted(text)


class DocumentBlock:
    """Some documents with a bitmap of holders and the largest part of a score for each of their terms."""

    def __init__(self, ids: list, n_terms: list[int], starts: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                 n_docs: int, all_terms: int):
        self.ids, self.starts, self.terms = ids, starts, terms
        length = np.array([25 + 75 * n * n_docs // all_terms for n in n_terms], dtype=np.int64)
        owner = np.repeat(np.arange(len(ids)), np.diff(starts))
        counts = counts.astype(np.int64)
        self.parts = counts * 1_000_000_000 // (1000 * counts + 8 * length[owner])
        order = np.argsort(terms, kind="stable")
        held, first = np.unique(terms[order], return_index=True)
        tops = np.maximum.reduceat(self.parts[order], first).tolist() if len(held) else []
        self.holders, self.tops = {}, dict(zip(held.tolist(), tops))
        for term, rows in zip(held.tolist(), np.split(owner[order], first[1:])):
            present = np.zeros(len(ids), dtype=bool)
            present[rows] = True
            self.holders[term] = int.from_bytes(np.packbits(present, bitorder="little").tobytes(), "little")

    def score(self, doc: int, weights: np.ndarray) -> int:
        own = slice(self.starts[doc], self.starts[doc + 1])
        return int(weights[self.terms[own]] @ self.parts[own])

    def search(self, weights: np.ndarray, terms: list[int], found: list[tuple], best: int) -> None:
        """Bring ``found``, a heap of the ``best`` documents so far, up to date with this block."""
        gains = sorted(((int(weights[t]) * self.tops[t], t) for t in terms if t in self.tops), reverse=True)
        groups = [(-sum(gain for gain, _ in gains), 0, (1 << len(self.ids)) - 1)]
        while groups:
            bound, at, members = heappop(groups)
            if bound == 0 or (len(found) == best and -bound < found[0][0]):
                return
            if at < len(gains) and members.bit_count() > FEW:
                gain, term = gains[at]
                holding = members & self.holders[term]
                for left, group in ((bound, holding), (bound + gain, members ^ holding)):
                    if group:
                        heappush(groups, (left, at + 1, group))
                continue
            while members:
                doc = (members & -members).bit_length() - 1
                members &= members - 1
                score, name = self.score(doc, weights), self.ids[doc]
                entry = (score, name is not None, -(name or 0))
                if score > 0:
                    (heappush if len(found) < best else heappushpop)(found, entry)


def _search_together(docs: DataFrame, queries: list, best: int) -> DataFrame:
    """``query_id``, ``rank``, ``doc_id`` and ``score`` for a bounded list of ``(query_id, text)``."""
    spark = docs.sparkSession
    asked = [Counter(terms_of(text)) for _, text in queries]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*asked)))}
    postings = materialize(docs.select("doc_id", _postings(F.col("text"), vocabulary).alias("p")).select("doc_id", "p.*"))
    n_docs, all_terms = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(vocabulary))]
    wanted = [{vocabulary[t]: n * weight[vocabulary[t]] for t, n in terms.items()} for terms in asked]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [[] for _ in wanted]
        weights = np.zeros(len(weight), dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, n_terms, terms, counts = batch.columns
            block = DocumentBlock(ids.to_pylist(), n_terms.to_pylist(), terms.offsets.to_numpy() - terms.offsets[0].as_py(),
                                  terms.flatten().to_numpy(), counts.flatten().to_numpy(), n_docs, all_terms)
            for query, heap in zip(wanted, found):
                held = list(query)
                weights[held] = list(query.values())
                block.search(weights, held, heap, best)
                weights[held] = 0
        rows = [(q, -name if known else None, score) for q, heap in enumerate(found) for score, known, name in heap]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)],
                                         names=["query", "doc_id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = (postings.mapInArrow(searched, "query long, doc_id long, score long")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best))
    names = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(queries)], "query long, query_id long")
    return ranked.join(F.broadcast(names), "query").select("query_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text", query_id: str = "query_id",
           query_text: str = "text", best: int = 10) -> DataFrame:
    """The ``best`` documents of every query with a score above 0: ``query_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Ids are whole numbers. Equal scores rank by ascending document id, missing ids last. NULL texts have no terms.
    Repeated queries count once; different texts under one query id are ranked each by themselves. Queries reach the
    driver in parts of bounded size, and each part is searched in one pass over all documents.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    asked = queries.select(F.col(query_id).cast("long").alias("query_id"), F.col(query_text).alias("text")).distinct()
    n, size = asked.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = max(1, math.ceil(n / QUERIES_AT_ONCE), math.ceil(size / QUERY_BYTES_AT_ONCE))
    searched = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    part = F.pmod(F.xxhash64("query_id", "text"), F.lit(parts))
    return reduce(DataFrame.union, [_search_together(searched, asked.where(part == i).collect(), best) for i in range(parts)])

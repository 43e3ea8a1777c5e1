"""Chunking laws, documents, encoders and exact nearest neighbours."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelworks.functions.text import strip_ws
from panelworks.operators import documents, retrieval
from panelworks.operators.metric_index import ZoneMap
from panelworks.plans import retrieval_jobs


def _check_chunk_laws(texts: dict, chunks: dict, size=1000, overlap=200):
    for doc_id, text in texts.items():
        parts = sorted(chunks.get(doc_id, []))
        if not text:
            assert parts == []
            continue
        assert [p[0] for p in parts] == list(range(len(parts)))
        prev_start, prev_end = None, None
        for no, start, chunk in parts:
            assert 1 <= len(chunk) <= size
            assert text[start:start + len(chunk)] == chunk
            if prev_start is None:
                assert start == 0
            else:
                assert prev_start < start <= prev_end and start >= prev_end - overlap
            prev_start, prev_end = start, start + len(chunk)
        assert prev_end == len(text)


def test_chunk_laws_on_corpus(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    chunks = {}
    for r in retrieval_jobs.chunk_documents(spark, small_dir).collect():
        chunks.setdefault(r["doc_id"], []).append((r["chunk_no"], r["start"], r["text"]))
    _check_chunk_laws(texts, chunks)
    assert sum(len(v) > 1 for v in chunks.values()) > 0


def test_chunk_prefers_paragraphs_and_handles_empty(spark):
    # Made-up texts for the test: a paragraph break, an empty and a NULL text, one long word.
    para = "a" * 700 + "\n\n" + "b " * 300
    rows = [(1, para), (2, ""), (3, None), (4, "x" * 2500)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = documents.chunk_documents(df).collect()
    first = [r for r in got if r["doc_id"] == 1 and r["chunk_no"] == 0][0]
    assert first["text"].endswith("\n\n")
    assert not [r for r in got if r["doc_id"] in (2, 3)]
    texts = {1: para, 2: "", 4: "x" * 2500}
    chunks = {}
    for r in got:
        chunks.setdefault(r["doc_id"], []).append((r["chunk_no"], r["start"], r["text"]))
    _check_chunk_laws(texts, chunks)


def test_a_long_text_leaves_in_several_batches():
    # A made-up text for the test.
    text = "word " * 700_000
    batch = pa.RecordBatch.from_arrays([pa.array([7, 8]), pa.array([text, "end"])], ["c0", "text"])
    out = list(documents._chunk_rows(1000, 200)(iter([batch])))
    assert len(out) > 3 and max(sum(map(len, b.column(3).to_pylist())) for b in out) < documents.CHARS_AT_ONCE + 1000
    rows = [r for b in out for r in zip(*[c.to_pylist() for c in b.columns])]
    assert rows[-1] == (8, 0, 0, "end")
    _check_chunk_laws({7: text}, {7: [r[1:] for r in rows if r[0] == 7]})


def test_summary_document_says_na(spark):
    df = spark.createDataFrame([], "country string, year int")
    row = documents.summary_document(df).first()
    assert row["first_year"] is None and "N/A" in row["text"]


def test_year_documents_list_the_largest_values(spark):
    values = {2000: {f"c{i:03d}": float(i % 97) for i in range(500)}, 2001: {f"c{i:03d}": 5.0 for i in range(300)},
              2002: {"a": None, "b": 2.0, "c": 3.0}, 2003: {"a": None}}
    rows = [(c, y, v) for y, each in values.items() for c, v in each.items()]
    found = {r["year"]: r for r in documents.year_documents(
        spark.createDataFrame(rows, "country string, year int, total_energy_twh double")).collect()}
    assert set(found) == set(values)
    for year, each in values.items():
        top = sorted((-v, c) for c, v in each.items() if v is not None)[:10]
        assert found[year]["top_countries"] == [c for _, c in top]
        assert found[year]["top_values"] == [-v for v, _ in top]
        assert found[year]["total_twh"] == sum(v for v in each.values() if v is not None)


def test_short_texts_are_chunks_of_their_own(spark):
    rows = [(1, "ä" * 1000), (2, ""), (3, None), (4, "b c")]
    chunks = documents.chunk_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, chunks.select("doc_id", "chunk_no", "start", "text").collect())) == [(1, 0, 0, "ä" * 1000), (4, 0, 0, "b c")]


def test_names_lose_outer_white_space_only(spark):
    # Made-up names; the last one ends in a line separator, which is no white space here.
    names = spark.createDataFrame([("\t\x0b Old  Coast\r\n",), (" \f ",), ("Reef \u2028",)], "name string")
    assert [r[0] for r in names.select(strip_ws("name")).collect()] == ["Old  Coast", "", "Reef \u2028"]


def test_hashing_vectors_are_unit_length(spark):
    df = spark.createDataFrame([("energy use in Norway",), ("",)], "text string")
    vecs = [np.array(r["embedding"]) for r in retrieval.hashing_encoder(df).collect()]
    assert np.linalg.norm(vecs[0]) == pytest.approx(1.0, abs=1e-6)
    assert np.linalg.norm(vecs[1]) == 0


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(7)
    data = rng.normal(size=(300, 8)).round(1)
    data[5] = data[9]  # an exact copy, a neighbour at distance 0
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = retrieval.nearest_neighbours(df, df, k=4, query_id="vec_id", corpus_id="vec_id",
                                       exclude_same_id=True, block_rows=64).collect()
    got = {(r["question_id"], r["rank"]): (r["vec_id"], r["dist"]) for r in got}
    for q in range(len(data)):
        d = ((data - data[q]) ** 2).sum(axis=1)
        order = sorted((d[i], i) for i in range(len(data)) if i != q)[:4]
        for rank, (dist, i) in enumerate(order, start=1):
            assert got[(q, rank)][0] == i
            assert got[(q, rank)][1] == pytest.approx(dist, abs=1e-9)


def test_nearest_neighbours_with_wide_ties(spark):
    # Forty identical vectors tie far beyond any candidate window; ties go to the smaller id.
    rng = np.random.default_rng(11)
    data = rng.integers(0, 3, size=(200, 4)).astype(float)
    data[100:140] = data[3]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    rows += [(500, None), (501, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").filter(
        F.col("vec_id") != 501)
    for k in (1, 4, 30):
        got = retrieval.nearest_neighbours(df, df, k=k, query_id="vec_id", corpus_id="vec_id",
                                           exclude_same_id=True, block_rows=50).collect()
        got = {(r["question_id"], r["rank"]): (r["vec_id"], r["dist"]) for r in got}
        assert not any(q == 500 for q, _ in got)
        for q in range(len(data)):
            d = ((data - data[q]) ** 2).sum(axis=1)
            order = sorted((d[i], i) for i in range(len(data)) if i != q)[:k]
            assert [got[(q, rank)] for rank in range(1, k + 1)] == [(i, dist) for dist, i in order]


def test_far_zones_are_left_out(spark, monkeypatch):
    rng = np.random.default_rng(5)
    places = rng.normal(size=(12, 6)) * 50
    data = np.repeat(places, 40, axis=0) + rng.normal(size=(480, 6))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    compared, search = [], retrieval._search_zones

    def counted(routed, zoned, zones, *rest):
        compared.append((routed.count(), len(zones.zone)))
        return search(routed, zoned, zones, *rest)

    monkeypatch.setattr(retrieval, "_search_zones", counted)
    got = retrieval.nearest_neighbours(df, df, query_id="vec_id", exclude_same_id=True, zone_rows=20).collect()
    assert compared[0][1] >= 20 and sum(n for n, _ in compared) < 480 * compared[0][1] / 4
    for row in got:
        d = ((data - data[row["question_id"]]) ** 2).sum(axis=1)
        d[row["question_id"]] = np.inf
        assert row["vec_id"] == np.lexsort((np.arange(480), d))[row["rank"] - 1]
    assert len(got) == 480 * 4


def test_small_zones_share_an_area():
    none = np.zeros(5)
    zones = ZoneMap(np.zeros((1, 2)), np.arange(5), none.astype(int), none, none, np.array([3, 3, 10, 2, 5]))
    first, parts = zones.areas(6)
    assert first.tolist() == [0, 0, 1, 3, 4] and parts.tolist() == [1, 1, 2, 1, 1]


def test_equal_queries_over_many_zones(spark):
    # Vectors without clusters, and forty queries without any direction that are all equal.
    rng = np.random.default_rng(3)
    data = rng.normal(size=(400, 6))
    asked = np.concatenate([data[:20] + 0.1, np.zeros((40, 6))])
    corpus = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    queries = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(asked)], "question_id long, embedding array<double>")
    got = retrieval.nearest_neighbours(queries, corpus, k=3, block_rows=50, zone_rows=10).collect()
    assert len(got) == 3 * len(asked)
    for row in got:
        d = ((data - asked[row["question_id"]]) ** 2).sum(axis=1)
        assert row["vec_id"] == np.lexsort((np.arange(400), d))[row["rank"] - 1]


def test_few_queries_meet_the_corpus_without_zones(spark, monkeypatch):
    # Made-up vectors: many are equal, so that ids decide, and one part of the corpus holds more rows than are compared at first.
    rng = np.random.default_rng(11)
    vectors = np.concatenate([np.repeat(rng.integers(-2, 3, (40, 6)), 30, axis=0), rng.integers(-2, 3, (300, 6))]).astype(np.float64)
    asked = np.concatenate([vectors[:3], vectors[1200:1203], vectors[:1], np.full((1, 6), 9.0)])
    corpus = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(3)
    queries = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(asked)], "question_id long, embedding array<double>")

    def no_zones(*_):
        raise AssertionError("zones were built for a few queries")
    monkeypatch.setattr(retrieval, "build_zones", no_zones)
    monkeypatch.setattr(retrieval, "BLOCK_ROWS", 400)
    got = retrieval.nearest_neighbours(queries, corpus, k=5).collect()
    for i, q in enumerate(asked):
        dist = ((vectors - q) ** 2).sum(axis=1)
        expected = [(int(j), dist[j]) for j in np.lexsort((np.arange(len(dist)), dist))[:5]]
        assert [(r["vec_id"], r["dist"]) for r in sorted(got, key=lambda r: r["rank"]) if r["question_id"] == i] == expected


def test_parts_of_the_corpus_are_compared_in_tasks_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "BLOCK_ROWS", 100)
    vectors = spark.range(400).selectExpr("id AS cid", "array(CAST(id AS FLOAT), 1f) AS cv")
    asked = spark.range(3).selectExpr("id AS qid", "array(CAST(100 * id AS FLOAT), 1f) AS qv")
    found = retrieval._search_parts(asked, vectors, 3, 400, 1)
    assert found.rdd.getNumPartitions() >= 4
    nearest = {}
    for r in found.collect():
        nearest[r["qid"]] = min(nearest.get(r["qid"], (9e9, -1)), (r["dist"], r["cid"]))
    assert nearest == {0: (0.0, 0), 1: (0.0, 100), 2: (0.0, 200)}


def test_questions_are_compared_by_their_own_words(monkeypatch):
    # Made-up vectors of long and short texts; one question has no word, so that all rows are about as near to it.
    rng = np.random.default_rng(5)
    corpus = (rng.random((3000, 200)) * (rng.random((3000, 200)) < 0.2)).astype(np.float32)
    asked = np.zeros((150, 200), dtype=np.float32)
    for i in range(1, len(asked)):
        asked[i, [0, 1, 2 + i % 3, 5 + i]] = 0.5
    widths, product = [], np.matmul
    monkeypatch.setattr(np, "matmul", lambda a, b, out: widths.append(a.shape[1]) or product(a, b, out=out))
    got = retrieval._part_topk(4)(pd.DataFrame({"qid": range(len(asked)), "qv": list(asked)}),
                                  pd.DataFrame({"cid": range(len(corpus)), "cv": list(corpus)}))
    assert max(widths) < 100
    for i, q in enumerate(asked.astype(np.float64)):
        dist = ((corpus - q) ** 2).sum(axis=1)
        assert sorted(got.loc[got["qid"] == i, "cid"]) == sorted(np.lexsort((np.arange(len(dist)), dist))[:4])


def test_context_keeps_rank_order(spark):
    hits = spark.createDataFrame([(1, 2, 20, 0.5), (1, 1, 10, 0.1)], "question_id long, rank int, vec_id long, dist double")
    chunks = spark.createDataFrame([(10, "first"), (20, "second")], "chunk_id long, text string")
    qs = spark.createDataFrame([(1, "why?")], "question_id long, question string")
    row = retrieval.assemble_context(hits, chunks, qs, template="{context}|{question}").first()
    assert row["prompt"] == "first\n\nsecond|why?"

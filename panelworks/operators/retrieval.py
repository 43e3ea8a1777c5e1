"""Vectors for text chunks and exact nearest-neighbour search.

The default encoder is lexical and runs in the JVM (tokenise, hash term
counts, L2-normalise).  A caller may pass any batch encoder instead; it runs
as an Arrow-batched iterator UDF.

Search is exact.  The corpus is cut into zones around centres, and a query visits
only those that can hold one of its neighbours.  It is first compared with its own zone.  For
the others, many zones form an area, and a query is sent once to an area, not to each of its zones.
Queries and vectors meet in blocks of bounded size; each grouped task computes distances with
matrix operations and emits only its ``k`` best per query, so neither all pairs nor an unbounded
group ever materialise.  A window group limit then merges the winners.

Zones pay off only for many queries. Few ones meet the corpus part by part, which moves every vector once. Those that
share their words are compared together, by the elements of these words only.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from panelworks.operators.metric_index import ZoneMap, build_zones
from panelworks.session import materialize

HASH_DIMS = 512
BLOCK_ROWS = 4096
ZONE_ROWS = 512
#: Bytes of vectors, as doubles, that one task holds of either side.
AREA_BYTES = 64 << 20
#: Corpus rows for each query from which on queries count as few.
ROWS_PER_FEW = 16
#: Queries and corpus rows whose products stay in the processor's cache, and rows whose least distance is looked at first.
QUERIES_AT_ONCE, TILE_ROWS, GROUP_ROWS = 64, 2048, 128

# Prompt that frames the retrieved context for a question; {context} and
# {question} are filled per question.
PROMPT_TEMPLATE = """Below are passages about energy use by country and year, then a question about them.

{context}

Question: {question}

Reply from these passages alone and name the countries, years and figures you rely on.
Where they do not settle the question, say what is missing."""


def fill_template(template: str, **values: Column) -> Column:
    """``template`` with each ``{name}`` replaced by its value; values are never searched for placeholders."""
    parts = re.split("(" + "|".join(re.escape(f"{{{name}}}") for name in values) + ")", template)
    return F.concat(*[F.coalesce(values[p[1:-1]], F.lit("")) if p[1:-1] in values and p[:1] == "{" else F.lit(p)
                      for p in parts])


def hashing_encoder(df: DataFrame, text_col: str = "text", out_col: str = "embedding",
                    dims: int = HASH_DIMS) -> DataFrame:
    """Unit-length hashed term-count vectors of ``text_col`` as ``array<float>``."""
    base = df.withColumn("_txt", F.coalesce(F.col(text_col), F.lit("")))
    tok = RegexTokenizer(inputCol="_txt", outputCol="_tok", pattern=r"[^\p{L}\p{N}]+", gaps=True,
                         toLowercase=True, minTokenLength=1)
    tf = HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=dims)
    norm = Normalizer(inputCol="_tf", outputCol="_vec", p=2.0)
    out = norm.transform(tf.transform(tok.transform(base)))
    return out.withColumn(out_col, vector_to_array("_vec", "float32")).drop("_txt", "_tok", "_tf", "_vec")


def batch_encoder(df: DataFrame, encode: Callable[[list[str]], np.ndarray], text_col: str = "text",
                  out_col: str = "embedding") -> DataFrame:
    """Vectors from a caller's batch encoder (list of texts -> 2-D array), Arrow-batched."""
    @F.pandas_udf(ArrayType(FloatType()))
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            vecs = np.asarray(encode(texts.fillna("").tolist()), dtype=np.float32)
            yield pd.Series(list(vecs))
    return df.withColumn(out_col, run(F.col(text_col)))


def encode(df: DataFrame, encoder: str | Callable = "hashing", text_col: str = "text",
           out_col: str = "embedding", dims: int = HASH_DIMS) -> DataFrame:
    """Encode ``text_col`` with the named or given encoder."""
    if encoder == "hashing":
        return hashing_encoder(df, text_col, out_col, dims)
    if callable(encoder):
        return batch_encoder(df, encoder, text_col, out_col)
    raise ValueError(f"unknown encoder {encoder!r}")


# Extra approximate candidates kept per query beyond ``k`` before exact distances
# decide; a query whose ties reach past them takes the per-row path.
CANDIDATE_SLACK = 16


def _row_topk(row: np.ndarray, qv: np.ndarray, cm: np.ndarray, cids: np.ndarray, k: int,
              scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Exact ``k`` best of one query: every column within tolerance of the k-th approximate distance."""
    m = min(k, int(np.isfinite(row).sum()))
    if m == 0:
        return cids[:0], np.zeros(0)
    kth = np.partition(row, m - 1)[m - 1]
    cand = np.nonzero(row <= kth + scale * (1.0 + abs(kth)))[0]
    diff = cm[cand] - qv
    exact = (diff * diff).sum(axis=1)
    order = np.lexsort((cids[cand], exact))[:m]
    return cids[cand][order], exact[order]


def _block_topk(k: int, exclude_same_id: bool):
    def run(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"qid": pd.Series(dtype="int64"), "cid": pd.Series(dtype="int64"),
                              "dist": pd.Series(dtype="float64")})
        q = q[q["qv"].notna()]
        c = c[c["cv"].notna()]
        if q.empty or c.empty:
            return empty
        qm = np.stack(q["qv"].to_numpy()).astype(np.float64)
        cm = np.stack(c["cv"].to_numpy()).astype(np.float64)
        if qm.shape[1] != cm.shape[1]:
            raise ValueError("query and corpus vectors differ in length")
        qids, cids = q["qid"].to_numpy(np.int64), c["cid"].to_numpy(np.int64)
        nc, dim = cm.shape
        cn = (cm * cm).sum(axis=1)
        scale = 1e-9 * (1.0 + cn.max())
        width = min(nc, k + CANDIDATE_SLACK)
        out_q, out_c, out_d = [], [], []
        step = max(1, min(4_000_000 // nc, 4_000_000 // max(1, width * dim)))
        for s in range(0, qm.shape[0], step):
            qb, qid = qm[s:s + step], qids[s:s + step]
            approx = (qb * qb).sum(axis=1)[:, None] + cn[None, :] - 2.0 * (qb @ cm.T)
            if exclude_same_id:
                approx[qid[:, None] == cids[None, :]] = np.inf
            m = np.minimum(k, np.isfinite(approx).sum(axis=1))
            # The ``width`` smallest approximate distances of each query, in order.
            part = approx.argpartition(width - 1, axis=1)[:, :width] if width < nc else \
                np.broadcast_to(np.arange(nc), approx.shape).copy()
            vals = np.take_along_axis(approx, part, axis=1)
            srt = np.argsort(vals, axis=1, kind="stable")
            part, vals = np.take_along_axis(part, srt, axis=1), np.take_along_axis(vals, srt, axis=1)
            rows = np.arange(len(qb))
            kth = vals[rows, np.maximum(m - 1, 0)]
            thr = kth + scale * (1.0 + np.abs(kth))
            # Rows whose tolerance band may reach past the kept columns need every column.
            spill = (m > 0) & (width < nc) & (vals[:, -1] <= thr)
            cand = (vals <= thr[:, None]) & np.isfinite(vals)
            diff = cm[part] - qb[:, None, :]
            exact = np.where(cand, (diff * diff).sum(axis=2), np.inf)
            cid_part = cids[part]
            order = np.lexsort((cid_part, exact), axis=1)[:, :k]
            best_c = np.take_along_axis(cid_part, order, axis=1)
            best_d = np.take_along_axis(exact, order, axis=1)
            keep = (np.arange(order.shape[1])[None, :] < m[:, None]) & ~spill[:, None]
            out_q.append(np.broadcast_to(qid[:, None], keep.shape)[keep])
            out_c.append(best_c[keep])
            out_d.append(best_d[keep])
            for r in np.nonzero(spill)[0]:
                rc, rd = _row_topk(approx[r], qb[r], cm, cids, k, scale)
                out_q.append(np.full(len(rc), qid[r], dtype=np.int64))
                out_c.append(rc)
                out_d.append(rd)
        if not out_q:
            return empty
        return pd.DataFrame({"qid": np.concatenate(out_q), "cid": np.concatenate(out_c),
                             "dist": np.concatenate(out_d)})
    return run


def _search_zones(routed: DataFrame, zoned: DataFrame, zones: ZoneMap, k: int, exclude_same_id: bool, block_rows: int) -> DataFrame:
    """The ``k`` best of every query in each zone that it is routed to.

    Crowded zones are cut into blocks of about ``block_rows`` rows on both sides, and every two of them meet in one task.
    """
    asked = dict(routed.groupBy("zone").count().collect())
    parts = [(int(z), math.ceil(asked[z] / block_rows), math.ceil(int(n) / block_rows))
             for z, n in zip(zones.zone, zones.rows) if z in asked]
    sizes = F.broadcast(routed.sparkSession.createDataFrame(parts, "zone int, q_parts int, c_parts int"))
    q = (routed.join(sizes, "zone").withColumn("qb", F.pmod(F.xxhash64("qid"), "q_parts"))
         .select("zone", "qid", "qv", "qb", F.explode(F.expr("sequence(0L, c_parts - 1L)")).alias("cb")))
    c = (zoned.join(sizes, "zone").withColumn("cb", F.pmod(F.xxhash64("cid"), "c_parts"))
         .select("zone", "cid", "cv", "cb", F.explode(F.expr("sequence(0L, q_parts - 1L)")).alias("qb")))
    return (q.groupBy("zone", "qb", "cb").cogroup(c.groupBy("zone", "qb", "cb"))
            .applyInPandas(_block_topk(k, exclude_same_id), "qid long, cid long, dist double"))


def _nearest_few(rows: np.ndarray, near: np.ndarray, slack: np.ndarray, n: int) -> np.ndarray:
    """Which candidates can be among the ``n`` nearest of their row, given that ``near`` is off by up to ``slack``."""
    order = np.lexsort((near, rows))
    r = rows[order]
    last = np.searchsorted(r, r) + n - 1
    crowded = last < np.searchsorted(r, r, side="right")
    limit = np.where(crowded, near[order[np.minimum(last, len(r) - 1)]] + 2 * slack[order], np.inf)
    return order[near[order] <= limit]


def _exact_distances(a: np.ndarray, at_a: np.ndarray, b: np.ndarray, at_b: np.ndarray) -> np.ndarray:
    """Squared distances of pairs of rows, a few at a time, so that they stay in the processor's cache."""
    out, step = np.empty(len(at_a)), 1 + 65_536 // a.shape[1]
    for s in range(0, len(out), step):
        diff = a[at_a[s:s + step]] - b[at_b[s:s + step]]
        out[s:s + step] = (diff * diff).sum(axis=1)
    return out


def _keep_best(best: np.ndarray, ids: np.ndarray, rows: np.ndarray, dist: np.ndarray, cids: np.ndarray) -> None:
    """Put candidates among the best of their queries (``best`` and ``ids``: a row per query, in order)."""
    touched, k = np.unique(rows), best.shape[1]
    r = np.concatenate([np.repeat(touched, k), rows])
    d = np.concatenate([best[touched].ravel(), dist])
    c = np.concatenate([ids[touched].ravel(), cids])
    order = np.lexsort((c, d, r))
    r, d, c = r[order], d[order], c[order]
    rank = np.arange(len(r)) - np.searchsorted(r, r)
    keep = rank < k
    best[r[keep], rank[keep]], ids[r[keep], rank[keep]] = d[keep], c[keep]


def _few_copies(c: pd.DataFrame, k: int) -> pd.DataFrame:
    """The rows without those of equal vectors that ``k`` smaller ids have too."""
    c = c.sort_values("cid")
    return c[c.groupby(c["cv"].map(np.ndarray.tobytes).to_numpy()).cumcount() < k]


def _area_topk(zones: ZoneMap, k: int):
    """The ``k`` best of every query in the zones of one area that may hold any, but for the query's own zone.

    Queries come with the squared distance of the ``k``-th best that they have (``most``). A matrix product in single
    precision finds what may be as near; exact distances decide.
    """
    def run(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame({"qid": np.zeros(0, np.int64), "cid": np.zeros(0, np.int64), "dist": np.zeros(0)})
        c = c.sort_values("zone")
        present, starts = np.unique(c["zone"].to_numpy(), return_index=True)
        which = np.searchsorted(zones.zone, present)
        ends = np.append(starts[1:], len(c))
        qids, homes, limits = q["qid"].to_numpy(np.int64), q["home"].to_numpy(), q["most"].to_numpy(np.float64)
        cids, qm, cm = c["cid"].to_numpy(np.int64), np.stack(q["qv"].to_numpy()), np.stack(c["cv"].to_numpy())
        if qm.shape[1] != cm.shape[1]:
            raise ValueError("query and corpus vectors differ in length")
        dim, middle = cm.shape[1], cm.mean(axis=0, dtype=np.float64)
        ca = cm - middle
        cn = (ca * ca).sum(axis=1)
        kind = np.float32 if max(cn.max(), np.square(qm - middle).sum(axis=1).max()) < 1e30 else np.float64
        ca = np.column_stack([ca, cn]).astype(kind)
        error = 0.5 * (dim + 8) * np.finfo(kind).eps  # of a sum of so many products, as a share of their sizes
        out = []
        for s in range(0, len(q), BLOCK_ROWS):
            qv, qid, most = qm[s:s + BLOCK_ROWS].astype(np.float64), qids[s:s + BLOCK_ROWS], limits[s:s + BLOCK_ROWS].copy()
            qa = qv - middle
            qn = (qa * qa).sum(axis=1)
            qa = np.column_stack([-2.0 * qa, np.ones(len(qa))]).astype(kind)
            gaps = zones.gaps(qv, which)
            best, ids = np.full((len(qv), k), np.inf), np.full((len(qv), k), -1, dtype=np.int64)
            for i, (start, end) in enumerate(zip(starts, ends)):
                asking = np.flatnonzero((gaps[:, i] ** 2 <= most) & (homes[s:s + BLOCK_ROWS] != present[i]))
                for t in range(0, len(asking), step := max(1, 4_000_000 // (end - start))):
                    at = asking[t:t + step]
                    # Squared distances less the query's own square, which is the same for its whole row.
                    near = qa[at] @ ca[start:end].T
                    slack, bound = error * (qn[at] + 2 * cn[start:end].max()), most[at] - qn[at]
                    rows, cols = np.nonzero(near <= (bound + slack)[:, None])
                    few = _nearest_few(rows, near[rows, cols], slack[rows], k)
                    r, col = at[rows[few]], cols[few] + start
                    exact = _exact_distances(cm, col, qv, r)
                    keep = exact <= most[r]
                    _keep_best(best, ids, r[keep], exact[keep], cids[col[keep]])
                    most[at] = np.minimum(most[at], best[at, -1])
            row, rank = np.nonzero(np.isfinite(best))
            out.append(pd.DataFrame({"qid": qid[row], "cid": ids[row, rank], "dist": best[row, rank]}))
        return pd.concat(out)
    return run


def _alike_first(vectors: np.ndarray) -> np.ndarray:
    """An order in which vectors with the same non-zero elements stand together; elements that many have count first."""
    filled = vectors != 0
    bits = np.packbits(filled[:, np.argsort(-filled.sum(axis=0), kind="stable")], axis=1)
    return np.argsort(np.ascontiguousarray(bits).view(f"S{bits.shape[1]}").ravel(), kind="stable")


def _part_topk(k: int):
    """The ``k`` best of every query among all rows of one part.

    Vectors of short texts are mostly zeros. Queries that share their words are compared together, by the elements that any
    of them has. A matrix product in single precision gives the least distance in each group of rows; only groups that may
    hold one of the ``k`` best are looked into, and exact distances decide.
    """
    def run(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame({"qid": np.zeros(0, np.int64), "cid": np.zeros(0, np.int64), "dist": np.zeros(0)})
        c = _few_copies(c, k)
        cids, qm, cm = c["cid"].to_numpy(np.int64), np.stack(q["qv"].to_numpy()), np.stack(c["cv"].to_numpy())
        if qm.shape[1] != cm.shape[1]:
            raise ValueError("query and corpus vectors differ in length")
        order = _alike_first(qm)
        qids, qm = q["qid"].to_numpy(np.int64)[order], qm[order]
        (n, dim), sparse = cm.shape, 4 * np.count_nonzero(qm) < qm.size
        # Around their middle, distances by products are more precise, but no element stays zero.
        middle = np.zeros(dim, cm.dtype) if sparse else cm.mean(axis=0, dtype=np.float64)
        group = max(1, min(GROUP_ROWS, n // (8 * k)))
        width = group * max(1, TILE_ROWS // group)
        parts = [slice(s, s + width) for s in range(0, n, width)]
        squares = [np.square(cm[part] - middle, dtype=np.float64).sum(axis=1) for part in parts]
        most = max(square.max() for square in squares)
        kind = np.float32 if max(most, np.square(qm - middle).sum(axis=1).max()) < 1e30 else np.float64
        tiles = np.zeros((len(parts), dim + 1, width), dtype=kind)
        tiles[:, dim] = np.inf
        for tile, part, square in zip(tiles, parts, squares):
            tile[:dim, :len(square)], tile[dim, :len(square)] = (cm[part] - middle).T, square
        error = 0.5 * (dim + 8) * np.finfo(kind).eps  # of a sum of so many products, as a share of their sizes
        out = []
        for s in range(0, len(qm), QUERIES_AT_ONCE):
            qv = qm[s:s + QUERIES_AT_ONCE].astype(np.float64)
            qa = qv - middle
            slack = error * ((qa * qa).sum(axis=1) + 2 * most)
            qa = np.column_stack([-2.0 * qa, np.ones(len(qa))]).astype(kind)
            used = np.flatnonzero(qa.any(axis=0)) if sparse else slice(None)
            qa = np.ascontiguousarray(qa[:, used])
            # Squared distances less the query's own square, which is the same for its whole row.
            near = np.empty((len(tiles), len(qa), width), dtype=kind)
            for tile, found in zip(tiles, near):
                np.matmul(qa, tile[used], out=found)
            near = near.reshape(len(tiles), len(qa), -1, group).transpose(1, 0, 2, 3)
            least = near.min(axis=3).reshape(len(qa), -1)
            bound = np.partition(least, k - 1, axis=1)[:, k - 1] + 2 * slack if least.shape[1] >= k else np.full(len(qa), np.inf)
            rows, groups = np.nonzero(least <= bound[:, None])
            at, place = np.nonzero(near[rows, groups // near.shape[2], groups % near.shape[2]] <= bound[rows, None])
            r, col = rows[at], groups[at] * group + place
            r, col = r[col < n], col[col < n]
            exact = _exact_distances(cm, col, qv, r)
            best = np.lexsort((cids[col], exact, r))
            best = best[np.arange(len(r)) - np.searchsorted(r, r[best]) < k]
            out.append(pd.DataFrame({"qid": qids[s + r[best]], "cid": cids[col[best]], "dist": exact[best]}))
        return pd.concat(out)
    return run


def _search_areas(asking: DataFrame, zoned: DataFrame, zones: ZoneMap, k: int, block_rows: int) -> DataFrame:
    """The ``k`` best of every query (``qid``, ``qv``, ``home``, ``most``) outside its own zone, from each area it reaches.

    Blocks are as large as memory allows, since every vector is sent to each block of the other side, but small enough for
    all tasks to have work.
    """
    n_q, n_c = asking.count(), int(zones.rows.sum())
    fits = max(1, AREA_BYTES // (8 * max(1, zones.centres.shape[1])))
    tasks = 2 * int(asking.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    q_parts = max(math.ceil(n_q / fits), min(math.ceil(n_q / block_rows), round(math.sqrt(tasks * n_q / n_c))), 1)
    c_parts = max(math.ceil(n_c / fits), min(math.ceil(n_c / block_rows), math.ceil(tasks / q_parts)))
    first, parts = zones.areas(math.ceil(n_c / c_parts))
    places = F.broadcast(asking.sparkSession.createDataFrame(
        [*zip(zones.zone.tolist(), first.tolist(), parts.tolist())], "zone int, first int, parts int"))
    reached = zones.open_areas(F.col("qv"), F.col("home"), F.col("most"), first, parts)
    q = asking.select("qid", "qv", "home", "most", F.pmod(F.xxhash64("qid"), F.lit(q_parts)).cast("int").alias("qb"),
                      F.explode(reached).alias("area"))
    c = zoned.join(places, "zone").select(
        "cid", "cv", "zone", (F.col("first") + F.pmod(F.xxhash64("cid"), "parts")).cast("int").alias("area"),
        F.explode(F.sequence(F.lit(0), F.lit(q_parts - 1))).alias("qb"))
    return (q.groupBy("area", "qb").cogroup(c.groupBy("area", "qb"))
            .applyInPandas(_area_topk(zones, k), "qid long, cid long, dist double"))


def _search_parts(asked: DataFrame, corpus: DataFrame, n_q: int, n_c: int, k: int) -> DataFrame:
    """The ``k`` best of every query (``qid``, ``qv``) in each part of the corpus (``cid``, ``cv``); all queries go to all parts."""
    dims = asked.select(F.size("qv")).first()
    fits = max(1, AREA_BYTES // (4 * max(1, dims[0] if dims else 1)))  # in single precision
    tasks = 2 * int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    q_parts = max(1, math.ceil(n_q / fits))
    c_parts = max(1, math.ceil(n_c / fits), min(tasks, math.ceil(n_c / BLOCK_ROWS)))
    q = asked.select("qid", "qv", F.pmod(F.xxhash64("qid"), F.lit(q_parts)).alias("qb"),
                     F.explode(F.sequence(F.lit(0), F.lit(c_parts - 1))).alias("part"))
    c = corpus.select("cid", "cv", F.pmod(F.xxhash64("cid"), F.lit(c_parts)).cast("int").alias("part"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.lit(q_parts - 1).cast("long"))).alias("qb"))
    # A given number of partitions is kept. Parts are small in bytes but long to compare, so they should not be put together.
    q, c = (side.repartition(2 * c_parts * q_parts, "part", "qb") for side in (q, c))
    return (q.groupBy("part", "qb").cogroup(c.groupBy("part", "qb"))
            .applyInPandas(_part_topk(k), "qid long, cid long, dist double"))


def nearest_neighbours(queries: DataFrame, corpus: DataFrame, k: int = 4, query_id: str = "question_id",
                       corpus_id: str = "vec_id", query_vec: str = "embedding", corpus_vec: str = "embedding",
                       exclude_same_id: bool = False, block_rows: int = BLOCK_ROWS, zone_rows: int = ZONE_ROWS) -> DataFrame:
    """For each query, the ``k`` corpus rows with the smallest squared Euclidean distance.

    Output ``(question_id, rank, vec_id, dist)``; ties go to the smaller corpus
    id.  With ``exclude_same_id`` a row is never its own neighbour (for a table
    searched against itself).  Vectors are compared as doubles.

    Few queries are compared with all vectors. Of many, a query is first compared with the zone around it. Its best there rule out most other zones (see
    ``metric_index``), and only the rest is searched. Equal query vectors are searched once. Of equal corpus vectors
    only the ``k + 1`` smallest ids can be neighbours, so no more are indexed.
    """
    q = queries.select(F.col(query_id).cast("long").alias("qid"), F.col(query_vec).alias("qv")).where("qv IS NOT NULL")
    c = corpus.select(F.col(corpus_id).cast("long").alias("cid"), F.col(corpus_vec).alias("cv")).where("cv IS NOT NULL")
    best = Window.partitionBy("qid").orderBy(F.col("dist").asc(), F.col("cid").asc())
    n = k + 1 if exclude_same_id else k  # a row may find itself, which is left out in the end

    def top(found: DataFrame, most: int) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)

    same = Window.partitionBy(F.xxhash64("qv"), "qv").orderBy("qid")
    numbered = materialize(q.select("qid", F.first("qid").over(same).alias("asked"), F.row_number().over(same).alias("copy"),
                                    F.when(F.col("copy") == 1, F.col("qv")).alias("qv")))
    asked = numbered.where("copy = 1").select(F.col("asked").alias("qid"), "qv")
    n_q, n_c = asked.count(), c.count()
    if n_q * ROWS_PER_FEW <= n_c:
        hits = top(_search_parts(asked, c, n_q, n_c, n), n)
    else:
        equal = Window.partitionBy(F.xxhash64("cv"), "cv").orderBy("cid")
        distinct = c.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy")
        zoned, zones = build_zones(materialize(distinct), zone_rows)
        if zones is None:
            return q.sparkSession.createDataFrame([], "question_id long, rank int, vec_id long, dist double")
        homes = materialize(asked.select("qid", "qv", zones.home(F.col("qv")).alias("zone")))
        first = materialize(top(_search_zones(homes, zoned, zones, n, False, block_rows), n).drop("rank"))
        limits = first.groupBy("qid").agg(F.when(F.count("*") == n, F.max("dist")).alias("limit"))
        asking = materialize(homes.join(limits, "qid", "left").select(
            "qid", "qv", F.col("zone").alias("home"), F.coalesce("limit", F.lit(float("inf"))).alias("most")))
        hits = top(first.union(_search_areas(asking, zoned, zones, n, block_rows)), n)
    found = numbered.select("qid", "asked").join(hits.select(F.col("qid").alias("asked"), "cid", "dist"), "asked")
    if exclude_same_id:
        found = found.where("qid <> cid")
    return top(found, k).select(F.col("qid").alias("question_id"), F.col("rank").cast("int"), F.col("cid").alias("vec_id"), "dist")


def assemble_context(hits: DataFrame, chunks: DataFrame, questions: DataFrame, template: str = PROMPT_TEMPLATE,
                     chunk_id: str = "chunk_id", question_id: str = "question_id",
                     question_col: str = "question") -> DataFrame:
    """Per question: retrieved chunk texts joined in rank order and the filled prompt.

    Each question carries at most ``k`` hits, so the collected list is bounded.
    """
    joined = hits.join(chunks.select(F.col(chunk_id).alias("vec_id"), "text"), "vec_id")
    ctx = joined.groupBy(question_id).agg(F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("_c"))
    ctx = ctx.select(question_id, F.array_join(F.col("_c.text"), "\n\n").alias("context"),
                     F.col("_c.rank").alias("ranks"))
    out = questions.select(question_id, question_col).join(ctx, question_id, "left")
    context = F.coalesce(F.col("context"), F.lit(""))
    prompt = fill_template(template, context=context, question=F.col(question_col))
    return out.select(question_id, question_col, context.alias("context"), prompt.alias("prompt"))


def source_previews(hits: DataFrame, chunks: DataFrame, n: int = 3, chars: int = 200,
                    chunk_id: str = "chunk_id", keep: list[str] | None = None) -> DataFrame:
    """The first ``n`` retrieved chunks per question, each cut to ``chars`` characters."""
    keep = keep or []
    top = hits.filter(F.col("rank") <= n)
    joined = top.join(chunks.select(F.col(chunk_id).alias("vec_id"), "text", *keep), "vec_id")
    return joined.select("question_id", "rank", F.col("vec_id").alias(chunk_id), *keep,
                         F.substring("text", 1, chars).alias("preview"))

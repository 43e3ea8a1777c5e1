"""Near duplicates by SimHash fingerprints, verified behind a table of distances to reference fingerprints.

Fingerprints within a few bits of each other agree on some blocks of bits, which brings them
together. Inside such a group, distances to fixed reference fingerprints are worked out once.
Two fingerprints can differ by no less than their distances to any reference do, so most pairs
fall out before their bits are compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.llm.components import connected_components
from panelworks.llm.frames import bound_batches, packed, text_key
from panelworks.session import materialize

BITS = 64
REFERENCES = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)
#: Members of a group that one task compares with as many others.
GROUP_PART = 2048
HASHES_AT_ONCE = 65_536


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint of one text: per bit, whether over half of its shingles' XXH64 hashes have it set."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(0, len(words) - shingle)
    spans = list(zip(starts[:last + 1].tolist(), (ends[min(shingle, len(words)) - 1:] - 1).tolist()))
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(spans), HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans[at:at + HASHES_AT_ONCE]], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(spans), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """``text_fingerprint`` as a signed long.

    A-Z count as lower case, words are runs of characters other than ASCII white space. A text with
    fewer words than a shingle is one shingle; without words the fingerprint is 0.
    """
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))
    return fingerprints(text)


def close_tree(prints: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Index pairs that join all fingerprints reachable from each other in steps of at most ``most_bits`` bits.

    Every member is compared with those not yet reached: first their distances to the references, then the bits.
    """
    table = np.bitwise_count(prints[:, None] ^ REFERENCES[None, :]).astype(np.int16)
    left = np.arange(len(prints))
    pairs, front = [], []
    while len(left):
        if front:
            at = front.pop()
        else:
            at, left = int(left[0]), left[1:]
        near = np.abs(table[left] - table[at]).max(axis=1, initial=0) <= most_bits
        near[near] = np.bitwise_count(prints[left[near]] ^ prints[at]) <= most_bits
        reached = left[near].tolist()
        pairs += [(at, other) for other in reached]
        front += reached
        left = left[~near]
    return pairs


def links(prints: DataFrame, most_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of fingerprints at most ``most_bits`` apart that connect all such fingerprints.

    ``prints`` holds different fingerprints in the column ``print``. The bits are cut into twice as many
    blocks as may differ; two fingerprints that close agree on half of the blocks, whichever they are, and
    meet under that key. A key with many fingerprints is split into parts, and every two parts meet in one
    task. A task returns a spanning tree and not all pairs, so the result grows with the fingerprints.
    """
    blocks = np.array_split(np.arange(BITS), 2 * most_bits) if most_bits else [np.arange(BITS)]
    kept = combinations(range(len(blocks)), len(blocks) - most_bits) if most_bits else [(0,)]
    masks = [int(np.array([sum(1 << int(bit) for i in some for bit in blocks[i])], dtype=np.uint64).view(np.int64)[0])
             for some in kept]
    keys = F.array(*[F.struct(F.lit(i).alias("way"), F.col("print").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(masks)])
    listed = prints.select("print", F.inline(keys))
    shared = (listed.groupBy("way", "key").agg(F.count("*").alias("n")).where("n > 1")
              .select(F.col("way").alias("w"), F.col("key").alias("k"), F.expr(f"cast(ceil(n / {GROUP_PART}) as int)").alias("parts")))
    own = F.expr("cast(pmod(xxhash64(print), parts) as int)")
    met = (listed.join(shared, (F.col("way") == F.col("w")) & (F.col("key") == F.col("k")))
           .withColumn("own", own)
           .select("way", "key", "print", F.explode(F.expr(
               "transform(sequence(0, parts - 1), other -> struct(least(own, other) AS x, greatest(own, other) AS y))")).alias("pair"))
           .groupBy("way", "key", "pair").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def trees(groups: pd.Series) -> pd.Series:
        def one(values):
            values = np.asarray(values, dtype=np.int64)
            return [(int(values[i]), int(values[j])) for i, j in close_tree(values.view(np.uint64), most_bits)]
        return pd.Series([one(g) for g in groups], dtype=object)

    return met.select(F.explode_outer(trees("prints")).alias("link")).where(F.col("link").isNotNull()).select("link.*").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    most_bits: int = 3) -> DataFrame:
    """``doc_id``, ``name`` (see ``text_key``), ``print``, ``component`` and ``component_id`` for every document.

    The component id is the smallest document id reachable over fingerprints at most ``most_bits`` bits
    apart, the document's own included. Equal fingerprints always link, also those of empty and
    NULL texts. A NULL id is the smallest only where there is no other. ``component`` is the smallest fingerprint.
    """
    bound_batches(docs.sparkSession)
    made = materialize(docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("name"),
                                   fingerprint(F.col(text), shingle).alias("print")))
    smallest = made.groupBy("print").agg(F.min("doc_id").alias("least"))
    components = connected_components(links(made.select("print").distinct(), most_bits))
    grouped = materialize(
        smallest.join(components, F.col("print") == F.col("node"), "left")
        .select(F.col("print").alias("of"), "least", F.coalesce("component", "print").alias("component")))
    roots = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    return (made.join(grouped.join(roots, "component").select("of", "component", "component_id"), F.col("print") == F.col("of"))
            .select("doc_id", "name", "print", "component", "component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                         most_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest id, of equal ids that with
    the smallest hash of its text. Rows that repeat id and text stay once."""
    groups = near_duplicates(docs, doc_id, text, shingle, most_bits)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "name")
    first = materialize(groups.groupBy("component").agg(F.min(order).alias("first"))
                        .select("first.doc_id", "first.name"))
    repeated = groups.groupBy("doc_id", "name").agg(F.count("*").alias("n")).where("n > 1")
    kept = (packed(docs, [], _id=F.col(doc_id), _name=text_key(F.col(text)))
            .join(first.hint("shuffle_hash"), F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_name") == F.col("name")), "left_semi"))
    return (kept if repeated.isEmpty() else kept.dropDuplicates(["_id", "_name"])).select("row.*")

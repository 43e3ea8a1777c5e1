"""Texts that share most of their word shingles: an exact Jaccard join over sets of shingles.

Two sets that overlap enough share one of their rarest shingles, so only these, a prefix of each set, are joined. A
longer prefix must share more: with one shingle more on both sides two must be common, and so on. Each text takes the
prefix that promises the least work for it, by how often its shingles occur, before any pair is compared in full.

Most texts have no partner. They are found first, by a prefix in hash order, which needs no counts of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.llm.components import connected_components
from panelworks.llm.frames import bound_batches, broadcast_if_small, text_key
from panelworks.session import materialize

#: Odd factors for the words of a shingle by their place.
FACTORS = np.random.default_rng(11).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Added to the name of a set, for the row that says how many of its shingles its batch has settled.
SETTLED = 2**50
#: Words whose hashes a worker remembers.
WORDS_KEPT = 500_000
#: Longest extension of a prefix that is weighed.
MOST_SHARED = 8
#: Sets that may share a shingle before it counts as crowded.
CROWD = 64
#: Passes that join crowded groups to their most typical member before all other pairs are listed.
HUB_PASSES = 2


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word, 5)
        return value


_word_hashes = _WordHashes()


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The hashes of a text's different shingles, ascending. Fewer words than a shingle are one shingle, none are none."""
    found = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not found:
        return np.empty(0, dtype=np.int64)
    if len(found) < words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(found), len(found))], dtype=np.uint64).view(np.int64)
    hashes = np.fromiter(map(_word_hashes.__getitem__, found), dtype=np.uint64, count=len(found))
    n = len(found) - words + 1
    mixed = np.zeros(n, dtype=np.uint64)
    for i in range(words):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * FACTORS[i] + hashes[i:i + n]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * FACTORS[-1]
    return np.unique((mixed ^ (mixed >> np.uint64(29))).view(np.int64))


def set_key(shingles: np.ndarray) -> bytes:
    """A 128-bit name for a set of shingles."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def least_common(size: int, percent: int) -> int:
    """The fewest shingles that a set of ``size`` has in common with any set that it is linked to."""
    return -(-percent * size // 100)


def least_common_of_smaller(size: int, percent: int) -> int:
    """The same for sets that are at least as large."""
    return -(-2 * percent * size // (100 + percent))


def _spare(size: int) -> int:
    """How many shared shingles the prefix in hash order asks for."""
    return -(-size // 10)


def _sets(text: Column, words: int) -> Column:
    @F.pandas_udf("set binary, n_shingles long")
    def named(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t, words) for t in texts]
        return pd.DataFrame({"set": [set_key(s) for s in sets], "n_shingles": [len(s) for s in sets]})
    return named(text)


def _with_partners(texts: DataFrame, made: DataFrame, words: int, percent: int) -> DataFrame:
    """``set`` and ``name`` of one text for every set that may be linked to a different one.

    A linked set lacks few of its shingles in its partner, so of those with the smallest hashes most must occur in
    other sets, too. Batches settle repeated shingles by themselves, so a frequent one is moved once per batch and not once
    per text. Shortened hashes only keep more sets than needed.
    """
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {set_key(s): s for s in (shingle_set(t, words) for t in batch.column(0).to_pylist()) if len(s)}
            if not sets:
                continue
            owners = np.array([int.from_bytes(k[:5], "big") for k in sets], dtype=np.int64)
            heads = [s[:len(s) - least_common(len(s), percent) + _spare(len(s))] for s in sets.values()]
            owner = np.repeat(np.arange(len(heads)), [len(h) for h in heads])
            shingles, place, times = np.unique(np.concatenate(heads) >> 16, return_inverse=True, return_counts=True)
            alone = times[place] == 1
            settled = np.bincount(owner[~alone], minlength=len(heads))
            repeated, single = shingles[times > 1], shingles[place[alone]]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate((repeated, single, owners + SETTLED))),
                pa.concat_arrays([pa.nulls(len(repeated), pa.int64()), pa.array(owners[owner[alone]]), pa.array(owners)]),
                pa.concat_arrays([pa.nulls(len(repeated) + len(single), pa.int64()), pa.array(settled.astype(np.int64))]),
            ], names=["shingle", "owner", "settled"])

    rows = texts.select("text").mapInArrow(prefixes, "shingle long, owner long, settled long")
    everyone = "OVER (PARTITION BY shingle)"
    shared = (rows.selectExpr("*", f"min(coalesce(owner, -1)) {everyone} AS low", f"max(coalesce(owner, -1)) {everyone} AS high")
              .where("owner IS NOT NULL AND (settled IS NOT NULL OR low < high)"))
    counts = shared.groupBy("owner").agg(F.sum(F.coalesce("settled", F.lit(1))).alias("n_shared"))
    sets = made.where("n_shingles > 0").groupBy("set").agg(F.min("name").alias("name"), F.min("n_shingles").alias("n_shingles"))
    return (sets.withColumn("owner", F.conv(F.hex(F.substring("set", 1, 5)), 16, 10).cast("long")).join(counts, "owner")
            .where(f"n_shared >= ((n_shingles * {percent} + 99) div 100 + 9) div 10").select("set", "name"))


def _rare_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle``, ``node``, ``n_shingles``, ``n_common``, ``most``, ``crowded``, ``shared`` and ``rarest``: the prefixes to join, rare shingles first.

    ``n_common`` is how many of a set's shingles any other set has, ``shared`` how many the prefix must have in common
    with another one. The smaller of two sets overlaps relatively more, so it needs only its ``rarest`` shingles.

    Many sets may share a crowded shingle. Two sets that meet there and at no rare shingle have only crowded ones in
    common, ``most`` of them; mostly these are too few, which spares their comparison.
    """
    rows = sets.select("node", F.explode("shingles").alias("shingle"))
    repeated = rows.groupBy("shingle").agg(F.count("*").alias("n_sets")).where("n_sets > 1")
    common = (rows.join(repeated, "shingle").groupBy("node").agg(F.collect_list(F.struct("n_sets", "shingle")).alias("common"))
              .join(sets.select("node", "n_shingles"), "node"))

    @F.pandas_udf("shared int, n_rarest int, n_rare int, prefix array<long>")
    def chosen(common: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        found = []
        for held, size in zip(common, sizes):
            held = sorted((h["n_sets"], h["shingle"]) for h in held)
            first = len(held) - least_common(size, percent) + 1
            if first <= 0:
                found.append((0, 0, 0, []))
                continue
            # A candidate that shares k shingles is read k times, so reading r rows brings at most r / k comparisons.
            read = np.cumsum([n for n, _ in held], dtype=np.float64)
            work = [read[min(first + k, len(held)) - 1] * (1 + size / (8 * (k + 1))) for k in range(MOST_SHARED)]
            shared = int(np.argmin(work)) + 1
            rarest = len(held) - least_common_of_smaller(size, percent) + shared
            n_rare = sum(n <= CROWD for n, _ in held)
            found.append((shared, rarest, n_rare, [s for _, s in held[:first + shared - 1]]))
        return pd.DataFrame(found, columns=["shared", "n_rarest", "n_rare", "prefix"])

    return (common.withColumn("chosen", chosen("common", "n_shingles"))
            .select("node", "n_shingles", F.size("common").alias("n_common"), "chosen.shared", "chosen.n_rarest", "chosen.n_rare",
                    F.posexplode("chosen.prefix").alias("place", "shingle"))
            .withColumns({"rarest": F.col("place") < F.col("n_rarest"), "crowded": F.col("place") >= F.col("n_rare")})
            .withColumn("most", F.col("n_common") - F.when(F.col("crowded"), F.col("n_rare")).otherwise(0))
            .drop("place", "n_rarest", "n_rare"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs of nodes ``(a, b)`` whose sets overlap enough, counted over all their shingles."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")


def _with_groups(prefixes: DataFrame, links: DataFrame) -> DataFrame:
    groups = connected_components(links).withColumnRenamed("component", "grouped")
    return prefixes.join(groups, "node", "left").withColumn("group", F.coalesce("grouped", "node")).drop("grouped")


def links(sets: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs ``(a, b)`` of nodes that connect all sets whose overlap is at least ``percent`` of their union.

    ``sets`` has ``node``, ``n_shingles`` and ``shingles`` with different sets. Pairs within a group that is connected
    already are left out: at first, each set is compared with the most typical set among those that share its rare
    shingles, which connects crowded groups. Then only pairs across groups are listed, each shingle's smaller groups against all.
    """
    prefixes = materialize(_rare_prefixes(sets, percent)).withColumn("group", F.col("node"))
    # No two sets have more in common than either has with all others together.
    near = f"{100 + percent} * least(most, most_b) >= {percent} * (n_shingles + size_b)"
    found = None
    for _ in range(HUB_PASSES):
        hubs = prefixes.groupBy("shingle").agg(F.max(F.struct(
            F.col("n_common") / F.col("n_shingles"), "node", "group", "n_shingles", "most")).alias("hub")).select(
            "shingle", F.col("hub.node").alias("b"), F.col("hub.group").alias("group_b"), F.col("hub.n_shingles").alias("size_b"),
            F.col("hub.most").alias("most_b"))
        best = (prefixes.join(hubs, "shingle").where(f"group <> group_b AND {near}")
                .groupBy(F.col("node").alias("a"), "b").count().groupBy("a").agg(F.max_by("b", "count").alias("b")))
        new = _linked(best, sets, percent)
        found = materialize(new if found is None else found.union(new))
        prefixes = materialize(_with_groups(prefixes.drop("group"), found))
    members = prefixes.groupBy("shingle", "group").agg(F.count("*").alias("n"))
    largest = members.groupBy("shingle").agg(F.max_by("group", "n").alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    crowd = prefixes.join(largest.drop("groups"), "shingle")
    others = crowd.where("group <> largest").select(
        "shingle", F.col("node").alias("b"), F.col("group").alias("group_b"), F.col("n_shingles").alias("size_b"),
        F.col("most").alias("most_b"), F.col("shared").alias("shared_b"),
        F.col("rarest").alias("rarest_b"))
    smaller = "CASE WHEN (n_shingles, node) < (size_b, b) THEN rarest ELSE rarest_b END"
    pairs = (crowd.join(others, "shingle")
             .where(f"group <> group_b AND (group = largest OR node < b) AND {near} AND {smaller}")
             .groupBy(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b"))
             .agg(F.count("*").alias("n"), F.min(F.least("shared", "shared_b")).alias("least"), F.bool_and("crowded").alias("crowded"))
             .where("n >= least OR NOT crowded"))
    return found.union(_linked(pairs, sets, percent))


def similar_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    Two documents are linked when their common shingles of ``words`` words are at least ``percent`` of all shingles of
    both; ``component_id`` is the smallest id reachable over links, the document's own included. A-Z count as lower case,
    words are runs of characters other than ASCII white space. A text with fewer words is one shingle. NULL texts and those
    without words have no shingle and are linked with nothing. A missing id is the smallest only where there is no other.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    made = materialize(texts.select("doc_id", text_key(F.col("text")).alias("name"), _sets(F.col("text"), words).alias("s"))
                       .select("doc_id", "name", "s.*"))
    wanted = broadcast_if_small(_with_partners(texts, made, words, percent))
    shingles = F.pandas_udf(lambda texts: pd.Series([shingle_set(t, words) for t in texts]), "array<long>")
    sets = materialize(texts.join(wanted, text_key(F.col("text")) == F.col("name")).select("set", "text").dropDuplicates(["set"])
                       .select("set", shingles("text").alias("shingles"))
                       .select("set", "shingles", F.size("shingles").alias("n_shingles"), F.monotonically_increasing_id().alias("node")))
    groups = connected_components(links(sets, percent)).join(sets.select("node", "set"), "node").select("component", "set")
    named = made.groupBy("set", "n_shingles").agg(F.min("doc_id").alias("least"))
    roots = materialize(named.join(groups, "set", "left").withColumn("component", F.coalesce(F.col("component").cast("string"), F.hex("set"))))
    smallest = roots.groupBy("component").agg(F.min("least").alias("component_id"))
    found = made.join(roots.join(smallest, "component").select("set", "component_id"), "set")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(
        F.col("component_id")).alias("component_id"))

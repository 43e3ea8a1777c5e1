"""The trie of all conversations' common beginnings, with what a cache of shared prefixes would save.

Turns become short ids. Blocks of eight consecutive ids stand side by side as columns, and one ROLLUP over these columns
aggregates all prefixes at once; its grouping id tells how many turns each result row covers. A longer conversation
goes on in further blocks, keyed by the node at which its previous block ended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.llm.frames import bound_batches
from panelworks.session import materialize

#: Turns side by side in one block.
WIDTH = 8
TURNS = [f"turn_{i}" for i in range(1, WIDTH + 1)]
NODE = ["depth", "node_a", "node_b"]


def turn_id(role: Column, text: Column) -> Column:
    """A 128-bit name for a turn, equal for equal roles and texts only; NULL counts as empty."""
    role, text = (F.coalesce(c, F.lit("")) for c in (role, text))
    return F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))


def numbered_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """``conv_id``, ``place`` (from 1, without gaps), ``turn_id``, ``size`` (UTF-8 bytes of the text) and ``last``.

    Turns are ordered by ``turn``, NULL first, equal ones by their id. Rows without a conversation id are left out.
    """
    named = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), turn_id(F.col(role), F.col(text)).alias("turn_id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("size"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "turn_id")
    return named.select("conv_id", F.row_number().over(order).cast("long").alias("place"), "turn_id", "size",
                        F.lead("turn_id").over(order).isNull().alias("last"))


def _mark(place: Column, turn: Column, side: str) -> Column:
    """What a turn at its place adds to one half of its node's name; a missing turn adds nothing."""
    return F.when(turn.isNull(), 0).otherwise(F.xxhash64(F.lit(side), place, turn))


def _blocks(turns: DataFrame, values: list[str]) -> DataFrame:
    """One row for every ``WIDTH`` turns: the node before them, their ids and, per value column, an array of its values."""
    order = Window.partitionBy("conv_id").orderBy("place")
    ahead = [F.lead("turn_id", i).over(order).alias(name) if i else F.col("turn_id").alias(name) for i, name in enumerate(TURNS)]
    arrays = [F.array(*[F.coalesce(F.lead(v, i).over(order), F.lit(0)) for i in range(WIDTH)]).alias(v) for v in values]
    before = [F.col(f"node_{s}").bitwiseXOR(_mark(F.col("place"), F.col("turn_id"), s)).alias(f"before_{s}") for s in "ab"]
    return (turns.select("conv_id", "place", *before, *ahead, *arrays)
            .where((F.col("place") - 1) % WIDTH == 0).withColumn("start", F.col("place") - 1).drop("place"))


def _prefixes(blocks: DataFrame, aggregates: str) -> DataFrame:
    """The aggregates of every node over the conversations that start with its turns, beside its name and its parent's."""
    columns = ", ".join(TURNS)
    rolled = blocks.sparkSession.sql(
        f"SELECT start, before_a, before_b, {columns}, {WIDTH} - bit_count(grouping_id()) AS turns, {aggregates} "
        f"FROM {{blocks}} GROUP BY start, before_a, before_b, ROLLUP({columns})", blocks=blocks)
    last = F.element_at(F.array(*TURNS), F.greatest("turns", F.lit(1)))
    # A row with fewer turns than its level stands for no prefix; a block's own start is the last block's end.
    nodes = rolled.where(F.when(F.col("turns") > 0, last.isNotNull()).otherwise(F.col("start") == 0))
    depth = F.col("start") + F.col("turns")
    named = nodes.withColumn("depth", depth)
    for side in "ab":
        name = F.col(f"before_{side}")
        for i, turn in enumerate(TURNS, 1):
            name = name.bitwiseXOR(_mark(F.col("start") + i, F.col(turn), side))
        named = named.withColumn(f"node_{side}", name).withColumn(
            f"parent_{side}", F.col(f"node_{side}").bitwiseXOR(F.when(F.col("turns") > 0, _mark(depth, last, side)).otherwise(0)))
    return named.drop("start", "before_a", "before_b", *TURNS)


def _digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` per node: of the ids of conversations that end there, ascending and comma-joined.

    Ids are joined in runs of bounded size first; a node's runs then pass one after the other through its digest.
    """
    runs = (ends.groupBy(*NODE, F.shiftright("conv_id", 16).alias("run"))
            .agg(F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids"))
            .repartition(*NODE).sortWithinPartitions(*NODE, "run"))

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *row, ids in zip(*(batch[c] for c in [*NODE, "ids"])):
                if row == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = row, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])

    bound_batches(ends.sparkSession)
    return runs.mapInPandas(joined, "depth long, node_a long, node_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row for every different beginning of a conversation, from the root without turns to whole conversations.

    A node is named by ``depth`` (its turns) and ``conv_id``, the smallest conversation that starts with them;
    ``parent_conv_id`` names the node one turn shorter. ``n_convs`` conversations start with it, ``n_children`` nodes
    follow it and ``n_leaves`` nodes below it (or itself) have none. ``saved_tokens`` are the bytes that need no second reading
    below it if every node is read once. ``ends_sha256`` is a digest of the ids of conversations that end there.

    ``conversations`` may name ids in its column ``conv_id`` that have no turns; these end at the root. NULL roles and
    texts count as empty, equal places in a conversation are ordered by a hash of role and text, and rows without a
    conversation id are left out. Without conversations there are no nodes.
    """
    places = numbered_turns(turns, conv_id, turn, role, text)
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = [F.bit_xor(_mark(F.col("place"), F.col("turn_id"), s)).over(so_far).alias(f"node_{s}") for s in "ab"]
    named = materialize(places.select("*", *names))
    silent = [] if conversations is None else [
        conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct().join(named, "conv_id", "left_anti")]

    def blocks(table: DataFrame, values: list[str]) -> DataFrame:
        rows = _blocks(table, values)
        for ids in silent:
            rows = rows.unionByName(ids.selectExpr("conv_id", "0L AS start", "0L AS before_a", "0L AS before_b"),
                                    allowMissingColumns=True)
        return rows

    nodes = materialize(_prefixes(blocks(named, []), "count(*) AS n_convs, min(conv_id) AS conv_id"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("node_a"),
                                                F.col("parent_b").alias("node_b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    linked = materialize(nodes.join(children, NODE, "left").join(parents, ["depth", "parent_a", "parent_b"], "left")
                         .select(*NODE, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children")))

    # From the first node that a conversation names on, it names all its nodes. Only turns before it are read already.
    own = linked.groupBy("conv_id").agg(F.min("depth").alias("first_own"),
                                        F.max_by(F.col("n_children") == 0, "depth").cast("long").alias("leaf"))
    ahead = Window.partitionBy("conv_id").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    again = F.when(F.col("first_own").isNull() | (F.col("place") < F.col("first_own")), F.col("size")).otherwise(0)
    weighed = named.join(own, "conv_id", "left").select(
        named["*"], F.coalesce("leaf", F.lit(0)).alias("leaf"), F.sum(again).over(ahead).alias("again"))
    saved = ", ".join(f"coalesce(sum(again[{i}]), 0)" for i in range(WIDTH))
    totals = (_prefixes(blocks(weighed, ["again", "leaf"]), f"coalesce(sum(leaf[0]), 0) AS n_leaves, array({saved}) AS saved")
              # A root that only has conversations without turns is a leaf that none of them names.
              .select(*NODE, F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
                      F.element_at("saved", F.greatest("turns", F.lit(1))).alias("saved_tokens")))
    ends = named.where("last").select("conv_id", F.col("place").alias("depth"), "node_a", "node_b")
    for ids in silent:
        ends = ends.unionByName(ids.selectExpr("conv_id", "0L AS depth", "0L AS node_a", "0L AS node_b"))
    return (linked.join(totals, NODE).join(_digests(ends), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))

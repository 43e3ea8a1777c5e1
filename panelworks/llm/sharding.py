"""Placement of rows on shards by a weighted hash tree of regions, racks and shards.

Every row walks down the tree. At each node it draws one number per child from a
hash of its key and the child's name, scaled by the child's weight, and follows the
smallest draw. A child is chosen in proportion to its weight, and a row changes its
branch only where a weight on its path has changed.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.llm.frames import packed, unit_hash

ROWS_PER_SLOT_GROUP = 50_000


@dataclass(frozen=True)
class Shard:
    """One leaf of the tree; a region's or rack's weight is the sum of its shards' weights."""

    shard: int
    region: str
    rack: str
    weight: float = 1.0


def balanced_tree(n_shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """``n_shards`` equal shards, filling racks and regions in order."""
    racks = [i // shards_per_rack for i in range(n_shards)]
    return [Shard(i, f"region-{rack // racks_per_region}", f"rack-{rack}") for i, rack in enumerate(racks)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own.

    No weight below the existing regions changes, so rows move into the new shard only.
    """
    number = max((s.shard for s in tree), default=-1) + 1
    return [*tree, Shard(number, f"region-of-{number}", f"rack-of-{number}", weight)]


def _draw(key: Column, child: str, weight: float) -> Column:
    """An exponential draw with rate ``weight``: the smallest of several picks each in proportion to its rate."""
    return -F.log(unit_hash(key, F.lit(child))) / F.lit(float(weight))


def _pick(key: Column, children: dict[str, float], then: dict[str, Column]) -> Column:
    """The value in ``then`` of the child with the smallest draw; equal draws go to the first name."""
    if len(children) == 1:
        return then[next(iter(children))]
    names = sorted(children)
    best = F.array_min(F.array(*[F.struct(_draw(key, c, children[c]).alias("draw"), F.lit(i).alias("child"))
                                 for i, c in enumerate(names)]))["child"]
    chosen = F.when(best == 0, then[names[0]])
    for i, c in enumerate(names[1:], 1):
        chosen = chosen.when(best == i, then[c])
    return chosen


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard of ``key``. Shards of weight 0 get no rows; NULL keys share one shard."""
    live = [s for s in tree if s.weight > 0]
    if not live:
        raise ValueError("the tree has no shard with a positive weight")
    regions: dict[str, dict[str, list[Shard]]] = defaultdict(lambda: defaultdict(list))
    for s in live:
        regions[s.region][s.rack].append(s)
    below_region = {}
    for region, racks in regions.items():
        below_rack = {rack: _pick(key, {f"{region}/{rack}/{s.shard}": s.weight for s in shards},
                                  {f"{region}/{rack}/{s.shard}": F.lit(s.shard) for s in shards})
                      for rack, shards in racks.items()}
        weights = {rack: sum(s.weight for s in shards) for rack, shards in racks.items()}
        below_region[region] = _pick(key, {f"{region}/{r}": w for r, w in weights.items()},
                                     {f"{region}/{r}": below_rack[r] for r in racks})
    return _pick(key, {r: sum(s.weight for shards in racks.values() for s in shards) for r, racks in regions.items()},
                 below_region)


def with_slots(placed: DataFrame, key: str, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add each row's position in its shard, from 0 without gaps.

    Rows of a shard are split by a hash of their key into groups of about
    ``ROWS_PER_SLOT_GROUP``; each group is numbered on its own and starts after the
    groups before it, so no task holds a shard. ``placed`` is read twice, and the
    first pass needs only the key and the shard.
    """
    groups = placed.count() // ROWS_PER_SLOT_GROUP + 1
    group = F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(groups))
    sizes = placed.groupBy(F.col(shard).alias("_of_shard"), group.alias("_of_group")).agg(F.count("*").alias("_n"))
    starts = sizes.withColumn(
        "_start", F.expr("sum(_n) OVER (PARTITION BY _of_shard ORDER BY _of_group) - _n")).drop("_n")
    numbered = (packed(placed, [slot], _key=F.col(key), _shard=F.col(shard), _group=group)
                .withColumn("_place", F.expr(
                    "row_number() OVER (PARTITION BY _shard, _group ORDER BY _key, xxhash64(row)) - 1")))
    return (numbered.join(starts, (F.col("_shard") == F.col("_of_shard")) & (F.col("_group") == F.col("_of_group")))
            .select("row.*", (F.col("_start") + F.col("_place")).cast("long").alias(slot)))

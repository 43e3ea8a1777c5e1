"""Mixing of sources to target weights by weighted sampling without replacement.

A source's target is a number of words. Whole passes over the source come first; the
rest is filled with the documents that have the smallest exponential keys, which is
Efraimidis-Spirakis sampling by quality weight. The keys are hashes, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.llm.frames import broadcast_if_small, packed, unit_hash
from panelworks.session import materialize

#: Ranges of sampling keys for each doubling of the key.
RANGES_PER_DOUBLING = 4096
LOWEST_QUALITY = 0.001
#: Documents beyond the cutoff that may fill what a source is still short of.
MOST_FITTING = 8


def fill_targets(sources: DataFrame, most_epochs: float = 3.0) -> DataFrame:
    """Share the size of all sources among them by weight, none above ``most_epochs`` times its own.

    ``sources`` has one row per source with ``source``, ``source_size`` and ``weight``; the
    result adds ``target``. What a source cannot take is shared among the others by weight until
    none is above its ceiling. In order of ceiling per unit of weight, the sources that stop at
    their ceiling come first, so one ordered pass over the table of sources finds where they
    end. Sources whose weight is NULL or not positive get a target of 0.
    """
    order = "ORDER BY _ratio, source NULLS LAST"
    levels = (sources.where(F.col("weight") > 0)
              .withColumn("_total", F.expr("sum(source_size) OVER ()"))
              .withColumn("_ceiling", F.col("source_size") * F.lit(float(most_epochs)))
              .withColumn("_ratio", F.col("_ceiling") / F.col("weight"))
              .withColumn("_full", F.expr(f"sum(_ceiling) OVER ({order} ROWS UNBOUNDED PRECEDING) - _ceiling"))
              .withColumn("_open", F.expr(
                  f"sum(weight) OVER ({order} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"))
              .withColumn("_level", (F.col("_total") - F.col("_full")) / F.col("_open"))
              # Of equal ratios the first row has the largest level.
              .withColumn("_first", F.expr(
                  "min(CASE WHEN _ratio >= _level THEN struct(_ratio, -_level AS less) END) OVER ()")))
    share = F.least(F.col("_ceiling"), F.coalesce(-F.col("_first.less") * F.col("weight"), F.col("_ceiling")))
    filled = levels.select(*sources.columns, share.cast("double").alias("target"))
    idle = sources.where(~F.coalesce(F.col("weight") > 0, F.lit(False)))
    return filled.unionByName(idle.withColumn("target", F.lit(0.0)))


def mix(docs: DataFrame, weights: DataFrame, size: Column, quality: Column, identity: Column,
        source: str = "source", most_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """Add ``mix_size``, ``mix_copies``, ``mix_source_size`` and ``mix_target`` to every document.

    ``weights`` has one row per source with ``source`` and ``weight``; ``size`` is the document's
    size, ``quality`` its sampling weight and ``identity`` what tells it from others. ``mix_copies``
    says how often the mix takes the document, from 0 to ``most_epochs``.

    One pass writes source, size and key. Sizes are then summed for ranges of keys in each source,
    only the range in which the budget ends is sorted, and the key found there is the source's
    cutoff, so texts never move and no task holds a source. Documents with equal keys, such as
    repeated rows, are taken or left together. A NULL source is a source of its own, NULL sizes
    count as 0, NULL qualities as the lowest, and an empty table gives an empty result.
    """
    rate = F.greatest(F.coalesce(quality.cast("double"), F.lit(LOWEST_QUALITY)), F.lit(LOWEST_QUALITY))
    key = -F.log(unit_hash(F.lit(seed), identity)) / rate
    words = F.coalesce(size.cast("long"), F.lit(0))
    keyed = materialize(docs.select(F.col(source).alias("_source"), words.alias("_size"), key.alias("_key")))
    key_range = F.floor(F.log2("_key") * RANGES_PER_DOUBLING).cast("long")
    keyed = keyed.withColumn("_range", key_range)

    sizes = keyed.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    known = weights.select(F.col("source").alias("_weighed"), "weight")
    sources = (sizes.join(known, F.col("_source").eqNullSafe(F.col("_weighed")), "left")
               .select(F.col("_source").alias("source"), "source_size", F.col("weight").cast("double").alias("weight")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + F.lit(1e-9)))
    plan = broadcast_if_small(
        fill_targets(sources, most_epochs)
        .withColumn("_epochs", F.coalesce(passes, (F.col("weight") > 0).cast("long"), F.lit(0)).cast("int"))
        .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
        .withColumnRenamed("source", "_of"))

    before = F.expr("sum(_size) OVER (PARTITION BY _source ORDER BY _range) - _size")
    last = (keyed.groupBy("_source", "_range").agg(F.sum("_size").alias("_size")).withColumn("_before", before)
            .join(plan, F.col("_source").eqNullSafe(F.col("_of")))
            .where((F.col("_rest") >= 0.5) & (F.col("_before") < F.col("_rest")))
            .groupBy("_source").agg(F.max(F.struct("_range", "_before", "_rest")).alias("_last"))
            .select(F.col("_source").alias("_last_of"), F.col("_last._range").alias("_last_range"),
                    F.col("_last._before").alias("_before"), F.col("_last._rest").alias("_rest")))
    last = broadcast_if_small(last)
    ending = (keyed.join(last, F.col("_source").eqNullSafe(F.col("_last_of")) & (F.col("_range") == F.col("_last_range")))
              .groupBy("_source", "_last_range", "_before", "_rest", "_key").agg(F.sum("_size").alias("_size"))
              .withColumn("_sum", F.col("_before") + F.expr("sum(_size) OVER (PARTITION BY _source ORDER BY _key)")))
    within = F.max(F.when(F.col("_sum") <= F.col("_rest"), F.struct("_key", "_sum")))
    cutoff = broadcast_if_small(
        ending.groupBy("_source", "_last_range", "_before", "_rest").agg(within.alias("_cut"))
        .select(F.col("_source").alias("_cut_of"), "_last_range", F.col("_cut._key").alias("_cut"),
                (F.col("_rest") - F.coalesce("_cut._sum", "_before")).alias("_short")))

    def below_cutoff() -> Column:
        return (F.col("_range") < F.col("_last_range")) | (
            (F.col("_range") == F.col("_last_range")) & F.coalesce(F.col("_key") <= F.col("_cut"), F.lit(False)))

    # What is still short goes to documents beyond the cutoff, each time to the one whose size fits it best.
    cutoff = cutoff.withColumn("_fits", F.array().cast("array<double>"))
    for _ in range(MOST_FITTING):
        gap = F.abs(F.col("_size") - F.col("_short"))
        fitting = materialize(
            keyed.join(cutoff, F.col("_source").eqNullSafe(F.col("_cut_of")))
            .where(~below_cutoff() & (gap < F.col("_short")) & ~F.array_contains("_fits", F.col("_key")))
            .groupBy(F.col("_source").alias("_fit_of")).agg(F.min(F.struct(gap.alias("gap"), "_key", "_size")).alias("_fit")))
        if fitting.isEmpty():
            break
        cutoff = broadcast_if_small(
            cutoff.join(fitting, F.col("_cut_of").eqNullSafe(F.col("_fit_of")), "left")
            .select("_cut_of", "_last_range", "_cut", (F.col("_short") - F.coalesce("_fit._size", F.lit(0))).alias("_short"),
                    F.array_compact(F.array_append("_fits", F.col("_fit._key"))).alias("_fits")))
    rules = broadcast_if_small(
        plan.join(cutoff, F.col("_of").eqNullSafe(F.col("_cut_of")), "left")
        .select("_of", "_epochs", "_last_range", "_cut", "_fits", F.col("source_size").alias("mix_source_size"),
                F.col("target").alias("mix_target")))

    partly = below_cutoff() | F.coalesce(F.array_contains("_fits", F.col("_key")), F.lit(False))
    results = ["mix_size", "mix_copies", "mix_source_size", "mix_target"]
    return (packed(docs, results, _source=F.col(source), mix_size=words, _key=key).withColumn("_range", key_range)
            .join(rules, F.col("_source").eqNullSafe(F.col("_of")), "left")
            .withColumn("mix_copies", F.col("_epochs") + F.coalesce(partly, F.lit(False)).cast("int"))
            .select("row.*", *results))

"""Mix the sources of a corpus to target weights with a cap on repetition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.sources.scratch import staged

_SHARES = 1 << 12


def mix_targets(sources: DataFrame, most_epochs: float) -> DataFrame:
    """Share the total size among sources by weight, none above ``most_epochs`` times its own size.

    ``sources`` has ``source``, ``weight`` and ``size``; ``target`` is added. Sources whose
    share would lie above their cap are clamped to it, and what they leave is shared among
    the others by weight, again and again until no share is above its cap. A source of no
    size or no weight gets nothing.
    """
    cap = F.col("size") * F.lit(float(most_epochs))
    total = sources.agg(F.sum("size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(level) >= cap
        row = sources.agg(F.sum(F.when(above, cap)), F.sum(F.when(~above, F.col("weight"))), F.count(F.when(above, 1))).first()
        if row[2] == clamped or not row[1]:
            break
        level, clamped = (total - (row[0] or 0.0)) / row[1], row[2]
    return sources.withColumn("target", F.coalesce(F.least(cap, F.col("weight") * F.lit(level)), F.lit(0.0)))


def mix_sources(sized: DataFrame, weights: DataFrame, most_epochs: float = 3.0, seed: int = 1) -> DataFrame:
    """How often the mix takes each document, so that every source comes near its target.

    ``sized`` has ``id``, ``source`` and ``size`` (words, tokens or bytes), ``weights`` has
    ``source`` and ``weight``; a NULL source is one of its own, and one without a weight
    gets no target. Returns ``(id, source, size, source_size, target, times)`` per row.

    A source whose target is r times its size has all documents taken whole r times,
    rounded down, and documents for the fraction sampled once more: those that come first
    by a seeded hash of their id, up to the one that brings the total nearest to the
    target. The order is cut in two steps, by sums over slices of the hash range and then
    inside the one slice where the sum is reached, so no source is sorted as a whole.
    Equal rows are ordered by size and id and may be taken differently if they are copies.
    """
    sized = staged(
        sized.select("id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "id", "size"))
        .withColumn("share", F.pmod("draw", F.lit(_SHARES)).cast("int")),
        "sized",
    )
    shares = staged(sized.groupBy("source", "share").agg(F.sum("size").alias("share_size")), "shares")
    sources = shares.groupBy("source").agg(F.sum("share_size").alias("size"))
    weighted = sources.join(weights.withColumnRenamed("source", "w"), F.col("source").eqNullSafe(F.col("w")), "left")
    targets = mix_targets(staged(weighted.select("source", "size", "weight"), "weights"), most_epochs)
    whole = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0)
    targets = targets.select("source", F.col("size").alias("source_size"), "target", whole.alias("whole"))
    targets = targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    upto = F.sum("share_size").over(Window.partitionBy("source").orderBy("share"))
    cuts = _with(shares.withColumn("before", upto - F.col("share_size")), targets)
    cuts = cuts.select("source", "share", "before", "source_size", "target", "whole", "rest", (F.col("before") + F.col("share_size")).alias("after"))

    rows = sized.withColumnRenamed("source", "s").withColumnRenamed("share", "h").join(
        cuts, F.col("s").eqNullSafe(F.col("source")) & (F.col("h") == F.col("share"))
    )
    inside = (F.col("before") < F.col("rest")) & (F.col("rest") < F.col("after"))
    order = Window.partitionBy("source", "share").orderBy("draw", "size", "id")
    edge = rows.where(inside).withColumn("reached", F.col("before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    taken = F.col("reached") - F.col("size") / 2 <= F.col("rest")
    return _times(edge, taken).unionByName(_times(rows.where(~inside), F.col("after") <= F.col("rest")))


def _with(shares: DataFrame, targets: DataFrame) -> DataFrame:
    return shares.join(targets.withColumnRenamed("source", "t"), F.col("source").eqNullSafe(F.col("t"))).drop("t")


def _times(rows: DataFrame, once_more: Column) -> DataFrame:
    return rows.select("id", "source", "size", "source_size", "target", (F.col("whole") + once_more.cast("int")).alias("times"))

"""Join texts to the nearest of other texts by edit distance, without comparing all pairs.

If at most ``k`` edits turn one text into another and the other is cut into ``k + 2`` pieces,
no edit touches two of the pieces, so the first text holds both, shifted by few characters.
Texts are therefore joined on the length, numbers and content of two such pieces, and only
pairs that share them are compared. Two pieces tell apart texts that are put together from
the same words far better than one does.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.sources.scratch import staged


def nearest_texts(texts: DataFrame, known: DataFrame, most_edits: int = 3) -> DataFrame:
    """For each row of ``texts`` the nearest of ``known``, at most ``most_edits`` characters away.

    Both tables have one column, ``text``, with distinct values that aren't NULL. An edit
    inserts, deletes or replaces one character. Returns ``(text, nearest, distance)`` with
    every text at the smallest distance, and nothing for texts that have none within reach.
    Fewer edits leave longer pieces and fewer pairs, so only texts without a match one edit
    below the limit are searched up to it.
    """
    if most_edits == 0:
        return _nearest_within(texts, known, 0)
    found = staged(_nearest_within(texts, known, most_edits - 1), "near-texts")
    return found.unionByName(_nearest_within(texts.join(found, "text", "left_anti"), known, most_edits))


def _nearest_within(texts: DataFrame, known: DataFrame, k: int) -> DataFrame:
    shifts = _shifts(k)
    pairs = sorted({x[:2] for x in shifts})
    pieces = known.select("text", F.length("text").alias("length"), _each(pairs, "i", "j"))
    pieces = pieces.select(F.col("text").alias("nearest"), _shared(k, F.lit(0), F.lit(0)).alias("shared"))

    wanted = texts.select("text", _each(shifts, "i", "j", "at_i", "at_j", "longer"))
    wanted = wanted.withColumn("length", F.length("text") - F.col("longer")).where("length >= 0")
    inside = (_start(k, "i") + F.col("at_i") >= 0) & (_start(k, "j") + F.col("at_j") >= 0)
    wanted = wanted.where(inside).select("text", _shared(k, F.col("at_i"), F.col("at_j")).alias("shared"))

    # Each text has become many rows, which Spark's size estimates leave out: neither side may be broadcast.
    compared = wanted.hint("merge").join(pieces, "shared").select("text", "nearest", F.levenshtein("text", "nearest", k).alias("distance"))
    near = compared.where("distance >= 0").groupBy("text", "distance").agg(F.collect_set("nearest").alias("nearest"))
    best = near.groupBy("text").agg(F.min(F.struct("distance", "nearest")).alias("best"))
    return best.select("text", F.explode("best.nearest").alias("nearest"), "best.distance")


def _shifts(k: int) -> list[tuple[int, int, int, int, int]]:
    """Where the first two untouched pieces can lie: their numbers, how far each is shifted, and how much longer the text is.

    Each piece before the first and between the two holds an edit, and a shift by ``n`` takes ``n`` edits.
    """
    steps = range(-k, k + 1)
    return [
        (i, j, a, a + b, a + b + c)
        for i in range(k + 1) for j in range(i + 1, k + 2) for a, b, c in product(steps, repeat=3)
        if max(abs(a), i) + max(abs(b), j - i - 1) + abs(c) <= k
    ]


def _each(rows: list[tuple[int, ...]], *names: str) -> Column:
    return F.inline(F.array(*[F.struct(*[F.lit(x).alias(name) for name, x in zip(names, row, strict=True)]) for row in rows]))


def _start(k: int, piece: str, after: int = 0) -> Column:
    """Where a piece of a text of ``length`` starts, counted from 0; short texts have empty pieces."""
    return F.floor((F.col(piece) + after) * F.col("length") / (k + 2)).cast("int")


def _shared(k: int, at_i: Column, at_j: Column) -> Column:
    """A hash of the length, the numbers of two pieces and what ``text`` holds in their places."""
    parts = [F.substr("text", _start(k, p) + at + 1, _start(k, p, 1) - _start(k, p)) for p, at in (("i", at_i), ("j", at_j))]
    return F.xxhash64("length", "i", "j", *parts)

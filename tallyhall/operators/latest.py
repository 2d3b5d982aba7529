"""Latest-value and change-over-time operators for snapshot series.

Per-key maxima are taken with ``max(struct(...))``: a declarative aggregate that Spark
combines map-side before the shuffle, so a key holding a large share of all lines (a
franchise title, a busy team) is collapsed inside each input task and never gathered
into one task. Windows run only after such a pre-aggregation, over one row per key and
day, so their partitions are bounded by the number of days, not by the number of lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_row(keys: Sequence[str], df: DataFrame, order: Sequence[str], name: str = "best") -> DataFrame:
    """One row per key combination holding the struct of ``order`` columns that sorts last."""
    return df.groupBy(*keys).agg(F.max(F.struct(*order)).alias(name))


def change_from_previous(
    df: DataFrame, keys: Sequence[str], order: str, value: str, prev_order: str = "prev", prev_value: str = "prev_value"
) -> DataFrame:
    """Add the previous row's ``order`` and ``value`` within each key, ordered by ``order``."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(prev_order, F.lag(order).over(w)).withColumn(prev_value, F.lag(value).over(w))


def numbered_in_time(df: DataFrame, keys: Sequence[str], at: str, place: str = "place", until: str = "until") -> DataFrame:
    """Number each key's rows from 1 by the time ``at`` and add the time of the row after it.

    No two rows of a key may share a time; NULL keys form a key of their own. Rows are
    numbered day by day, and only one row per day meets the others of its key, so a key
    that holds most rows is still spread over many tasks.
    """
    day = F.struct(*keys, F.col(at).cast("date").alias("_day")).alias("_key")
    in_day = Window.partitionBy("_key").orderBy(at)
    rows = df.select("*", day).select("*", F.row_number().over(in_day).alias("_nth"), F.lead(at).over(in_day).alias("_next"))
    days = df.groupBy(day).agg(F.count(F.lit(1)).alias("_n"), F.min(at).alias("_first"))
    by_day = Window.partitionBy(*[F.col(f"_key.{k}") for k in keys]).orderBy("_key._day")
    earlier = F.coalesce(F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.select("_key", earlier.alias("_earlier"), F.lead("_first").over(by_day).alias("_following"))
    return rows.join(days, "_key").select(
        *df.columns, (F.col("_earlier") + F.col("_nth")).alias(place), F.coalesce("_next", "_following").alias(until)
    )


def top_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each key by ``order``, numbered from 1 without ties.

    Spark plans ``row_number() <= n`` with a partial group limit before the shuffle,
    so each key sends at most ``n`` rows per input task to its final sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)

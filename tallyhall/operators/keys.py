"""Key-based row operators: exclusion by key list, de-duplication, repeated keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exclude_keys(df: DataFrame, column: str, keys: DataFrame, key_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals no non-NULL value of ``keys.key_column``.

    A left anti join: Spark broadcasts a small key list from its statistics and shuffles
    both sides otherwise, so the list may be of any size. Rows whose own key is NULL
    equal nothing and are kept; callers that follow SQL's ``NOT IN`` drop them first.
    """
    k = keys.select(F.col(key_column).alias("_excluded_key")).where(F.col("_excluded_key").isNotNull()).distinct()
    return df.join(k, df[column] == k["_excluded_key"], "left_anti")


def dedupe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key combination, for tables whose rows equal on ``keys`` are copies."""
    return df.dropDuplicates(list(keys))


def repeated(df: DataFrame, keys: Sequence[str], count_name: str = "copies") -> DataFrame:
    """Key combinations that occur at least twice, with their number of rows (NULL equals NULL).

    Most combinations occur once, so a task that reads a large file would hold nearly all of
    its rows to count them. They are dealt out in small portions first. Those go by a hash,
    not by the keys themselves, which lets Spark split a portion full of copies.
    """
    dealt = df.select(*keys, F.xxhash64(*keys).alias("_dealt")).hint("rebalance", "_dealt")
    return dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) >= 2)

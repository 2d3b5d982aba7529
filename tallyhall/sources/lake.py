"""Partitioned Parquet lake tables: replace slices, replace whole tables, count rows per slice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def replace_partitions(df: DataFrame, root: str, keys: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``keys``, replacing exactly the partitions it holds.

    Dynamic partition overwrite leaves every other partition untouched, including when
    ``df`` is empty. Rows are clustered by the keys first so that a slice lands in few
    files; adaptive execution splits a large slice among several tasks.
    """
    (
        df.hint("rebalance", *[F.col(k) for k in keys])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(root)
    )


def replace_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Create or replace a named table from ``df`` (stored at ``path`` when given)."""
    writer = df.write.mode("overwrite").format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_lake_table(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a partitioned lake table; partition columns keep the types in ``schema``."""
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def rows_per_partition(lake: DataFrame, keys: Sequence[str], only: DataFrame | None = None) -> DataFrame:
    """Row count of each partition, restricted to the key combinations in ``only`` when given.

    ``only`` is a small table of keys (the slices of one load); the restriction is a
    semi join that Spark turns into a partition filter at runtime (dynamic pruning).
    """
    counted = lake
    if only is not None:
        counted = lake.join(F.broadcast(only.select(*keys).distinct()), list(keys), "left_semi")
    return counted.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))

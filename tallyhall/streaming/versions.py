"""Versioned result folders written by micro-batches: ``<root>/batch=<id>``, newest wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def version_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's result; replaying the batch rewrites the same version."""
    df.write.mode("overwrite").parquet(version_path(root, batch_id))


class VersionWriter:
    """Writes one version per micro-batch and keeps the newest ``keep`` of those it wrote.

    Only versions written by this writer are removed, so versions of other runs, and
    the one a reader may still be using, stay in place.
    """

    def __init__(self, root: str, keep: int = 2):
        self.root = root
        self.keep = max(1, keep)
        self.written: list[int] = []

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        write_version(df, self.root, batch_id)
        if batch_id not in self.written:
            self.written.append(batch_id)
        spark = df.sparkSession
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        while len(self.written) > self.keep:
            old = self.written.pop(0)
            p = jvm.org.apache.hadoop.fs.Path(version_path(self.root, old))
            p.getFileSystem(conf).delete(p, True)


def versions(spark: SparkSession, root: str, before: int | None = None) -> list[int]:
    """Completed version ids under ``root`` (those with a ``_SUCCESS`` marker), ascending."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    ids.sort()
    return [i for i in ids if before is None or i < before]


def latest_version(spark: SparkSession, root: str, before: int | None = None, schema=None) -> DataFrame | None:
    """The newest completed version (older than ``before`` when given), or None."""
    ids = versions(spark, root, before)
    if not ids:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(root, ids[-1]))

"""JSON Lines records: one object per row, NULL fields written as null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Microsecond timestamps, so that a round trip keeps every digit.
_TIME_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def write_json_records(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as JSON Lines; splittable, so it reads back in parallel."""
    df.write.mode("overwrite").options(**_TIME_OPTIONS).option("ignoreNullFields", "false").json(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON Lines with a declared schema (or inferred types when none is given).

    A file holding one top-level array is read with ``multiLine``; pass ``multi_line``
    through ``read_json_array`` for that layout.
    """
    reader = spark.read.options(**_TIME_OPTIONS).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
        return reader.json(path).select(*schema.fieldNames())
    return reader.json(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read files that each hold one top-level JSON array of records."""
    reader = spark.read.options(**_TIME_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)

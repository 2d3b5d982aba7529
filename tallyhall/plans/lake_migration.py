"""Move an older lake, one file for each slice with the last key in its name, into the partitioned lake.

Such files are named ``season=2024/season_type=playoffs.parquet`` or ``season=2024.parquet``
and hold no key columns. Each was written with the types that its own rows suggested: whole
numbers with a gap as doubles, columns without a value as text, dates as text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhall.functions.seasons import slice_key
from tallyhall.plans.lake import ENDPOINTS, Endpoint, LakePaths
from tallyhall.sources.lake import read_lake_table, replace_partitions


def read_file_keyed_table(spark: SparkSession, root: str, spec: Endpoint) -> DataFrame:
    """Rows of all files under ``root`` in the lake's columns and types, with the keys that their paths name.

    Files are spread over tasks and each is read whole, so a file must hold no more than a
    season's slice. A cell that does not fit the lake's type exactly fails the read rather
    than being lost.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(root)
    key = lambda name: F.regexp_extract("path", rf"/{name}=([^/]*?)(?:/|\.parquet$)", 1)
    keyed = files.select("content", *[key(k).cast(spec.lake_schema[k].dataType).alias(k) for k in spec.keys])
    types = to_arrow_schema(spec.lake_schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                table = pq.read_table(pa.BufferReader(batch.column("content")[i].as_buffer()))
                keys = {k: pa.repeat(batch.column(k)[i], table.num_rows) for k in spec.keys}
                absent = pa.nulls(table.num_rows)
                columns = [keys[f.name] if f.name in keys else table[f.name] if f.name in table.column_names else absent for f in types]
                yield from pa.table([c.cast(f.type) for c, f in zip(columns, types, strict=True)], schema=types).to_batches()

    return keyed.mapInArrow(rows, spec.lake_schema)


def slice_contents(table: DataFrame, spec: Endpoint) -> DataFrame:
    """Per slice: its rows, its filled cells outside the keys, and the columns without any value."""
    names = sorted(name for name, _ in spec.lake_columns)
    counted = table.groupBy(*spec.keys).agg(F.count("*").alias("rows"), F.array(*[F.count(c) for c in names]).alias("filled"))
    empty = F.filter(F.array(*map(F.lit, names)), lambda _, i: F.get("filled", i) == 0)
    season_type = F.col("season_type") if "season_type" in spec.keys else None
    return counted.select(
        F.lit(spec.name).alias("endpoint"),
        slice_key(F.lit(spec.name), "season", season_type).alias("slice_key"),
        "rows",
        F.aggregate("filled", F.lit(0).cast("long"), lambda total, n: total + n).alias("filled_cells"),
        empty.alias("empty_columns"),
    )


def migrate_lake(spark: SparkSession, old_root: str, paths: LakePaths) -> DataFrame:
    """Land every endpoint's files from ``old_root`` as lake tables and describe each landed slice.

    The old files are only read. A rerun replaces the same slices.
    """
    found = None
    for spec in ENDPOINTS.values():
        replace_partitions(read_file_keyed_table(spark, f"{old_root.rstrip('/')}/{spec.name}", spec), paths.table(spec), spec.keys)
        landed = slice_contents(read_lake_table(spark, paths.table(spec), spec.lake_schema), spec)
        found = landed if found is None else found.unionByName(landed)
    return found

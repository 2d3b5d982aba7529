"""The lines of a growing archive, kept so that each chart file is read once.

A state folder holds the lines read so far, one folder per run, and after each run a list of
the archive's files with the run whose folder has their lines. That list is written last:
what a run that failed has left behind appears in no list and is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhall.sources.lake import path_exists
from tallyhall.sources.snapshots import scan_snapshot_archive
from tallyhall.sources.tables import SNAPSHOT_SCHEMA, text_schema
from tallyhall.streaming.versions import latest_version, versions, write_version

LINES = T.StructType([*SNAPSHOT_SCHEMA, *text_schema("release_year"), T.StructField("scraped_date", T.TimestampNTZType()), *text_schema("run")])
FILES = "source_file string, size bigint, modified timestamp, run string"


def archive_files(spark: SparkSession, archive: str, year: str) -> DataFrame:
    """Every file of one release year with its size and time of change; only folders are listed, nothing is read."""
    folder = f"{archive.rstrip('/')}/release_year={year}"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], "source_file string, size bigint, modified timestamp, path string")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(
        F.col("_metadata.file_path").alias("source_file"), F.col("length").alias("size"), F.col("modificationTime").alias("modified"), "path"
    )


def dealt_evenly(lines: DataFrame) -> DataFrame:
    """The lines in portions of like size.

    Spark packs chart files into tasks by their number rather than their lines, and stored
    lines by 128 MB, which is millions of them: a few tasks would do most of the work.
    """
    return lines.hint("rebalance", "release_group", "worldwide_gross", "source_file")


def lines_kept_current(spark: SparkSession, archive: str, state: str, year: str) -> tuple[DataFrame, int]:
    """One release year's lines as the archive holds them now, and how many files had to be read.

    ``archive`` has ``release_year=*/scraped_date=*/`` folders. Only files that are new or
    changed (by size or time) since the last complete run over ``state`` are read. Lines of
    files that have changed or gone are left out, so the result equals
    ``scan_snapshot_archive`` over the whole year. The list of files, one per scrape day, is
    the only thing that passes through the driver. One run at a time may use a state folder.
    """
    files, lines = f"{state.rstrip('/')}/files", f"{state.rstrip('/')}/lines"
    same = ["source_file", "size", "modified"]
    run = uuid.uuid4().hex
    found = archive_files(spark, archive, year).cache()
    known = latest_version(spark, files, schema=FILES)
    known = spark.createDataFrame([], FILES) if known is None else known

    fresh = found.join(known, same, "left_anti")
    paths = [r["path"] for r in fresh.select("path").collect()]
    if paths:
        dealt_evenly(scan_snapshot_archive(spark, archive, partitioned=True, files=paths)).write.parquet(f"{lines}/run={run}")
    listed = known.join(found, same, "left_semi").unionByName(fresh.select(*same, F.lit(run).alias("run")))
    write_version(listed, files, max(versions(spark, files), default=-1) + 1)
    found.unpersist()

    if not path_exists(spark, lines):
        return spark.createDataFrame([], LINES).drop("run"), 0
    stored = spark.read.schema(LINES).option("basePath", lines).parquet(lines)
    current = latest_version(spark, files, schema=FILES).select("source_file", "run")
    kept = stored.join(current, ["source_file", "run"], "left_semi").select(LINES.fieldNames()[:-1])
    return dealt_evenly(kept), len(paths)

"""The box-office snapshot archive: one chart file per release year and scrape date.

Two layouts are read the same way:

* a flat table whose ``source_file`` column holds each line's original object path
  (``.../release_year=YYYY/scraped_date=YYYY-MM-DD/data.parquet``), and
* a partitioned archive of ``release_year=*/scraped_date=*/`` folders, where the two
  keys come from the folder names and ``source_file`` is the file that held the line.

A release-year filter is applied at the scan: on the partitioned layout it prunes
folders (``PartitionFilters``); on the flat layout it is pushed to the Parquet reader
as a string predicate on ``source_file``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions.paths import parse_scrape_date, path_key
from tallyhall.sources.tables import SNAPSHOT_LINE_COLUMNS, SNAPSHOT_SCHEMA, text_schema

PATH_KEYS = ["release_year", "scraped_date"]

#: The headings that the scraper gives its files, by the name each column has here.
SCRAPER_HEADINGS = {
    "release_group": "Release Group",
    "worldwide_gross": "Worldwide",
    "domestic_gross": "Domestic",
    "foreign_gross": "Foreign",
}


def is_partitioned_archive(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder of ``release_year=`` partitions rather than a flat table."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.getFileStatus(p).isDirectory():
        return False
    return any(s.getPath().getName().startswith("release_year=") for s in fs.listStatus(p))


def scan_snapshot_archive(
    spark: SparkSession, path: str, year: str | None = None, partitioned: bool | None = None, files: Sequence[str] | None = None
) -> DataFrame:
    """Every snapshot line with ``source_file`` and the ``release_year`` and ``scraped_date`` its path encodes.

    ``files`` names the only files of a partitioned archive to read; by default all are read.

    ``release_year`` is text ('' when the path has no such key); ``scraped_date`` is a
    ``timestamp_ntz`` at midnight, parsed strictly so that a bad date fails the job.
    """
    if partitioned is None:
        partitioned = is_partitioned_archive(spark, path)
    if partitioned:
        paths = [path] if files is None else list(files)
        stored = spark.read.option("basePath", path).parquet(*paths).columns
        names = {c: c if c in stored else SCRAPER_HEADINGS.get(c) for c in SNAPSHOT_LINE_COLUMNS}
        if absent := [c for c, name in names.items() if name not in stored]:
            raise ValueError(f"the archive at {path} has no column {', '.join(SCRAPER_HEADINGS[c] for c in absent)}")
        keys = [k for k in PATH_KEYS if k in stored]
        df = spark.read.schema(text_schema(*names.values(), *keys)).option("basePath", path).parquet(*paths)
        df = df.select(*[F.col(f"`{name}`").alias(c) for c, name in names.items()], *keys, F.col("_metadata.file_path").alias("source_file"))
        if year is not None:
            df = df.where(F.col("release_year") == F.lit(year) if "release_year" in keys else F.lit(year == ""))
        for k in PATH_KEYS:
            df = df.withColumn(k, F.coalesce(F.col(k), F.lit("")) if k in keys else F.lit(""))
        df = df.select(
            *SNAPSHOT_LINE_COLUMNS,
            "source_file",
            "release_year",
            parse_scrape_date("scraped_date").alias("scraped_date"),
        )
        return df
    df = spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)
    if year is not None:
        # A necessary condition for the exact key match below, cheap enough to push to the scan.
        df = df.where(F.col("source_file").contains(f"release_year={year}"))
    # The keys are parsed once per chart file, not once per line. There is one file per
    # release year and scrape day, so Spark broadcasts the file table while it is small;
    # a bad date in any file still fails the job while that table is built.
    files = df.select("source_file").distinct().select(
        "source_file",
        path_key("source_file", "release_year").alias("release_year"),
        parse_scrape_date(path_key("source_file", "scraped_date")).alias("scraped_date"),
    )
    if year is not None:
        files = files.where(F.col("release_year") == F.lit(year))
    keyed = df.join(files, "source_file")
    return keyed.select(*SNAPSHOT_SCHEMA.fieldNames(), "release_year", "scraped_date")


def land_snapshot_archive(lines: DataFrame, root: str) -> None:
    """Write flat snapshot lines as a partitioned archive, one folder per release year and scrape date.

    Each chart file is small, so lines are clustered by their two keys before the write:
    every folder then receives one file.
    """
    keyed = lines.select(
        *SNAPSHOT_LINE_COLUMNS,
        path_key("source_file", "release_year").alias("release_year"),
        path_key("source_file", "scraped_date").alias("scraped_date"),
    )
    (
        keyed.repartition(*PATH_KEYS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*PATH_KEYS)
        .parquet(root)
    )


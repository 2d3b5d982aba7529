"""Keep each title's latest figures current while chart files stream in.

The running state is a streaming aggregation keyed by (title, release year):
``max(struct(loaded_date, revenue, domestic_rev, foreign_rev))`` is the latest scrape
date's largest line, whatever order the files arrive in, and the set of scrape dates
gives the number of scrape days (one entry per day, bounded by the calendar). Spark keeps
this state in its state store under the checkpoint folder, so a restart resumes it.

Each micro-batch writes the complete result to its own version folder; a replayed batch
rewrites its own version, so readers of the newest version always see a consistent table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.plans.box_office import clean_lines
from tallyhall.functions.paths import parse_scrape_date, path_key
from tallyhall.sources.tables import SNAPSHOT_SCHEMA
from tallyhall.streaming.versions import VersionWriter, latest_version


def lines_stream(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Snapshot lines from a folder of Parquet files, read as a stream."""
    raw = spark.readStream.schema(SNAPSHOT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
    return raw.withColumn("release_year", path_key("source_file", "release_year")).withColumn(
        "scraped_date", parse_scrape_date(path_key("source_file", "scraped_date"))
    )


def latest_gross_state(lines: DataFrame) -> DataFrame:
    """Streaming aggregation: per title and release year, the latest figures and scrape days."""
    clean = clean_lines(lines, "bigint").where(F.col("title").isNotNull())
    agg = clean.groupBy("title", F.col("year_part").alias("release_year")).agg(
        F.max(F.struct("loaded_date", "revenue", "domestic_rev", "foreign_rev")).alias("last"),
        F.collect_set("loaded_date").alias("days"),
    )
    return agg.select(
        "title",
        "release_year",
        F.col("last.loaded_date").alias("loaded_date"),
        F.col("last.revenue").alias("revenue"),
        F.col("last.domestic_rev").alias("domestic_rev"),
        F.col("last.foreign_rev").alias("foreign_rev"),
        F.size("days").cast("bigint").alias("scrape_days"),
    )


def run_latest_gross(
    spark: SparkSession, folder: str, output: str, checkpoint: str, files_per_batch: int = 1000, least_partitions: int = 1
) -> DataFrame:
    """Process every file now in ``folder``, resuming from ``checkpoint``, and return the newest result.

    A later call with the same checkpoint processes only files added since, on top of
    the stored state.

    The state has as many partitions as the session's shuffles, but ``least_partitions`` at
    least: large micro-batches need more, since each task reads its share of the whole batch.
    A checkpoint keeps the number that it began with.
    """
    state = latest_gross_state(lines_stream(spark, folder, files_per_batch))
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    # A query copies the session's settings when it starts.
    spark.conf.set("spark.sql.shuffle.partitions", max(int(usual), least_partitions))
    try:
        query = (
            state.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(VersionWriter(output))
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    query.awaitTermination()
    return latest_version(spark, output)

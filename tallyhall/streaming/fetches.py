"""Streaming jobs over API fetches: running daily counts and continuous landing into the lake."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.plans import lake
from tallyhall.sources.lake import read_lake_table, replace_partitions, rows_per_partition
from tallyhall.sources.payloads import EMPTY, MALFORMED, USABLE, classify_payloads
from tallyhall.sources.tables import PAYLOAD_SCHEMA
from tallyhall.streaming.versions import VersionWriter, latest_version, write_version

log = logging.getLogger(__name__)


def fetches_stream(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """API fetch rows from a folder of Parquet files, read as a stream in file order."""
    return spark.readStream.schema(PAYLOAD_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


# ---------------------------------------------------------------- running daily counts


def fetch_counts_state(fetches: DataFrame) -> DataFrame:
    """Per endpoint and fetch day: distinct fetches, split into usable, empty and malformed.

    Copies of a fetch are dropped by ``fetch_id`` in the streaming state, so a copy that
    arrives batches later still counts once; no watermark is set, so no late row is dropped.
    """
    catalog = classify_payloads(fetches).select("fetch_id", "endpoint", "fetched_at", "status").dropDuplicates(["fetch_id"])
    return catalog.groupBy("endpoint", F.to_date("fetched_at").alias("fetch_day")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("status") == USABLE, 1)).alias("usable"),
        F.count(F.when(F.col("status") == EMPTY, 1)).alias("empty"),
        F.count(F.when(F.col("status") == MALFORMED, 1)).alias("malformed"),
    )


def run_fetch_counts(spark: SparkSession, folder: str, output: str, checkpoint: str, files_per_batch: int = 1000) -> DataFrame:
    state = fetch_counts_state(fetches_stream(spark, folder, files_per_batch))
    query = (
        state.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(VersionWriter(output))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_version(spark, output)


# ---------------------------------------------------------------- continuous landing

LANDED_SCHEMA = "endpoint string, season bigint, season_type string, slice_key string, fetch_id bigint, fetched_at timestamp_ntz, rows_loaded bigint"


def land_batch(
    batch: DataFrame, batch_id: int, paths: lake.LakePaths, landed_root: str, first: int, last: int
) -> None:
    """Land one micro-batch: every slice whose newest usable fetch in the batch beats the landed one.

    The landed table is versioned by batch id and each batch starts from the newest
    version before its own, so a replayed batch redoes exactly the same writes. The payloads
    are read from their files again for each endpoint: kept in memory they take about ten
    times as much, and a task would read all that of the files it was given.
    """
    spark = batch.sparkSession
    catalog = lake.fetch_catalog(batch).persist()
    try:
        if paths.quarantine:
            lake.quarantine_fetches(catalog, f"{paths.quarantine.rstrip('/')}/batch={batch_id:012d}")
        previous = latest_version(spark, landed_root, before=batch_id, schema=LANDED_SCHEMA)
        if previous is None:
            previous = spark.createDataFrame([], LANDED_SCHEMA)
        candidates = lake.chosen_fetches(catalog, list(lake.ENDPOINTS), first, last)
        old = previous.select(
            "slice_key", F.struct("fetched_at", "fetch_id").alias("_old")
        )
        newer = (
            candidates.join(old, "slice_key", "left")
            .where(F.col("_old").isNull() | (F.struct("fetched_at", "fetch_id") > F.col("_old")))
            .drop("_old")
            .persist()
        )
        loaded_parts = []
        for spec in lake.ENDPOINTS.values():
            chosen = newer.where(F.col("endpoint") == spec.name)
            if chosen.isEmpty():
                continue
            decoded = lake.decoded_fetches(batch, chosen, spec, dict(spec.lake_columns))
            replace_partitions(lake.lake_rows(decoded, spec), paths.table(spec), spec.keys)
            table = read_lake_table(spark, paths.table(spec), spec.lake_schema)
            counted = rows_per_partition(table, spec.keys, only=chosen.select(*spec.keys)).select(
                *[F.col(k).alias(f"_lake_{k}") for k in spec.keys], F.col("rows").alias("rows_loaded")
            )
            match = [F.col(f"_lake_{k}").eqNullSafe(F.col(k)) for k in spec.keys]
            loaded_parts.append(
                chosen.join(counted, match).select(
                    "endpoint", "season", "season_type", "slice_key", "fetch_id", "fetched_at", "rows_loaded"
                )
            )
        merged = previous
        for part in loaded_parts:
            merged = merged.join(part.select("slice_key"), "slice_key", "left_anti").unionByName(part)
        write_version(merged.select(*[c.split()[0] for c in LANDED_SCHEMA.split(", ")]), landed_root, batch_id)
        newer.unpersist()
    finally:
        catalog.unpersist()


def run_payload_ingest(
    spark: SparkSession,
    folder: str,
    paths: lake.LakePaths,
    landed_root: str,
    checkpoint: str,
    files_per_batch: int = 1000,
    first: int = -(2**63),
    last: int = 2**63 - 1,
) -> DataFrame:
    """Land every fetch file now in ``folder`` and return the landed slices (newest version).

    Fetches of every season are landed unless ``first`` or ``last`` bounds them.
    """
    stream = fetches_stream(spark, folder, files_per_batch)
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: land_batch(batch, batch_id, paths, landed_root, first, last))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    landed = latest_version(spark, landed_root, schema=LANDED_SCHEMA)
    if landed is None:
        landed = spark.createDataFrame([], LANDED_SCHEMA)
    return landed.select("endpoint", "slice_key", "fetch_id", "rows_loaded")

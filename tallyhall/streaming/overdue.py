"""Requests that got no response in time, from the request log and the responses as both stream in.

Rows may arrive in any order and any portions, so no watermark could tell when a request's
answer can't come any more. Each micro-batch is instead reduced to one small row per request:
what was logged, the earliest response and the latest time seen. Such rows merge in any order,
also with themselves, so a replayed batch changes nothing, and what is overdue can be read
from them at any moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.streaming.versions import write_version

REQUESTS = "request_id bigint, endpoint string, season bigint, season_type string, requested_at timestamp_ntz"
RESPONSES = "fetch_id bigint, fetched_at timestamp_ntz"
SEEN = (
    "request_id bigint, request struct<requested_at: timestamp_ntz, endpoint: string, season: bigint, season_type: string>, "
    "answered_at timestamp_ntz, seen_at timestamp_ntz"
)


def merged(seen: DataFrame) -> DataFrame:
    """One row per request from any number of partial ones."""
    return seen.groupBy("request_id").agg(
        F.min("request").alias("request"), F.min("answered_at").alias("answered_at"), F.max("seen_at").alias("seen_at")
    )


def overdue(seen: DataFrame, hours: int = 24) -> DataFrame:
    """Requests without a response within ``hours`` whose time was up at the latest moment seen, one row each."""
    latest = F.lit(seen.agg(F.max("seen_at")).first()[0]).cast("timestamp_ntz")
    due = F.col("request.requested_at") + F.make_interval(hours=F.lit(hours))
    asked = merged(seen).where("request is not null").select("request_id", "request.*", "answered_at", due.cast("timestamp_ntz").alias("due_at"))
    late = F.col("answered_at").isNull() | (F.col("answered_at") > F.col("due_at"))
    return asked.where(late & (F.col("due_at") <= latest)).select("request_id", "endpoint", "season", "season_type", "requested_at", "due_at")


def run_overdue_requests(
    spark: SparkSession, requests: str, responses: str, output: str, checkpoint: str, hours: int = 24, files_per_batch: int = 1000
) -> DataFrame:
    """Take in every file now in the two folders, resuming from ``checkpoint``, and return what is overdue.

    A response that comes after its request was due doesn't take it back.
    """

    def stream(folder: str, schema: str) -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)

    request = F.struct("requested_at", "endpoint", "season", "season_type")
    never = F.lit(None).cast("timestamp_ntz")
    asked = stream(requests, REQUESTS).select("request_id", request.alias("request"), never.alias("answered_at"), F.col("requested_at").alias("seen_at"))
    answered = stream(responses, RESPONSES).select(
        F.col("fetch_id").alias("request_id"), F.lit(None).cast(asked.schema["request"].dataType).alias("request"),
        F.col("fetched_at").alias("answered_at"), F.col("fetched_at").alias("seen_at"),
    )
    query = (
        asked.unionByName(answered)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_version(merged(batch), output, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return overdue(spark.read.schema(SEEN).parquet(output), hours)

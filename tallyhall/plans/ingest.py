"""From requests to landed lake slices in one call, repeating the requests that fail.

Requests are sent in rounds. Every response of a round is stored before the next begins, and
a round holds only the requests that no well-formed response has answered yet. One that
keeps failing therefore costs its own attempts and holds up no other.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions.seasons import slice_key
from tallyhall.plans.lake import ENDPOINTS, LakePaths, endpoint_requests, refresh_lake
from tallyhall.sources.payloads import MALFORMED, USABLE, classify_payloads
from tallyhall.sources.requests import Fetch, fetch_requests
from tallyhall.sources.tables import PAYLOAD_SCHEMA

log = logging.getLogger(__name__)

#: Turns a table of requests, with ``attempt`` from 1, into at most one response for each.
Send = Callable[[DataFrame], DataFrame]

_COLUMNS = PAYLOAD_SCHEMA.fieldNames()
_STORED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PAYLOAD_SCHEMA) + ", status string, attempt int"


def calling(fetch: Fetch, concurrency: int) -> Send:
    """Send requests by calling ``fetch`` on the executors, ``concurrency`` at a time."""
    return lambda requests: fetch_requests(requests, fetch, concurrency, attempts=1)


def send_in_rounds(requests: DataFrame, send: Send, responses: str, retries: int = 3, pause: float = 60.0) -> DataFrame:
    """Send every request, repeat up to ``retries`` times those without a well-formed response, and store all responses.

    They are stored under ``responses`` in a folder of this run, malformed ones and errors
    included; folders of earlier runs stay. ``requests`` has a ``slice_key`` besides the columns
    of ``season_requests``. Returns this run's responses with ``attempt`` and ``status``. Rounds are ``pause`` seconds apart.
    """
    spark = requests.sparkSession
    run = f"{responses.rstrip('/')}/run={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    waiting = requests
    for attempt in range(1, retries + 2):
        answers = classify_payloads(send(waiting.withColumn("attempt", F.lit(attempt))).select(*_COLUMNS))
        answers.select(*_COLUMNS, "status").write.parquet(f"{run}/attempt={attempt}")
        stored = spark.read.schema(_STORED).parquet(run)
        waiting = requests.join(_well_formed(stored), "slice_key", "left_anti")
        left = waiting.count()
        log.info("attempt %d: %d requests still without a well-formed response", attempt, left)
        if not left:
            break
        if attempt <= retries:
            time.sleep(pause)
    return stored


def _well_formed(stored: DataFrame) -> DataFrame:
    keyed = stored.where(F.col("status") != MALFORMED)
    return keyed.select(slice_key("endpoint", "season", "season_type").alias("slice_key"), "attempt", "status", "fetch_id")


def ingest(
    spark: SparkSession,
    send: Send,
    paths: LakePaths,
    responses: str,
    first: int,
    last: int,
    endpoints: Sequence[str] = tuple(ENDPOINTS),
    retries: int = 3,
    pause: float = 60.0,
) -> DataFrame:
    """Request every slice of ``endpoints`` in the seasons ``first`` to ``last`` and land what comes back.

    Returns one row per request: ``endpoint``, ``season``, ``season_type``, the ``attempts``
    it took, its ``outcome`` ('landed', 'empty' for a well-formed response without rows, or
    'failed' after the last attempt), the ``fetch_id`` of the well-formed response and
    ``rows_loaded``, read back from the lake. Only landed slices are replaced. Malformed
    responses of this run go to the quarantine folder, if ``paths`` names one.
    """
    requests = endpoint_requests(spark, endpoints, first, last)
    requests = requests.withColumn("slice_key", slice_key("endpoint", "season", "season_type"))
    stored = send_in_rounds(requests, send, responses, retries, pause)
    counts = refresh_lake(spark, stored, paths, True, endpoints, first, last).select("slice_key", "rows_loaded")
    status = F.col("status")
    return requests.join(_well_formed(stored), "slice_key", "left").join(counts, "slice_key", "left").select(
        "endpoint",
        "season",
        "season_type",
        F.coalesce("attempt", F.lit(retries + 1)).alias("attempts"),
        F.when(status == USABLE, "landed").when(status.isNotNull(), "empty").otherwise("failed").alias("outcome"),
        "fetch_id",
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
    )

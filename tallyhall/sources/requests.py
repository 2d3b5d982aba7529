"""Requests to the statistics API as rows, fetched in parallel on executors.

A request table pairs every season of a range with the endpoint's season types. A
user-supplied fetch function turns one request into a response; it runs inside
``mapInPandas`` tasks, so the number of concurrent calls is the number of partitions the
requests are spread over. Responses come back as rows shaped like the stored fetch table
(``fetch_id, endpoint, season, season_type, fetched_at, http_status, payload``), so the
same classification, choice and landing steps apply to live fetches and stored ones.

A fetch is a side effect: Spark reruns it when a task is retried or an action is
repeated. Write the fetched rows to storage once (``land_fetches``) and run every later
step on the stored copy.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions.seasons import SEASON_TYPES, season_label, season_type_slug
from tallyhall.sources.tables import PAYLOAD_SCHEMA


@dataclass(frozen=True)
class Response:
    http_status: int
    payload: str
    fetch_id: int | None = None


# A fetch function receives (endpoint, formatted season such as '2024-25', season type label
# such as 'Regular Season' or None) and returns the response.
Fetch = Callable[[str, str, "str | None"], Response]


def season_requests(
    spark: SparkSession, endpoint_types: dict[str, bool], first: int, last: int
) -> DataFrame:
    """One request per endpoint, season in ``first..last`` and season type (if the endpoint has types).

    ``endpoint_types`` maps an endpoint name to whether it is requested per season type.
    The table has at most (seasons x 2) rows per endpoint; it is built from ``spark.range``.
    """
    seasons = spark.range(first, last + 1).select(F.col("id").alias("season"))
    labels = F.array(*[F.lit(label) for label in SEASON_TYPES])
    parts = []
    for name, typed in endpoint_types.items():
        base = seasons.withColumn("endpoint", F.lit(name))
        if typed:
            base = base.withColumn("season_type_label", F.explode(labels))
        else:
            base = base.withColumn("season_type_label", F.lit(None).cast("string"))
        parts.append(base)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "endpoint",
        "season",
        season_label("season").alias("formatted_season"),
        "season_type_label",
        season_type_slug("season_type_label").alias("season_type"),
    )


def fetch_requests(requests: DataFrame, fetch: Fetch, concurrency: int, attempts: int = 3) -> DataFrame:
    """Run ``fetch`` for every request on executors, ``concurrency`` requests at a time.

    ``fetch_id`` is a hash of the request and of this run, so a retried task gives the same
    ids and another day's run gives others; ``fetched_at`` is the time of the answer in UTC.
    A request that raises is tried ``attempts`` times and then stored with status 0 and
    the error's text, which later steps class as malformed. ``fetch`` is shipped to the executors with the job: pass a closure,
    or a function of a module that is installed on them.
    """
    numbered = requests.withColumn(
        "fetch_id",
        F.xxhash64(F.lit(uuid.uuid4().hex), "endpoint", "season", "season_type").bitwiseAND(F.lit(2**63 - 1)),
    )

    def answer(r) -> Response:
        for attempt in range(1, attempts + 1):
            try:
                return fetch(r.endpoint, r.formatted_season, r.season_type_label)
            except Exception as error:
                failure = Response(0, f"{type(error).__name__}: {error}")
                if attempt < attempts:
                    time.sleep(attempt)
        return failure

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                response = answer(r)
                rows.append(
                    (
                        int(r.fetch_id), r.endpoint, int(r.season), r.season_type,
                        dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), int(response.http_status), response.payload,
                    )
                )
            yield pd.DataFrame(rows, columns=[f.name for f in PAYLOAD_SCHEMA.fields])

    return numbered.repartition(concurrency).mapInPandas(call, PAYLOAD_SCHEMA)


def land_fetches(fetched: DataFrame, path: str) -> DataFrame:
    """Store fetched responses once, appending to the fetch table, and return the stored rows."""
    fetched.write.mode("append").parquet(path)
    return fetched.sparkSession.read.schema(PAYLOAD_SCHEMA).parquet(path)

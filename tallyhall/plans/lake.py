"""The basketball statistics lake: land API responses as partitioned slices and count them.

Each endpoint's lake table is partitioned by its slice keys: ``season`` and
``season_type`` for the two game-log endpoints, ``season`` alone for the player index.
A refresh takes, for every slice in its season range, the latest usable fetch (latest
``fetched_at``, ties to the larger ``fetch_id``), decodes its first result set into the
lake's columns by header name, and replaces exactly those slices. Slices whose fetches
are all empty or malformed keep their old rows; malformed fetches are written aside
with their payload text so that none passes for an empty slice.

Requests are rows and fetches are rows: classification, choice and decoding are
distributed DataFrame steps. The only driver-side loop is over the three endpoint
specs, and the only broadcast is the table of chosen fetches, which holds at most one
row per slice (seasons in range x season types).
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhall.functions.seasons import slice_key
from tallyhall.sources.lake import path_exists, read_lake_table, replace_partitions, rows_per_partition
from tallyhall.sources.requests import season_requests
from tallyhall.sources.payloads import (
    EMPTY,
    MALFORMED,
    USABLE,
    classify_payloads,
    decode_first_result_set,
    one_copy_per_fetch,
)
from tallyhall.sources.tables import TableFolder

log = logging.getLogger(__name__)

L, S, D, TS = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampNTZType()


def _schema(cols: Sequence[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class Endpoint:
    """One API endpoint: its slice keys, the columns its responses decode to, and its lake table."""

    name: str
    keys: tuple[str, ...]
    payload_columns: tuple[tuple[str, T.DataType], ...]
    lake_columns: tuple[tuple[str, T.DataType], ...]
    table: str
    season_types: tuple[str, ...] = field(default=())

    @property
    def payload_schema(self) -> dict[str, T.DataType]:
        return dict(self.payload_columns)

    @property
    def lake_schema(self) -> T.StructType:
        key_types = [("season", L), ("season_type", S)][: len(self.keys)]
        return _schema([*self.lake_columns, *key_types])


PLAYER_GAME_LOGS = Endpoint(
    name="playergamelogs",
    keys=("season", "season_type"),
    payload_columns=(
        ("SEASON_YEAR", S), ("PLAYER_ID", L), ("PLAYER_NAME", S), ("TEAM_ID", L), ("TEAM_ABBREVIATION", S),
        ("GAME_ID", S), ("GAME_DATE", TS), ("MATCHUP", S), ("WL", S), ("MIN", D), ("FGM", L), ("FGA", L),
        ("FG_PCT", D), ("FG3M", L), ("FG3A", L), ("REB", L), ("AST", L), ("PTS", L),
    ),
    lake_columns=(
        ("SEASON_YEAR", S), ("PLAYER_ID", L), ("PLAYER_NAME", S), ("TEAM_ID", L), ("TEAM_ABBREVIATION", S),
        ("GAME_ID", S), ("GAME_DATE", TS), ("MATCHUP", S), ("WL", S), ("MIN", D), ("FGM", L), ("FGA", L),
        ("FG_PCT", D), ("FG3M", L), ("FG3A", L), ("FTM", L), ("FTA", L), ("OREB", L), ("REB", L), ("AST", L),
        ("STL", L), ("BLK", L), ("TOV", L), ("PF", L), ("PTS", L), ("PLUS_MINUS", D),
    ),
    table="player_game_logs",
    season_types=("regular_season", "playoffs"),
)

TEAM_GAME_LOGS = Endpoint(
    name="teamgamelogs",
    keys=("season", "season_type"),
    payload_columns=(
        ("SEASON_YEAR", S), ("TEAM_ID", L), ("TEAM_ABBREVIATION", S), ("TEAM_NAME", S), ("GAME_ID", S),
        ("GAME_DATE", TS), ("MATCHUP", S), ("WL", S), ("PTS", L), ("FG_PCT", D), ("FG3M", L), ("PLUS_MINUS", D),
    ),
    lake_columns=(
        ("SEASON_YEAR", S), ("TEAM_ID", L), ("TEAM_ABBREVIATION", S), ("TEAM_NAME", S), ("GAME_ID", S),
        ("GAME_DATE", TS), ("MATCHUP", S), ("WL", S), ("MIN", D), ("FGM", L), ("FGA", L), ("FG_PCT", D),
        ("FG3M", L), ("FG3A", L), ("FG3_PCT", D), ("FTM", L), ("FTA", L), ("REB", L), ("AST", L), ("PTS", L),
        ("PLUS_MINUS", D),
    ),
    table="team_game_logs",
    season_types=("regular_season", "playoffs"),
)

PLAYER_INDEX = Endpoint(
    name="playerindex",
    keys=("season",),
    payload_columns=(
        ("PERSON_ID", L), ("PLAYER_LAST_NAME", S), ("PLAYER_FIRST_NAME", S), ("TEAM_ID", L),
        ("TEAM_ABBREVIATION", S), ("POSITION", S), ("HEIGHT", S), ("WEIGHT", S), ("COUNTRY", S),
        ("DRAFT_YEAR", L), ("FROM_YEAR", S), ("TO_YEAR", S),
    ),
    lake_columns=(
        ("PERSON_ID", L), ("PLAYER_LAST_NAME", S), ("PLAYER_FIRST_NAME", S), ("PLAYER_SLUG", S), ("TEAM_ID", L),
        ("TEAM_ABBREVIATION", S), ("JERSEY_NUMBER", S), ("POSITION", S), ("HEIGHT", S), ("WEIGHT", S),
        ("COLLEGE", S), ("COUNTRY", S), ("DRAFT_YEAR", L), ("DRAFT_ROUND", L), ("DRAFT_NUMBER", L),
        ("FROM_YEAR", S), ("TO_YEAR", S),
    ),
    table="player_index",
)

ENDPOINTS = {e.name: e for e in (PLAYER_GAME_LOGS, TEAM_GAME_LOGS, PLAYER_INDEX)}

FIRST_SEASON, CURRENT_SEASON = 1946, 2024


def endpoint(name: str) -> Endpoint:
    """The spec of a known endpoint; an unknown name is a ``ValueError``."""
    if name not in ENDPOINTS:
        raise ValueError(f"unknown endpoint {name!r}; known endpoints: {sorted(ENDPOINTS)}")
    return ENDPOINTS[name]


def endpoint_requests(spark: SparkSession, names: Sequence[str], first: int, last: int) -> DataFrame:
    """API requests for known endpoints over a season range; an unknown name is a ``ValueError``."""
    specs = [endpoint(n) for n in names]
    return season_requests(spark, {s.name: "season_type" in s.keys for s in specs}, first, last)


def season_range(full_refresh: bool = False, first: int = FIRST_SEASON, current: int = CURRENT_SEASON) -> tuple[int, int]:
    """Every season from ``first`` for a full refresh, otherwise the current season only."""
    return (first, current) if full_refresh else (current, current)


# ---------------------------------------------------------------- fetch catalog


def _slice_season_type(df: DataFrame) -> DataFrame:
    """Endpoints keyed by season alone carry no season type."""
    keyed = F.col("endpoint").isin([e.name for e in ENDPOINTS.values() if "season_type" in e.keys])
    return df.withColumn("season_type", F.when(keyed, F.col("season_type")))


def fetch_catalog(payloads: DataFrame) -> DataFrame:
    """One row per distinct ``fetch_id``: the fetch's keys, status, reason, header list and row count.

    Rows stored twice under one ``fetch_id`` are copies, so the de-duplication shuffles
    only these small columns; the payload text is kept only for malformed fetches, which
    are written aside for inspection.
    """
    c = classify_payloads(_slice_season_type(payloads)).select(
        "fetch_id", "endpoint", "season", "season_type", "fetched_at", "http_status", "status", "reason", "headers", "n_rows",
        F.when(F.col("status") == MALFORMED, F.col("payload")).alias("bad_payload"),
    )
    return c.dropDuplicates(["fetch_id"])


def chosen_fetches(catalog: DataFrame, endpoints: Iterable[str], first: int, last: int) -> DataFrame:
    """Per slice in the season range: the latest usable fetch, its row count and the number of usable fetches."""
    usable = catalog.where(
        (F.col("status") == USABLE) & F.col("endpoint").isin(list(endpoints)) & F.col("season").between(first, last)
    )
    best = usable.groupBy("endpoint", "season", "season_type").agg(
        F.max(F.struct("fetched_at", "fetch_id", "n_rows")).alias("c"), F.count(F.lit(1)).alias("fetches")
    )
    return best.select(
        "endpoint",
        "season",
        "season_type",
        F.col("c.fetch_id").alias("fetch_id"),
        F.col("c.fetched_at").alias("fetched_at"),
        F.col("c.n_rows").alias("rows"),
        "fetches",
        slice_key("endpoint", "season", "season_type").alias("slice_key"),
    )


def decoded_fetches(payloads: DataFrame, fetch_ids: DataFrame, spec: Endpoint, columns: dict[str, T.DataType]) -> DataFrame:
    """Rows of the first result set of the given usable fetches of one endpoint.

    ``fetch_ids`` is broadcast: it is either the chosen fetches (one per slice) or a
    catalog subset whose size the caller bounds.
    """
    mine = one_copy_per_fetch(payloads.where(F.col("endpoint") == spec.name))
    picked = mine.join(F.broadcast(fetch_ids.select("fetch_id").distinct()), "fetch_id", "left_semi")
    classified = classify_payloads(_slice_season_type(picked)).where(F.col("status") == USABLE)
    return decode_first_result_set(classified, columns, ["fetch_id", *spec.keys])


def usable_rows(payloads: DataFrame, spec: Endpoint) -> DataFrame:
    """Decoded rows of every usable fetch of one endpoint (not only the latest), with ``fetch_id``."""
    mine = _slice_season_type(one_copy_per_fetch(payloads.where(F.col("endpoint") == spec.name)))
    classified = classify_payloads(mine).where(F.col("status") == USABLE)
    return decode_first_result_set(classified, spec.payload_schema, ["fetch_id", *spec.keys])


def lake_rows(decoded: DataFrame, spec: Endpoint) -> DataFrame:
    """Decoded rows placed into the lake's columns by name; columns the payload lacks are NULL."""
    have = set(decoded.columns)
    return decoded.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in spec.lake_schema.fields
        ]
    )


# ---------------------------------------------------------------- loading


@dataclass
class LakePaths:
    """Where a refresh writes: the lake tables, quarantined fetches and the progress record."""

    lake_root: str
    quarantine: str | None = None
    progress: str | None = None

    def table(self, spec: Endpoint) -> str:
        return f"{self.lake_root.rstrip('/')}/{spec.name}"


LOAD_COUNT_SCHEMA = "endpoint string, slice_key string, fetch_id bigint, rows_loaded bigint"


def quarantine_fetches(catalog: DataFrame, path: str) -> None:
    """Write every malformed fetch of a catalog once, with its reason and payload text, replacing earlier output."""
    catalog.where(F.col("status") == MALFORMED).select(
        "fetch_id", "endpoint", "season", "season_type", "fetched_at", "http_status", "reason",
        F.col("bad_payload").alias("payload"),
    ).write.mode("overwrite").parquet(path)


def _progress_matches(spark: SparkSession, progress_path: str, chosen: DataFrame) -> bool:
    if not path_exists(spark, f"{progress_path}/_SUCCESS"):
        return False
    done = spark.read.schema(LOAD_COUNT_SCHEMA).parquet(progress_path).select("slice_key", "fetch_id")
    want = chosen.select("slice_key", "fetch_id")
    return done.exceptAll(want).isEmpty() and want.exceptAll(done).isEmpty()


def _rows_in_lake(spark: SparkSession, chosen: DataFrame, spec: Endpoint, paths: LakePaths) -> DataFrame:
    """Row count of each chosen slice as the lake holds it now."""
    table = read_lake_table(spark, paths.table(spec), spec.lake_schema)
    counted = rows_per_partition(table, spec.keys, only=chosen.select(*spec.keys)).select(
        *[F.col(k).alias(f"_lake_{k}") for k in spec.keys], F.col("rows").alias("rows_loaded")
    )
    keys_match = [F.col(f"_lake_{k}").eqNullSafe(F.col(k)) for k in spec.keys]
    return chosen.join(counted, keys_match).select("endpoint", "slice_key", "fetch_id", "rows_loaded")


def load_endpoint(
    spark: SparkSession, payloads: DataFrame, spec: Endpoint, paths: LakePaths, first: int, last: int,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Write and count every slice of one endpoint that has a usable fetch in the season range.

    Returns ``(endpoint, slice_key, fetch_id, rows_loaded)``, with counts read back from
    the lake. With a progress folder, a completed endpoint is recorded; a restart skips the
    write if its chosen fetches equal the record and the lake still holds the recorded rows.
    """
    catalog = catalog if catalog is not None else fetch_catalog(payloads.where(F.col("endpoint") == spec.name))
    chosen = chosen_fetches(catalog, [spec.name], first, last)
    progress_path = f"{paths.progress.rstrip('/')}/{spec.name}" if paths.progress else None
    if progress_path and _progress_matches(spark, progress_path, chosen):
        recorded = spark.read.schema(LOAD_COUNT_SCHEMA).parquet(progress_path)
        if path_exists(spark, paths.table(spec)) and recorded.exceptAll(_rows_in_lake(spark, chosen, spec, paths)).isEmpty():
            log.info("endpoint %s already loaded for these fetches; skipping its write", spec.name)
            return recorded
    decoded = decoded_fetches(payloads, chosen, spec, dict(spec.lake_columns))
    replace_partitions(lake_rows(decoded, spec), paths.table(spec), spec.keys)
    loaded = _rows_in_lake(spark, chosen, spec, paths)
    if progress_path:
        loaded.write.mode("overwrite").parquet(progress_path)
        loaded = spark.read.schema(LOAD_COUNT_SCHEMA).parquet(progress_path)
    return loaded


def refresh_lake(
    spark: SparkSession,
    payloads: DataFrame,
    paths: LakePaths,
    full_refresh: bool = False,
    endpoints: Sequence[str] = tuple(ENDPOINTS),
    first_season: int = FIRST_SEASON,
    current_season: int = CURRENT_SEASON,
) -> DataFrame:
    """Land the latest usable fetch of every slice of the chosen seasons and count rows per slice.

    The default is the current season; ``full_refresh`` covers every season from
    ``first_season``. Endpoint names are checked before anything is read or written.
    Returns ``(endpoint, slice_key, rows_loaded)`` and logs the total per endpoint.
    """
    specs = [endpoint(n) for n in endpoints]
    first, last = season_range(full_refresh, first_season, current_season)
    in_range = payloads.where(F.col("season").between(first, last))
    catalog = fetch_catalog(in_range.where(F.col("endpoint").isin([s.name for s in specs])))
    staged = None
    if paths.progress:
        # The catalog is read by the quarantine and by every endpoint: write it once, which
        # also cuts the lineage back to the payload parsing.
        catalog_path = f"{paths.progress.rstrip('/')}/_catalog"
        catalog.write.mode("overwrite").parquet(catalog_path)
        catalog = spark.read.schema(catalog.schema).parquet(catalog_path)
    else:
        staged = catalog = catalog.persist()
    if paths.quarantine:
        quarantine_fetches(catalog, paths.quarantine)
    # The endpoints write separate tables and progress records, so their loads are
    # submitted as concurrent Spark jobs; the cluster's scheduler shares the executors.
    with ThreadPoolExecutor(max_workers=max(1, len(specs))) as pool:
        results = list(pool.map(lambda s: load_endpoint(spark, in_range, s, paths, first, last, catalog), specs))
    loaded = results[0]
    for r in results[1:]:
        loaded = loaded.unionByName(r)
    counts = loaded.select("endpoint", "slice_key", "rows_loaded")
    for row in endpoint_totals(counts, [s.name for s in specs]).collect():
        log.info("endpoint %s: %d rows loaded", row["endpoint"], row["total_rows_loaded"])
    if staged is not None:
        counts = counts.persist()
        counts.count()
        staged.unpersist()
    return counts


def endpoint_totals(counts: DataFrame, endpoints: Sequence[str]) -> DataFrame:
    """Rows loaded per endpoint, 0 for an endpoint that loaded nothing."""
    spark = counts.sparkSession
    names = spark.createDataFrame([(n,) for n in endpoints], "endpoint string")
    sums = counts.groupBy("endpoint").agg(F.sum("rows_loaded").alias("total"))
    return names.join(sums, "endpoint", "left").select(
        "endpoint", F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total_rows_loaded")
    )


# ---------------------------------------------------------------- read-only jobs over a table folder


def latest_fetch_per_slice(spark: SparkSession, root: str) -> DataFrame:
    catalog = fetch_catalog(TableFolder(spark, root).payloads())
    chosen = chosen_fetches(catalog, list(ENDPOINTS), -(10**9), 10**9)
    return chosen.select("endpoint", "season", "season_type", "fetch_id", "fetched_at", "rows", "fetches")


def empty_slice_fetches(spark: SparkSession, root: str) -> DataFrame:
    catalog = fetch_catalog(TableFolder(spark, root).payloads())
    return catalog.where(F.col("status") == EMPTY).select("fetch_id", "endpoint", "season", "season_type", "fetched_at")


def write_quarantine(spark: SparkSession, payloads: DataFrame, path: str) -> DataFrame:
    """Write every malformed fetch aside with its reason and payload text; return the listing read back."""
    quarantine_fetches(fetch_catalog(payloads), path)
    stored = spark.read.parquet(path)
    return stored.select("fetch_id", "endpoint", "season", "season_type", "fetched_at", "reason")


def quarantine_bad_payloads(spark: SparkSession, root: str) -> DataFrame:
    catalog = fetch_catalog(TableFolder(spark, root).payloads())
    return catalog.where(F.col("status") == MALFORMED).select(
        "fetch_id", "endpoint", "season", "season_type", "fetched_at", "reason"
    )


def payload_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Header lists of each endpoint's well-formed responses, with the seasons they cover."""
    catalog = fetch_catalog(TableFolder(spark, root).payloads())
    ok = catalog.where(F.col("status").isin(USABLE, EMPTY))
    return ok.groupBy("endpoint", "headers").agg(
        F.count(F.lit(1)).alias("fetches"), F.min("season").alias("first_season"), F.max("season").alias("last_season")
    )


def decode_player_game_logs(spark: SparkSession, root: str) -> DataFrame:
    return usable_rows(TableFolder(spark, root).payloads(), PLAYER_GAME_LOGS)


def decode_team_game_logs(spark: SparkSession, root: str) -> DataFrame:
    return usable_rows(TableFolder(spark, root).payloads(), TEAM_GAME_LOGS)


def decode_player_index(spark: SparkSession, root: str) -> DataFrame:
    return usable_rows(TableFolder(spark, root).payloads(), PLAYER_INDEX)


def slice_counts(lake: DataFrame, spec: Endpoint) -> DataFrame:
    """Rows per slice of one lake table, repeats included."""
    counted = lake.groupBy(*spec.keys).agg(F.count(F.lit(1)).alias("rows"))
    st = F.col("season_type") if "season_type" in spec.keys else None
    return counted.select(F.lit(spec.name).alias("endpoint"), slice_key(F.lit(spec.name), "season", st).alias("slice_key"), "rows")


def rows_per_slice(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every slice present in the three lake tables."""
    t = TableFolder(spark, root)
    parts = [slice_counts(t.read(spec.table), spec) for spec in ENDPOINTS.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def slice_coverage(spark: SparkSession, root: str, first: int = FIRST_SEASON, last: int = CURRENT_SEASON) -> DataFrame:
    """Every slice of the full refresh range: its fetches by status, its lake rows, and what a refresh does.

    ``action`` is 'replace' when a usable fetch exists, 'keep' when the lake has rows but
    no usable fetch, and 'missing' when there is neither.
    """
    t = TableFolder(spark, root)
    requests = endpoint_requests(spark, list(ENDPOINTS), first, last).select(
        "endpoint", "season", "season_type", slice_key("endpoint", "season", "season_type").alias("slice_key")
    )
    catalog = fetch_catalog(t.payloads()).where(F.col("season").between(first, last))
    by_status = catalog.groupBy("endpoint", "season", "season_type").agg(
        *[F.count(F.when(F.col("status") == s, 1)).alias(f"{s}_fetches") for s in (USABLE, EMPTY, MALFORMED)]
    )
    lake_rows = rows_per_slice(spark, root).select("slice_key", F.col("rows").alias("lake_rows"))
    keys = ["endpoint", "season", "season_type"]
    joined = requests.join(
        by_status, [requests[k].eqNullSafe(by_status[k]) for k in keys], "left"
    ).select(requests["*"], *[F.coalesce(by_status[f"{s}_fetches"], F.lit(0)).alias(f"{s}_fetches") for s in (USABLE, EMPTY, MALFORMED)])
    out = joined.join(lake_rows, "slice_key", "left").withColumn("lake_rows", F.coalesce("lake_rows", F.lit(0)).cast("bigint"))
    action = F.when(F.col("usable_fetches") > 0, "replace").when(F.col("lake_rows") > 0, "keep").otherwise("missing")
    return out.select(
        "endpoint", "season", "season_type", "slice_key", "usable_fetches", "empty_fetches", "malformed_fetches",
        "lake_rows", action.alias("action"),
    )

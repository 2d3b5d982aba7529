"""Declared schemas of the input tables and a reader for a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def text_schema(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


MONEY_COLUMNS = ["worldwide_gross", "domestic_gross", "foreign_gross"]
SNAPSHOT_LINE_COLUMNS = ["release_group", *MONEY_COLUMNS]
SNAPSHOT_SCHEMA = text_schema(*SNAPSHOT_LINE_COLUMNS, "source_file")

RATINGS_COLUMNS = ["movie", "rated", "genres"]
MANUAL_ADDS_COLUMNS = ["title", "revenue", "domestic_rev", "foreign_rev", "release_date"]
DRAFT_COLUMNS = ["round", "overall_pick", "name", "movie"]
RULES_COLUMNS = ["type", "value", "multiplier"]

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("season", T.LongType()),
        T.StructField("season_type", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.LongType()),
        T.StructField("payload", T.StringType()),
    ]
)


def read_sheet(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A hand-kept sheet stored as Parquet: the named columns as text, a blank cell as ''."""
    return spark.read.schema(text_schema(*columns)).parquet(path).fillna("")


class TableFolder:
    """Tables stored as one ``<name>.parquet`` each under a root folder or URI."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def ratings(self) -> DataFrame:
        return read_sheet(self.spark, self.path("film_ratings"), RATINGS_COLUMNS)

    def manual_adds(self) -> DataFrame:
        return read_sheet(self.spark, self.path("manual_adds"), MANUAL_ADDS_COLUMNS)

    def draft(self) -> DataFrame:
        return read_sheet(self.spark, self.path("draft_board"), DRAFT_COLUMNS)

    def rules(self) -> DataFrame:
        return read_sheet(self.spark, self.path("draft_rules"), RULES_COLUMNS)

    def payloads(self) -> DataFrame:
        return self.read("api_payloads", PAYLOAD_SCHEMA)

    def player_game_logs(self) -> DataFrame:
        return self.read("player_game_logs")

    def team_game_logs(self) -> DataFrame:
        return self.read("team_game_logs")

    def player_index(self) -> DataFrame:
        return self.read("player_index")


def register_views(tables: dict[str, DataFrame]) -> None:
    """Make each DataFrame queryable by name; registering a name again replaces it."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


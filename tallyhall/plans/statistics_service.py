"""Read the statistics API as a Spark data source: ``spark.read.format("statistics_service")``.

A read sends one request per endpoint, season and season type asked for. Its partitions are
groups of requests, so their number is the number of calls that run side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In, InputPartition, LessThan, LessThanOrEqual

from tallyhall.functions.seasons import SEASON_TYPES
from tallyhall.plans.lake import CURRENT_SEASON, endpoint
from tallyhall.sources.requests import Fetch

SCHEMA = (
    "endpoint string, season bigint, season_type string, asked_season string, asked_type string, "
    "fetch_id bigint, http_status bigint, payload string"
)

_COMPARED: dict[type[Filter], Callable[[int, object], bool]] = {
    EqualTo: lambda season, value: season == value,
    In: lambda season, values: season in values,
    GreaterThan: lambda season, value: season > value,
    GreaterThanOrEqual: lambda season, value: season >= value,
    LessThan: lambda season, value: season < value,
    LessThanOrEqual: lambda season, value: season <= value,
}


class Requests(InputPartition):
    """Requests that one task sends: endpoint, season and the label of its season type."""

    def __init__(self, asked: list[tuple[str, int, str | None]]):
        self.asked = asked


class ServiceReader(DataSourceReader):
    def __init__(self, fetch: Fetch, endpoints: list[str], seasons: range, at_once: int):
        self.fetch, self.endpoints, self.seasons, self.at_once = fetch, endpoints, list(seasons), at_once

    def partitions(self) -> list[Requests]:
        kinds = [(name, label) for name in self.endpoints for label in (SEASON_TYPES if endpoint(name).season_types else (None,))]
        asked = [(name, season, label) for season in self.seasons for name, label in kinds]
        return [Requests(asked[i :: self.at_once]) for i in range(min(self.at_once, len(asked)))] or [Requests([])]

    def read(self, partition: Requests) -> Iterator[tuple]:
        for name, season, label in partition.asked:
            text = f"{season}-{(season + 1) % 100:02d}"
            response = self.fetch(name, text, label)
            slug = label.lower().replace(" ", "_") if label else None
            answer = (response.fetch_id, response.http_status, response.payload) if response else (None, None, None)
            yield name, season, slug, text, label, *answer


class SeasonFilteringReader(ServiceReader):
    """Sends no request for seasons that a filter rules out."""

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            holds = _COMPARED.get(type(f))
            if holds and f.attribute == ("season",):
                self.seasons = [s for s in self.seasons if holds(s, f.value)]
            yield f  # Spark applies every filter to the rows as well


def register_service(spark: SparkSession, fetch: Fetch, name: str = "statistics_service") -> None:
    """Make the service that ``fetch`` asks readable as ``spark.read.format(name)``.

    Options of a read: ``endpoints`` (separated by commas; an unknown one is a ValueError),
    ``first`` and ``last`` season (the current one by default) and ``at_once``, the number of
    partitions (8). ``fetch`` may answer with None, which leaves the response's columns NULL.

    Filters on ``season`` also save requests if ``spark.sql.python.filterPushdown.enabled``
    is set when the service is registered. Each action on a read sends its requests again, so
    store the rows before using them twice.
    """
    pushed = str(spark.conf.get("spark.sql.python.filterPushdown.enabled", "false")).lower() == "true"

    class Service(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            for asked in self._endpoints():
                endpoint(asked)
            return SCHEMA

        def _endpoints(self) -> list[str]:
            return [e.strip() for e in self.options["endpoints"].split(",")]

        def reader(self, schema) -> DataSourceReader:
            seasons = range(int(self.options.get("first", CURRENT_SEASON)), int(self.options.get("last", CURRENT_SEASON)) + 1)
            kind = SeasonFilteringReader if pushed else ServiceReader
            return kind(fetch, self._endpoints(), seasons, int(self.options.get("at_once", 8)))

    spark.dataSource.register(Service)

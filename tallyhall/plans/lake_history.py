"""The lake's past: every version of a landed row with the time it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhall.operators.latest import numbered_in_time
from tallyhall.plans import lake
from tallyhall.sources.payloads import USABLE
from tallyhall.sources.scratch import staged
from tallyhall.sources.tables import TableFolder


def row_versions(payloads: DataFrame, spec: lake.Endpoint) -> DataFrame:
    """Each distinct row of an endpoint's slices with the periods in which its slice held it.

    A usable fetch is its slice's content until the slice's next one; of fetches of the same
    time, the one with the largest id counts. A row holds from ``valid_from`` until just
    before ``valid_to``, which is NULL for rows that still hold. A row that vanishes and
    returns has several periods. Rows with ``valid_from <= t`` and ``valid_to`` NULL or
    later than ``t`` are the lake as it stood at ``t``.

    Refetches mostly repeat the rows before them. So the fetches of a slice are numbered,
    and each row notes in one 64-bit mask which of 64 successive fetches hold it: repeats
    collapse before they are shuffled.
    """
    usable = lake.fetch_catalog(payloads.where(F.col("endpoint") == spec.name)).where(F.col("status") == USABLE)
    counted = usable.groupBy(*spec.keys, "fetched_at").agg(F.max("fetch_id").alias("fetch_id"))
    fetches = staged(numbered_in_time(counted, spec.keys, "fetched_at"), "fetches")

    row = [*spec.keys, *spec.payload_schema]
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("place") % 64).cast("int"))
    masks = (
        lake.usable_rows(payloads, spec)
        .join(fetches.select("fetch_id", "place"), "fetch_id")
        .groupBy(*row, F.floor(F.col("place") / 64).alias("part"))
        .agg(F.bit_or(bit).alias("held"))
    )

    # A period starts at a fetch whose predecessor lacks the row and ends at one whose successor does.
    by_part = Window.partitionBy(*row).orderBy("part")
    held, none = F.col("held"), F.lit(0).cast("bigint")
    before = F.when(F.lag("part").over(by_part) == F.col("part") - 1, F.shiftrightunsigned(F.lag("held").over(by_part), 63))
    after = F.when(F.lead("part").over(by_part) == F.col("part") + 1, F.shiftleft(F.lead("held").over(by_part), 63))
    edges = masks.select(
        *row, "part",
        held.bitwiseAND(F.bitwise_not(F.shiftleft(held, 1).bitwiseOR(F.coalesce(before, none)))).alias("starts"),
        held.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(held, 1).bitwiseOR(F.coalesce(after, none)))).alias("ends"),
    )
    edge = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit(F.col("starts").bitwiseOR(F.col("ends")), i) == 1)
    times = fetches.select(F.struct(*spec.keys, "place").alias("fetch"), F.col("fetched_at").alias("valid_from"), "until")
    timed = (
        edges.select("*", F.explode(edge).alias("i"))
        .withColumn("fetch", F.struct(*spec.keys, (F.col("part") * 64 + F.col("i")).alias("place")))
        .join(times, "fetch")
    )
    by_time = Window.partitionBy(*row).orderBy("valid_from")
    valid_to = F.when(F.getbit("ends", F.col("i")) == 1, F.col("until")).otherwise(F.lead("until").over(by_time))
    return timed.withColumn("valid_to", valid_to).where(F.getbit("starts", F.col("i")) == 1).select(*row, "valid_from", "valid_to")


def player_game_log_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every player game log row."""
    return row_versions(TableFolder(spark, root).payloads(), lake.PLAYER_GAME_LOGS)

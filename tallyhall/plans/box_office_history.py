"""How standings, charts and single films developed over time.

All jobs start from one row per title, release year and scrape day, or from the league's
report, so their windows hold days or weeks of one title, never lines of the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhall.functions.casts import parse_int_text
from tallyhall.operators.latest import max_row
from tallyhall.plans import box_office as bo
from tallyhall.plans.box_office_stats import daily_revenue, ordered_sum
from tallyhall.sources.tables import TableFolder


def standings_by_day(report: DataFrame) -> DataFrame:
    """League table for every day that the report has: titles, points and dense rank of each drafter.

    A title counts with its latest row up to that day; of several rows of one date, the one
    with the largest revenue, then multiplier. Rows without a date count as older than
    every day. A drafter without any title yet stands at 0 points.
    """
    named = report.where(F.col("name").isNotNull()).withColumn("day", F.col("loaded_date").cast("date"))
    rows = max_row(["name", "title", "day"], named, ["loaded_date", "revenue", "multiplier"])
    days = named.select("day").where("day is not null").distinct().withColumn("at", F.row_number().over(Window.orderBy("day")))
    last = days.agg(F.max("at")).scalar()

    # Each row counts from its own day until the day before the title's next row.
    following = F.lead("at").over(Window.partitionBy("name", "title").orderBy("at"))
    spans = (
        rows.join(days, "day", "left")
        .withColumn("at", F.coalesce("at", F.lit(0)))
        .select("name", "best", F.greatest("at", F.lit(1)).alias("first"), (following - 1).alias("until"))
        .withColumn("until", F.coalesce("until", last))
        .where("first <= until")
    )
    points = F.coalesce(F.col("best.revenue"), F.lit(0)).cast("double") * F.col("best.multiplier").cast("double")
    held = (
        spans.select("name", points.alias("points"), F.explode(F.sequence("first", "until")).alias("at"))
        .groupBy("name", "at")
        .agg(F.count(F.lit(1)).alias("titles"), ordered_sum("points").alias("points"))
    )
    names = named.select("name").distinct().withColumn("last", last).where("last is not null")
    table = names.select("name", F.explode(F.sequence(F.lit(1), "last")).alias("at")).join(held, ["name", "at"], "left").join(days, "at")
    return table.select("day", "name", F.coalesce("titles", F.lit(0)).alias("titles"), F.coalesce("points", F.lit(0.0)).alias("points")).withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("day").orderBy(F.col("points").desc())).cast("int")
    )


def standings_history(spark: SparkSession, root: str, year: str = bo.REPORT_YEAR) -> DataFrame:
    """The league table as it stood on every day of one release year."""
    return standings_by_day(bo.draft_report(spark, root, year))


def chart_by_week(daily: DataFrame) -> DataFrame:
    """What each title and release year earned in each week from Monday to Sunday, ranked.

    ``daily`` has one row per ``title``, ``release_year`` and ``loaded_date`` with the gross
    to date as ``revenue``. A week's gross is the rise since the title's previous week on
    the chart, however long ago; it may be negative.
    """
    keys = ["title", "release_year"]
    weekly = max_row([*keys, "week_start"], daily.withColumn("week_start", F.trunc("loaded_date", "week")), ["loaded_date", "revenue"])
    run = Window.partitionBy(*keys).orderBy("week_start")
    total = F.col("best.revenue")
    grossed = weekly.select(
        *keys, "week_start", total.alias("total_gross"), (total - F.coalesce(F.lag(total).over(run), F.lit(0))).alias("week_gross")
    )
    place = Window.partitionBy("week_start").orderBy(F.col("week_gross").desc(), *keys)
    ranked = grossed.withColumn("rank", F.row_number().over(place))
    week_before = F.lag("week_start").over(run) == F.date_sub("week_start", 7)
    return ranked.select(
        "week_start", "rank", *keys, "week_gross", "total_gross",
        F.when(week_before, F.lag("rank").over(run)).alias("prev_rank"), F.row_number().over(run).cast("bigint").alias("weeks"),
    )


def weekly_chart(spark: SparkSession, root: str) -> DataFrame:
    """The weekly box-office chart over the whole archive."""
    return chart_by_week(daily_revenue(bo.clean_snapshots_bigint(spark, root)))


def run_milestones(releases: DataFrame, daily: DataFrame, archive_end: F.Column) -> DataFrame:
    """Each film's gross after 7, 28 and 84 days and its latest gross as a multiple of the first week's.

    ``releases`` lists release dates by ``title``, of which the latest counts; ``daily`` is
    as in ``chart_by_week``, and only the rows of the release date's own year count. A
    milestone that lies behind ``archive_end``, the archive's last scrape date, is NULL.
    """
    dated = releases.groupBy("title").agg(F.max("release_date").alias("release_date")).where("release_date is not null")
    own = daily.join(dated, "title").where(F.col("release_year") == F.year("release_date").cast("string"))
    scrape = F.struct("loaded_date", "revenue")
    milestone = {f"gross_{days}": F.date_add("release_date", days - 1) for days in (7, 28, 84)}
    found = own.groupBy("title", "release_date").agg(
        *[F.max(F.when(F.col("loaded_date").cast("date") <= day, scrape))["revenue"].alias(name) for name, day in milestone.items()],
        F.max(scrape)["revenue"].alias("latest_gross"),
    )
    reached = found.withColumn("end", archive_end).select(
        "title", "release_date", *[F.when(F.col("end") >= day, F.col(name)).alias(name) for name, day in milestone.items()], "latest_gross"
    )
    return reached.withColumn("legs", F.when(F.col("gross_7") != 0, F.col("latest_gross") / F.col("gross_7")))


def release_run_milestones(spark: SparkSession, root: str) -> DataFrame:
    """How far each film with a known release date got, by the whole archive."""
    archive_end = bo.scan_snapshots(spark, root).agg(F.max("scraped_date").cast("date")).scalar()
    releases = TableFolder(spark, root).read("film_releases")
    return run_milestones(releases, daily_revenue(bo.clean_snapshots_bigint(spark, root)), archive_end)


def picks_in_hindsight(draft: DataFrame, rows: DataFrame) -> DataFrame:
    """Each draft pick beside the title that a perfect draft would have taken with it.

    ``rows`` are the report's rows before drafters are attached; a title's gross is that of
    its latest row, of one date the largest. The perfect draft takes titles by gross, then
    by name, one with every pick number. Picks without a whole number are left out. A movie
    that was never scraped grossed 0; a pick beyond the last title has no perfect title.

    Only as many titles as the highest pick number are ranked; they are found in each
    partition before they meet.
    """
    number = F.when(F.col("overall_pick").rlike(r"^\s*[0-9]+\s*$"), parse_int_text("overall_pick")).alias("overall_pick")
    picks = draft.select(number, "name", "movie").where("overall_pick is not null").distinct()
    last = picks.agg(F.max("overall_pick")).first()[0] or 0
    grosses = max_row(["title"], rows, ["loaded_date", "revenue"]).select("title", F.coalesce("best.revenue", F.lit(0)).cast("bigint").alias("gross"))
    order = [F.col("gross").desc(), F.col("title")]
    perfect = grosses.orderBy(*order).limit(last).select(
        F.row_number().over(Window.orderBy(*order)).alias("overall_pick"), F.col("title").alias("perfect_title"), F.col("gross").alias("perfect_gross")
    )
    own = grosses.withColumnRenamed("title", "movie")
    compared = picks.join(own, "movie", "left").join(perfect, "overall_pick", "left")
    return compared.select(
        "overall_pick", "name", "movie", F.coalesce("gross", F.lit(0)).cast("bigint").alias("gross"), "perfect_title", "perfect_gross"
    ).withColumn("gain", F.col("gross") - F.col("perfect_gross"))


def draft_hindsight(spark: SparkSession, root: str, year: str = bo.REPORT_YEAR) -> DataFrame:
    """The league's steals and wasted picks of one release year."""
    return picks_in_hindsight(TableFolder(spark, root).draft(), bo.apply_overrides(spark, root, year))

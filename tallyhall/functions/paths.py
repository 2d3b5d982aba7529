"""Keys encoded in object paths such as '.../release_year=2025/scraped_date=2025-3-7/data.parquet'."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhall.functions.casts import DATE_TEXT, _col


def path_key(path: Column | str, key: str) -> Column:
    """Text after the first 'key=' up to the next '/', or '' when the key is absent."""
    return F.regexp_extract(_col(path), re.escape(f"{key}=") + "([^/]*)", 1)


def parse_scrape_date(text: Column | str) -> Column:
    """Strict year-month-day parse at midnight; padding optional; a bad or missing date fails the job.

    The shape is checked with a pattern and the day built with ``make_date``, which is
    plain arithmetic per line; a shape that names no real day is an error in ANSI mode,
    and any NULL left over fails the job explicitly.
    """
    text = _col(text)
    parts = F.split(text, "-")
    day = F.when(
        text.rlike(DATE_TEXT),
        F.make_date(parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("int")),
    )
    checked = F.when(
        day.isNull(), F.raise_error(F.concat(F.lit("unreadable scrape date in path: '"), F.coalesce(text, F.lit("NULL")), F.lit("'")))
    ).otherwise(day)
    return checked.cast("timestamp_ntz")

"""Render typed columns as sheet text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-cell texts that a published sheet shows as empty: pandas' spellings of a missing value.
NULL_SENTINELS = ["None", "nan"]


def plain_decimal(c: Column) -> Column:
    """A float as the shortest decimal that reads back as the same value, never with an exponent.

    Whole numbers keep one decimal place. Values beyond 38 digits keep Spark's spelling.
    Only texts with an exponent go through a decimal, which is costly: the test for one is a
    condition of its own, since Spark may compute both sides of an "and".
    """
    text = c.cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"0+$", "")
    plain = F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
    exact = plain.try_cast(T.DoubleType()) == text.try_cast(T.DoubleType())
    return F.when(~text.contains("E"), text).otherwise(F.when(exact, plain).otherwise(text))


def render_text(df: DataFrame, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Every column as text: integers as plain digits, dates and timestamps as ``date_format``.

    Floats print as the shortest decimal that reads back as the same 32-bit value
    ('1.0', '1.5', '0.75'). NULL stays NULL.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            c = F.date_format(c, date_format)
        elif isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            c = plain_decimal(c)
        elif not isinstance(field.dataType, T.StringType):
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def null_sentinels(df: DataFrame, sentinels: Iterable[str] = NULL_SENTINELS) -> DataFrame:
    """Cells whose whole text is a sentinel become NULL (case-sensitive, untrimmed)."""
    values = list(sentinels)
    return df.select(
        *[
            F.when(F.col(f.name).isin(values), F.lit(None).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )

"""Scraped money text such as '$1,234,567' turned into integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhall.functions.casts import INT32_MAX, _col


def drop_first_char(c: Column | str) -> Column:
    """Remove the first character, whatever it is (the currency sign when present)."""
    return F.substr(_col(c), F.lit(2))


def strip_commas(c: Column | str) -> Column:
    """Remove every thousands separator."""
    return F.replace(_col(c), F.lit(","), F.lit(""))


def parse_money(c: Column | str, type_name: str = "int") -> Column:
    """'$1,234' -> 1234; anything that does not fit or parse as an integer -> 0.

    ``try_cast`` to an integral type accepts exactly an optional sign and ASCII
    digits with surrounding white space, and gives NULL on overflow, so a gross
    above 2,147,483,647 becomes 0 for ``int`` but survives with ``bigint``.
    """
    return F.coalesce(strip_commas(drop_first_char(c)).try_cast(type_name), F.lit(0).cast(type_name))


def money_outcome(c: Column | str) -> Column:
    """How a money cell fares under ``parse_money``: null, empty, dash, parsed, overflow, other.

    Digit strings are compared by length and text after dropping leading zeros, so the
    overflow check is exact for any number of digits.
    """
    c = _col(c)
    rest = strip_commas(drop_first_char(c))
    digits = F.regexp_replace(rest, r"^0+", "")
    limit = str(INT32_MAX)
    fits = (F.length(digits) < len(limit)) | ((F.length(digits) == len(limit)) & (digits <= F.lit(limit)))
    return (
        F.when(c.isNull(), "null")
        .when(c == "", "empty")
        .when(c == "-", "dash")
        .when(rest.rlike(r"^[0-9]+\z") & fits, "parsed")
        .when(rest.rlike(r"^[0-9]+\z"), "overflow")
        .otherwise("other")
    )

"""Safe casts from hand-kept sheet text: NULL for anything that does not parse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MAX = 2147483647

# A plain decimal number: optional sign, digits with an optional fraction, optional
# exponent, and surrounding white space.  Words, thousands commas, hex, underscores,
# 'NaN', 'Infinity' and type suffixes such as '1.5f' do not match.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Year-month-day with a four-digit year and one- or two-digit month and day.
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int_text(c: Column | str, type_name: str = "int") -> Column:
    """Decimal text rounded half away from zero to an integer; NULL when out of range.

    The text goes through ``decimal(38,18)`` so that '2.5e6' and '1.5' are read exactly
    before rounding; the final ``try_cast`` turns an out-of-range value into NULL.
    """
    c = _col(c)
    exact = F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("decimal(38,18)"))
    return F.round(exact, 0).try_cast(type_name)


def parse_float_text(c: Column | str) -> Column:
    """Decimal or exponent text read as a 32-bit float; NULL for anything else."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("float"))


def parse_date_text(c: Column | str) -> Column:
    """A date written year-month-day, with '/' read as '-'; NULL unless it names a real day."""
    text = F.replace(_col(c), F.lit("/"), F.lit("-"))
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-M-d"))

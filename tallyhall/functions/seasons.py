"""Season labels, season-type slugs and lake slice keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhall.functions.casts import _col

# The statistics API's season-type labels and the slugs used in lake paths.
SEASON_TYPES = {"Regular Season": "regular_season", "Playoffs": "playoffs"}


def season_label(year: Column | str) -> Column:
    """2024 -> '2024-25'; 1999 -> '1999-00': the year, '-', and the next year from its third character."""
    y = _col(year).cast("bigint")
    return F.concat(y.cast("string"), F.lit("-"), F.substr((y + 1).cast("string"), F.lit(3)))


def season_type_slug(label: Column | str) -> Column:
    """'Regular Season' -> 'regular_season'; 'Playoffs' -> 'playoffs'; anything else -> NULL."""
    pairs = []
    for k, v in SEASON_TYPES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(label))


def slice_key(endpoint: Column | str, season: Column | str, season_type: Column | str | None = None) -> Column:
    """'endpoint/season=Y/season_type=T', or 'endpoint/season=Y' when the type is NULL or absent."""
    parts = [_col(endpoint), F.concat(F.lit("season="), _col(season).cast("string"))]
    if season_type is not None:
        st = _col(season_type)
        parts.append(F.when(st.isNotNull(), F.concat(F.lit("season_type="), st)))
    return F.concat_ws("/", *parts)

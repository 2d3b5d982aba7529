"""Column expressions: text parsing, safe casts, path keys, seasons and rendering.

Every function here returns a ``Column`` built from ``pyspark.sql.functions``,
so it stays inside whole-stage code generation and needs no Python worker.
"""

from tallyhall.functions.casts import (
    DECIMAL_TEXT,
    INT32_MAX,
    parse_date_text,
    parse_float_text,
    parse_int_text,
)
from tallyhall.functions.money import drop_first_char, money_outcome, parse_money, strip_commas
from tallyhall.functions.paths import parse_scrape_date, path_key
from tallyhall.functions.render import null_sentinels, render_text
from tallyhall.functions.seasons import season_label, season_type_slug, slice_key

__all__ = [
    "DECIMAL_TEXT",
    "INT32_MAX",
    "drop_first_char",
    "money_outcome",
    "null_sentinels",
    "parse_date_text",
    "parse_float_text",
    "parse_int_text",
    "parse_money",
    "parse_scrape_date",
    "path_key",
    "render_text",
    "season_label",
    "season_type_slug",
    "slice_key",
    "strip_commas",
]

"""Column expressions: money, safe casts, path keys, seasons and text rendering."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhall.functions import (
    money_outcome,
    parse_date_text,
    parse_float_text,
    parse_int_text,
    parse_money,
    parse_scrape_date,
    path_key,
    season_label,
    season_type_slug,
    slice_key,
)
from tallyhall.functions.render import null_sentinels, render_text


def one_col(spark, values, expr, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_money_drops_first_character_whatever_it_is(spark):
    cells = ["$1,500", "1234", "-", "", None, "N/A", " $1,234", "$2,200,000,000", "$2,147,483,647", "$-5", "$ 12 "]
    assert one_col(spark, cells, parse_money) == [1500, 234, 0, 0, 0, 0, 0, 0, 2147483647, -5, 12]


def test_money_bigint_keeps_large_grosses(spark):
    cells = ["$2,200,000,000", "$1,500", "-", "$99,999,999,999,999,999,999"]
    assert one_col(spark, cells, lambda c: parse_money(c, "bigint")) == [2200000000, 1500, 0, 0]


def test_money_outcomes(spark):
    cells = [None, "", "-", "$1,500", "$2,147,483,647", "$2,147,483,648", "$00000000001", "12,345", "$1.5", "$ 12", "$+5"]
    assert one_col(spark, cells, money_outcome) == [
        "null", "empty", "dash", "parsed", "parsed", "overflow", "parsed", "parsed", "other", "other", "other",
    ]


def test_manual_amounts_round_half_away_and_reject_commas(spark):
    cells = ["100", "1,000", "", "2.5e6", " 42 ", "1.5", "2.5", "-2.5", "abc", "2147483648", "0x10", "1_000", "1e3"]
    assert one_col(spark, cells, parse_int_text) == [100, None, None, 2500000, 42, 2, 3, -3, None, None, None, None, 1000]


def test_multiplier_text_as_float(spark):
    cells = ["1.5", " 1.5", "2", "0", "", "1,5", "x2", "1.5f", "NaN", "Infinity", "1e1"]
    out = one_col(spark, cells, parse_float_text)
    assert out == [1.5, 1.5, 2.0, 0.0, None, None, None, None, None, None, 10.0]


def test_manual_dates(spark):
    cells = ["2025-02-14", "3/1/2025", "2025/02/14", "2025-02", "", "2025-2-5", "2025-02-30", " 2025-02-14"]
    assert one_col(spark, cells, parse_date_text) == [
        dt.date(2025, 2, 14), None, dt.date(2025, 2, 14), None, None, dt.date(2025, 2, 5), None, None,
    ]


def test_path_keys(spark):
    paths = [
        "s3://b/release_year=2025/scraped_date=2025-3-7/data.parquet",
        "s3://b/scraped_date=2025-03-07/data.parquet",
        "release_year=2024",
    ]
    assert one_col(spark, paths, lambda c: path_key(c, "release_year")) == ["2025", "", "2024"]
    assert one_col(spark, paths[:2], lambda c: parse_scrape_date(path_key(c, "scraped_date"))) == [
        dt.datetime(2025, 3, 7), dt.datetime(2025, 3, 7),
    ]


@pytest.mark.parametrize("bad", ["", "2025-02-30", "yesterday"])
def test_bad_scrape_date_fails_the_job(spark, bad):
    df = spark.createDataFrame([(bad,)], "v string")
    with pytest.raises(Exception):
        df.select(parse_scrape_date("v")).collect()


def test_season_labels_slugs_and_keys(spark):
    assert one_col(spark, [2024, 1999, 1946], season_label, "bigint") == ["2024-25", "1999-00", "1946-47"]
    assert one_col(spark, ["Regular Season", "Playoffs", "Preseason"], season_type_slug) == [
        "regular_season", "playoffs", None,
    ]
    df = spark.createDataFrame([("teamgamelogs", 2024, "playoffs"), ("playerindex", 2024, None)], "e string, s bigint, t string")
    keys = [r[0] for r in df.select(slice_key("e", "s", "t")).collect()]
    assert keys == ["teamgamelogs/season=2024/season_type=playoffs", "playerindex/season=2024"]


def test_render_and_sentinels(spark):
    df = spark.createDataFrame(
        [(1500, dt.datetime(2025, 3, 1), 1.5, "None"), (-7, None, 1.100000023841858, "nan"), (None, dt.datetime(2025, 1, 2), 2.0, " None")],
        "a int, d timestamp_ntz, m float, r string",
    )
    out = null_sentinels(render_text(df)).collect()
    assert [tuple(r) for r in out] == [
        ("1500", "2025-03-01", "1.5", None),
        ("-7", None, "1.1", None),
        (None, "2025-01-02", "2.0", " None"),
    ]


@settings(max_examples=30, deadline=None)
@given(st.integers(min_value=0, max_value=2147483647))
def test_formatting_then_parsing_an_amount_is_identity(spark, amount):
    text = "$" + f"{amount:,}"
    assert one_col(spark, [text], parse_money) == [amount]

"""Grids and JSON records written and read back unchanged."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhall.sources.grid import read_grid, write_grid
from tallyhall.sources.json_records import read_json_records, write_json_records

# Made-up sheet cells with the awkward cases a worksheet export can hold.
CELLS = [
    ("Plain", "PG", "Action, Comedy"),
    ("  spaced  ", "", "nan"),
    ('He said "hi"', "None", "line\nbreak"),
    ("Ça va — naïve", "R", ","),
    ("", "", ""),
]


def test_grid_keeps_every_cell(spark, tmp_path):
    df = spark.createDataFrame(CELLS, "movie string, rated string, genres string")
    path = str(tmp_path / "grid")
    write_grid(df, path)
    back = read_grid(spark, path)
    assert back.columns == ["movie", "rated", "genres"]
    assert sorted(tuple(r) for r in back.collect()) == sorted(CELLS)


def test_grid_rewrite_leaves_no_old_rows(spark, tmp_path):
    path = str(tmp_path / "grid")
    write_grid(spark.createDataFrame(CELLS, "a string, b string, c string"), path)
    write_grid(spark.createDataFrame(CELLS[:1], "a string, b string, c string"), path)
    assert read_grid(spark, path).count() == 1


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\x00"), max_size=12), min_size=1, max_size=6))
def test_any_text_survives_a_grid(spark, tmp_path_factory, cells):
    path = str(tmp_path_factory.mktemp("grid"))
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    write_grid(df, path)
    assert sorted(r[0] for r in read_grid(spark, path).collect()) == sorted(cells)


def test_json_records_keep_nulls_micros_and_doubles(spark, tmp_path):
    rows = [
        (1, "Zoë Ångström", dt.datetime(2024, 10, 22, 1, 2, 3, 456789), 0.1 + 0.2, None),
        (2, None, None, None, 5),
    ]
    df = spark.createDataFrame(rows, "id bigint, name string, at timestamp_ntz, x double, n bigint")
    path = str(tmp_path / "json")
    write_json_records(df, path)
    write_json_records(df, path)
    text = "".join(p.read_text() for p in (tmp_path / "json").glob("*.json"))
    assert '"name":null' in text
    back = read_json_records(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: r[0])

"""Files with types of their own, made up for the test, land in the lake's types."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhall.plans import lake
from tallyhall.plans.lake_migration import read_file_keyed_table, slice_contents

SPEC = lake.TEAM_GAME_LOGS


def write(root, path, **columns):
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), root / path)


def test_each_files_types_give_way_to_the_lakes(spark, tmp_path):
    write(tmp_path, "season=2023/season_type=playoffs.parquet", TEAM_ID=[1, 2], PTS=[90.0, None], GAME_DATE=["2024-05-01T00:00:00", None])
    write(tmp_path, "season=2024/season_type=regular_season.parquet", TEAM_ID=[3], PTS=pa.array([None], pa.string()), GAME_DATE=["2024-11-01 00:00:00"])
    table = read_file_keyed_table(spark, str(tmp_path), SPEC)
    assert table.schema == SPEC.lake_schema
    got = sorted((x.season, x.season_type, x.TEAM_ID, x.PTS, str(x.GAME_DATE)[:10]) for x in table.collect())
    assert got == [
        (2023, "playoffs", 1, 90, "2024-05-01"), (2023, "playoffs", 2, None, "None"), (2024, "regular_season", 3, None, "2024-11-01"),
    ]
    found = {x.slice_key: x for x in slice_contents(table, SPEC).collect()}
    first, second = found["teamgamelogs/season=2023/season_type=playoffs"], found["teamgamelogs/season=2024/season_type=regular_season"]
    assert (first.rows, first.filled_cells, second.rows, second.filled_cells) == (2, 4, 1, 2)
    assert second.empty_columns == sorted({name for name, _ in SPEC.lake_columns} - {"TEAM_ID", "GAME_DATE"})


def test_a_value_that_does_not_fit_is_an_error(spark, tmp_path):
    write(tmp_path, "season=2023/season_type=playoffs.parquet", TEAM_ID=[1], PTS=[90.5])
    with pytest.raises(Exception, match="truncated"):
        read_file_keyed_table(spark, str(tmp_path), SPEC).collect()

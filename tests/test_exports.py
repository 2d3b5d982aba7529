"""The report made from the scraper's folders and exported worksheets, all made up for the test."""

import datetime as dt

import pytest

from tallyhall.plans.box_office import report_from_exports

SHEETS = {
    "manual_adds": 'release_date,title,revenue,domestic_rev,foreign_rev,note\n2025-02-03,"Hand, made",7,3,4,x\n,,,,,\n',
    "draft_board": "movie,name,round,overall_pick\nFilm,Ann,02, 5\n",
    "film_ratings": 'movie,rated,genres\nFilm,PG,"Drama, ""Noir"""\n',
    "draft_rules": "type,value,multiplier\nround,02,1.5\nexclude,Gone,\n",
}


def test_report_from_exported_files(spark, tmp_path):
    lines = [("$3", "Film", "$5", "$2", "2025", "2025-1-2"), ("$3", "Film", "$5", "$2", "2024", "2025-01-02")]
    archive = spark.createDataFrame(lines, "Domestic string, `Release Group` string, Worldwide string, Foreign string, release_year string, scraped_date string")
    archive.write.partitionBy("release_year", "scraped_date").parquet(str(tmp_path / "archive"))
    sheets = tmp_path / "sheets"
    sheets.mkdir()
    for name, text in SHEETS.items():
        (sheets / name).write_text(text, encoding="utf-8")
    report = report_from_exports(spark, str(tmp_path / "archive"), str(sheets))
    found = {x.title: x for x in report.collect()}
    assert len(found) == report.count() == 3 and set(found) == {"Film", "Hand, made", ""}
    film = found["Film"]
    assert (film.revenue, film.domestic_rev, film.loaded_date, film.round_drafted, film.overall_pick) == (5, 3, dt.datetime(2025, 1, 2), "02", " 5")
    assert (film.multiplier, film.name, film.genres) == (1.5, "Ann", 'Drama, "Noir"')

    (sheets / "draft_board").write_text("movie,name,round\nFilm,Ann,02\n", encoding="utf-8")
    with pytest.raises(ValueError, match="overall_pick"):
        report_from_exports(spark, str(tmp_path / "archive"), str(sheets))
    (sheets / "draft_board").write_text(SHEETS["draft_board"], encoding="utf-8")
    spark.read.parquet(str(tmp_path / "archive")).drop("Foreign").write.partitionBy("release_year").parquet(str(tmp_path / "short"))
    with pytest.raises(ValueError, match="Foreign"):
        report_from_exports(spark, str(tmp_path / "short"), str(sheets))

"""Revisits of a small archive made up for the tests."""

import datetime as dt

from tallyhall.llm.revisits import resolve_revisits

SCHEMA = "record_id long, url string, time timestamp, kind string, status int, headers map<string,string>, payload string, outcome string"
DAY = dt.datetime(2025, 3, 1, 12)


def resolved(spark, rows):
    table = spark.createDataFrame([(i, u, DAY + dt.timedelta(minutes=m) if m is not None else None, k, s, h, p, "x") for i, u, m, k, s, h, p in rows], SCHEMA)
    return {x.record_id: (x.outcome, x.response_id, x.headers, x.payload) for x in resolve_revisits(table).collect()}


def test_latest_earlier_response_with_the_same_validators(spark):
    url = "http://A.example:80/x"
    got = resolved(spark, [
        (1, url, 0, "response", 200, {"ETag": '"a"', "Content-Length": "3", "Date": "old"}, "one"),
        (2, "http://a.example/x#top", 5, "revisit", 304, {"etag": 'W/"a"', "content-length": "0", "Date": "new", "X": "1"}, None),
        (3, url, 300, "revisit", 304, {"ETag": '"a"'}, None),
        (4, url, 310, "response", 200, {"ETag": '"b"'}, "two"),
        (5, url, 310, "revisit", 304, {"ETag": '"a"'}, None),
        (6, url, 320, "revisit", 304, {"ETag": '"a"'}, None),
        (7, url, 330, "revisit", 304, None, None),
        (8, url, 325, "response", 500, {}, "error"),
        (9, url, -5, "revisit", 304, {}, None),
        (10, None, 5, "revisit", 304, {}, None),
        (11, url, None, "revisit", 304, {}, None),
        (12, None, 1, "response", 200, {}, "of no address"),
        (13, url, None, "response", 200, {}, "of no time"),
        (14, None, None, "response", 200, {}, "of neither"),
        (15, None, None, "revisit", 304, {}, None),
    ])
    assert got[2] == ("resolved", 1, {"etag": 'W/"a"', "content-length": "3", "date": "new", "x": "1"}, "one")
    assert got[3][:2] == got[5][:2] == ("resolved", 1)
    assert got[6] == ("changed", None, None, None)
    assert got[7] == ("resolved", 4, {"etag": '"b"'}, "two")
    assert {k: v[0] for k, v in got.items() if k > 8} == dict.fromkeys([9, 10, 11, 15], "missing")


def test_against_a_plain_search_and_empty_tables(spark):
    rows = [(i, f"http://h.example/{i % 3}", i * 37 % 900, "response" if i % 4 == 0 else "revisit", 200 if i % 4 == 0 else 304, {}, str(i)) for i in range(400)]
    got = resolved(spark, rows)
    for i, url, at, kind, *_ in rows:
        if kind == "revisit":
            earlier = [(t, j) for j, u, t, k, *_ in rows if k == "response" and u == url and t < at]
            assert got[i][1] == (max(earlier)[1] if earlier else None)
    assert resolved(spark, []) == {}

"""Nearest titles against a comparison of all pairs, on titles made up for the tests."""

import random

from tallyhall.operators.near_text import nearest_texts
from tallyhall.plans.box_office_audits import suggest_titles


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_equals_a_comparison_of_all_pairs(spark):
    random.seed(2)
    known = {"".join(random.choices("abé😀 ", k=random.choice([0, 1, 2, 3, 4, 5, 6, 7, 9, 12, 17]))) for _ in range(250)}
    texts = set()
    for text in random.choices(sorted(known), k=250):
        for _ in range(random.randrange(5)):
            at = random.randrange(len(text) + 1)
            text = text[:at] + random.choice(["", "a", "é", "xy"]) + text[at + random.randrange(2) :]
        texts.add(text)
    for most in (1, 3):
        found = nearest_texts(*(spark.createDataFrame([(t,) for t in sorted(side)], "text string") for side in (texts, known)), most)
        want = set()
        for text in texts:
            near = {k: distance(text, k) for k in known}
            least = min(near.values())
            want |= {(text, k, d) for k, d in near.items() if d == least <= most}
        rows = [tuple(r) for r in found.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == want


def test_pieces_of_texts_are_never_broadcast(spark):
    texts = spark.createDataFrame([("silent harbor",), ("",)], "text string")
    found = nearest_texts(texts, texts, 0)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert sorted(map(tuple, found.collect())) == [("", "", 0), ("silent harbor", "silent harbor", 0)]


def test_suggestions(spark):
    typed = spark.createDataFrame([("sientt harbor",), ("Nothing like it",), (" ",), ("",), ("ÉTÉ ",), ("ÉTÉ ",)], "typed_title string")
    lines = spark.createDataFrame([("Silent Harbor",), ("Silent Harbor ",), ("Silent Harbor",), (None,), (" ",), ("été",)], "release_group string")
    assert sorted(map(tuple, suggest_titles(typed, lines).collect()), key=str) == [
        ("Nothing like it", None, None), ("sientt harbor", "Silent Harbor ", 2), ("sientt harbor", "Silent Harbor", 2), ("ÉTÉ ", "été", 0),
    ]
    assert suggest_titles(typed.limit(0), lines).count() == 0

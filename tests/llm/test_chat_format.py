"""Formatted conversations read back, on chat turns made up for the tests."""

import hashlib
import random
from itertools import groupby

from pyspark.sql import functions as F

from tallyhall.llm.chat_format import digest_conversations, format_conversations, learned_texts, read_turns

PIECES = ["<turn>", "</turn>", "<text>", "<more>", "\\", "<", "\\\\", "<\\/turn>", "/turn>", "text>", "é😀", "\n", " ", "hello", ">", "$1"]


def read_back(spark, rows, **settings):
    turns = spark.createDataFrame([(*row, 3) for row in rows], "id long, turn long, role string, text string, part int")
    found = format_conversations(turns, **settings).select(
        "*", read_turns(F.col("formatted")).alias("turns"), learned_texts(F.col("formatted"), F.col("loss_spans")).alias("learned")
    )
    return sorted(found.collect(), key=lambda r: (r["id"] is not None, r["id"], r["part"]))


def test_turns_and_learned_texts_come_back(spark):
    random.seed(3)
    rows = [
        (i, random.choice([None, 0, 1, 2, 3, 300, -5]), random.choice(["user", "assistant", "assistant", "", None, "a<text>b", "s\\"]),
         random.choice([None, "".join(random.choices(PIECES, k=random.randrange(6)))]))
        for i in range(60) for _ in range(random.randrange(1, 8))
    ]
    found = read_back(spark, rows)
    for i in range(60):
        mine = sorted((t is not None, t, r or "", x or "") for j, t, r, x in rows if j == i)
        parts = [r for r in found if r["id"] == i]
        assert [tuple(t) for p in parts for t in p["turns"]] == [(r, x) for *_, r, x in mine]
        assert [x for p in parts for x in p["learned"]] == [x for *_, r, x in mine if r == "assistant"]


def test_adjacent_turns_of_one_role_share_a_block(spark):
    (found,) = read_back(spark, [(1, 0, "user", "a"), (1, 1, "user", "a"), (1, 1, "user", "a"), (1, 2, "assistant", "b"), (1, 3, "assistant", "c")])
    assert found["formatted"] == "<turn>user<text>a<more>a<more>a</turn><turn>assistant<text>b<more>c</turn>"


def test_long_conversations_in_parts_and_empty_tables(spark):
    rows = [(1, t, "assistant" if t % 2 else "user", f"text {t} " * 50) for t in range(1000)]
    found = read_back(spark, rows, part_turns=100)
    assert len(found) == 10
    assert [tuple(t) for p in found for t in p["turns"]] == [r[2:] for r in rows]
    # runs of equal roles are merged whatever their length
    same = read_back(spark, [(1, t, "user", str(t)) for t in range(500)], part_turns=1000)
    assert len(list(groupby(same[0]["turns"], key=lambda t: t["role"]))) == 1 and len(same[0]["turns"]) == 500
    assert read_back(spark, []) == []


def test_digests_of_whole_conversations(spark):
    rows = [(i, t, "assistant" if t % 2 else "user", f"<more>{t}\\") for i in range(5) for t in range(i * 100)]
    turns = spark.createDataFrame(rows, "id long, turn long, role string, text string")
    got = {r["id"]: tuple(r)[1:5] for r in digest_conversations(turns).collect()}
    for i in range(1, 5):
        mine = [r for r in rows if r[0] == i]
        learned = "".join(x for *_, r, x in mine if r == "assistant")
        lines = "".join(f"{r}\n{x}\n" for *_, r, x in mine)
        assert got[i] == (len(mine), hashlib.sha256(lines.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert digest_conversations(turns.where("id < 0")).collect() == []

"""Repairs against a search over all edits, on chat turns made up for the tests."""

import hashlib
import heapq
import random
import re

from tallyhall.llm.chat_repair import audit_conversations, repair_conversations, repair_plan

SOUND = re.compile(r"(s?(ua)+)?")
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Uniform-cost search for ``(cost, edits)``, in that order."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        last = roles[-1:]
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        heapq.heappush(heap, (cost + 3, edits + "I", at, roles + NEXT[last]))
        if at < len(turns):
            t = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, roles))
            if t != "x":
                cut = 3 * t.isupper()
                if t.lower() == NEXT[last] or (last, t.lower()) == ("", "s"):
                    heapq.heappush(heap, (cost + cut, edits + "K", at + 1, roles + t.lower()))
                heapq.heappush(heap, (cost + 3 + cut, edits + "R", at + 1, roles + NEXT[last]))


def test_plans_are_the_cheapest_and_first_in_order():
    random.seed(5)
    for n in [*range(9)] * 60 + [33, 64, 65, 100, 150] * 4:
        turns = "".join(random.choices("suaoSUAOx", [1, 6, 6, 1, 1, 2, 2, 1, 2], k=n))
        assert repair_plan(turns) == cheapest(turns), turns
    assert repair_plan("ua" * 5000) == (0, "K" * 10000)


def plain_audit(rows):
    """Findings by the definitions, over ``(turn, role, text)`` in order."""
    seen, faults, letters = set(), [], ""
    for _, role, text in rows:
        role, text = role or "", text or ""
        bare = text.strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
        letter = role[0] if role[:1] in ("s", "u", "a") else "o"
        letters += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    cost, edits = cheapest(letters)
    left, state, k = [], "", 0
    for e in edits:
        role, text = ("", "") if e == "I" else (rows[k][1] or "", rows[k][2] or "")
        k += e != "I"
        if e != "D":
            state = role[0] if e == "K" else NEXT[state]
            left.append((role if e == "K" else {"u": "user", "a": "assistant"}[state], text))
    numbers = [t for t, *_ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    roles = [(r or "")[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    sha = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, sha), left


def test_damaged_conversations(spark):
    random.seed(8)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Yes. ", "End.\n\n", "é😀", "x." * 3000]
    talks = {None: [(0, "user", "Hi."), (1, "assistant", "Ho.")]}
    for i in range(80):
        turns = sorted(random.sample(range(-3, 60), random.randrange(1, 40 if i % 20 == 0 else 9)))
        talks[i] = [(None if k == 0 and i % 3 == 0 else t, random.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), random.choice(texts) or None) for k, t in enumerate(turns)]
    rows = [(i, *row, "kept out") for i, talk in talks.items() for row in talk]
    random.shuffle(rows)
    table = spark.createDataFrame(rows, "id long, turn int, role string, text string, place string")
    got = {r[0]: tuple(r[1:]) for r in audit_conversations(table).collect()}
    assert got == {i: plain_audit(talk)[0] for i, talk in talks.items()}
    repaired = sorted(((r["place"], r["role"], r["text"]) for r in repair_conversations(table).where("id = 20").collect()))
    assert [r[1:] for r in repaired] == plain_audit(talks[20])[1]


def test_repeated_rows_and_empty_tables(spark):
    schema = "id long, turn long, role string, text string"
    twice = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "assistant", "Ho."), (1, 1, "assistant", "Ho.")]
    assert audit_conversations(spark.createDataFrame(twice, schema)).first()["audit"] == "KDKD"
    assert audit_conversations(spark.createDataFrame([], schema)).collect() == []
    assert repair_conversations(spark.createDataFrame([], schema)).collect() == []

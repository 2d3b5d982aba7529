"""Repair damaged conversations with the cheapest edits that restore their structure.

A sound conversation is empty, or has an optional system turn and then user and assistant in
turn, the assistant last. Its turns are read as one letter each, and a search over edits
finds the cheapest repair. Edits go by their initials: Delete, Insert (a user or assistant
turn without text), Keep and Rerole (to user or assistant).

The search is iterative-deepening A*: depth-first in the order of the initials, under a cost
bound that grows until a path fits, with a table of states known to fail. So the first path
found is the cheapest, and of equally cheap ones the first in ASCII order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.llm.rows import map_rows

DELETE, INSERT, KEEP, REROLE = "DIKR"
_COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
_TRUNCATED = 3

#: A turn that has to go (blank or a duplicate); others are the initial of their role, or
#: OTHER, as a capital where the text is truncated.
GONE, OTHER = "x", "o"

#: What is left so far ends in one of these; the first and the last may end a conversation.
_STATES = ("", "s", "u", "a")
_SOUND = ("", "a")
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
_BLOCK = 12
_SPACE = " \t\n\x0b\x0c\r"

#: The least that each turn costs, whatever stands around it, and where no user or
#: assistant turn may be left.
_LEAST = {GONE: 4, "s": 0, "u": 0, "a": 0, OTHER: 3, "S": 3, "U": 3, "A": 3, "O": 4}
_LEAST_EARLY = dict.fromkeys(_LEAST, 4) | {"s": 0, "S": 3}


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str, before: str, ends: tuple[str, ...]) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that lead from state ``before`` to one of ``ends``."""
    early = not {"u", "a"} & {*ends}
    if early and (before not in ("", *ends) or ends == ("s",) != before and "s" not in turns.lower()):
        return None
    costs = _LEAST_EARLY if early else _LEAST
    least = [0]
    for turn in reversed(turns):
        least.append(least[-1] + costs[turn])
    least.reverse()
    failed: dict[tuple[int, str], int] = {}
    path: list[str] = []

    def after(edit: str, at: int, state: str) -> tuple[int, str, int] | None:
        """Place, state and cost behind an edit, or None where it isn't allowed."""
        if edit == INSERT:
            return at, _NEXT[state], _COST[INSERT]
        if at == len(turns):
            return None
        if edit == DELETE:
            return at + 1, state, _COST[DELETE]
        role = turns[at].lower()
        if role == GONE or edit == KEEP and role != _NEXT[state] and (state, role) != ("", "s"):
            return None
        cost = _COST[edit] + (_TRUNCATED if turns[at].isupper() else 0)
        return at + 1, role if edit == KEEP else _NEXT[state], cost

    def reaches(at: int, state: str, left: int) -> bool:
        if least[at] > left or failed.get((at, state), -1) >= left:
            return False
        if at == len(turns) and state in ends:
            return True
        for edit in (DELETE, INSERT, KEEP, REROLE):
            step = after(edit, at, state)
            if step:
                path.append(edit)
                if reaches(step[0], step[1], left - step[2]):
                    return True
                path.pop()
        failed[at, state] = left
        return False

    # no end that can be reached costs more than deleting all turns but one and inserting two
    for bound in range(least[0], _COST[DELETE] * len(turns) + 2 * _COST[INSERT] + _TRUNCATED + 1):
        if reaches(0, before, bound):
            return bound, "".join(path)
    return None


def repair_plan(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that make a conversation sound.

    A long one is searched in blocks, from and to every state. Edits of one cost over the
    same turns are never the beginning of one another, so the best way to each state at the
    edge of a block is part of the best way on, also among ties.
    """
    best = {"": (0, "")}
    while len(turns) > _BLOCK:
        block, turns = turns[:_BLOCK], turns[_BLOCK:]
        ways = {state: _onward(best, block, (state,)) for state in _STATES}
        best = {state: min(found) for state, found in ways.items() if found}
    return min(_onward(best, turns, _SOUND))


def _onward(best: dict[str, tuple[int, str]], block: str, ends: tuple[str, ...]) -> list[tuple[int, str]]:
    found = [(way, cheapest_edits(block, state, ends)) for state, way in best.items()]
    return [(cost + more[0], edits + more[1]) for (cost, edits), more in found if more]


def edited(turns: Iterable[tuple[str, str]], edits: str) -> Iterator[tuple[str, str, str]]:
    """Role and text of the turns that the edits leave, each with its edit."""
    arriving, state = iter(turns), ""
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(arriving)
        if edit == DELETE:
            continue
        state = role[0] if edit == KEEP else _NEXT[state]
        yield role if edit == KEEP else _ROLES[state], text, edit


def _letters(turns: DataFrame) -> DataFrame:
    """Each turn as a letter, without its text.

    Copies of a turn are found by role and text, so those of one conversation are spread
    over many tasks.
    """
    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    rows = _ordered(turns).select("id", "turn", "role", "digest", (last == "").alias("blank"), (~last.isin(*".!?")).alias("truncated"))
    earlier = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(F.col("blank"), "blank").when(earlier, "duplicate").when(F.col("truncated"), "truncated").otherwise("")
    return rows.select("id", F.lit(0).alias("pass"), "turn", "role", "digest", fault.alias("fault"), F.lit(None).cast("string").alias("text"))


def _ordered(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select("id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.md5(text.cast("binary")).alias("digest"))


def _over_conversations(turns: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Apply ``work`` to each conversation: its key, its turns' ``(turn, role, fault)`` and their ``(role, text)``.

    Every turn is sent twice to one partition, first without and then with its text. So a
    task knows all letters of a conversation before its texts stream by, and holds only the
    letters. Both times the order is that of ``turn``, those without one first, then of role
    and text digest.
    """
    texts = _ordered(turns).select("id", F.lit(1).alias("pass"), "turn", "role", "digest", F.lit("").alias("fault"), "text")
    order = ["id", "pass", F.col("turn").asc_nulls_first(), "role", "digest", F.col("fault") == "duplicate"]
    together = _letters(turns).unionByName(texts).repartition("id").sortWithinPartitions(*order)

    def each(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, conversation in groupby(rows, key=lambda row: row[0]):
            passes = groupby(conversation, key=lambda row: row[1])
            letters = ((turn, role, fault) for _, _, turn, role, _, fault, _ in next(passes)[1])
            yield from work(key, letters, ((row[3], row[6]) for _, rest in passes for row in rest))

    return map_rows(together, each, schema)


class _Findings:
    """What is wrong with a conversation, and the repair."""

    def __init__(self, letters: Iterable[tuple[int | None, str, str]]):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.gaps = self.illegal = 0
        code, previous, role_before = [], None, None
        for turn, role, fault in letters:
            if fault:
                self.faults[fault] += 1
            if previous is not None and turn > previous:
                self.gaps += turn - previous - 1
            previous = turn
            initial = role[:1]
            if role_before is not None and role_before + initial not in ("su", "ua", "au"):
                self.illegal += 1
            role_before = initial
            letter = initial if initial and initial in "sua" else OTHER
            code.append(GONE if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
        self.cost, self.edits = repair_plan("".join(code))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after the cheapest repair.

    ``turns`` has ``id``, ``turn``, ``role`` and ``text``; other columns are ignored. A turn
    is blank (no text but white space), a duplicate (role and text seen earlier in the
    conversation) or truncated (its last character other than white space is no ``.``,
    ``!`` or ``?``); the first that holds counts. Blank and duplicate turns have to go,
    truncated ones cost more to keep.

    Returns ``(id, place, role, text, edit)`` with places from 0; a conversation of which
    nothing is left has no row. Turns without a number come first, equal numbers go by role
    and text digest. NULL texts are blank, a NULL role is none of the three.
    """

    def work(key, letters, texts):
        for place, (role, text, edit) in enumerate(edited(texts, _Findings(letters).edits)):
            yield key, place, role, text, edit

    return _over_conversations(turns, work, f"id {_type(turns)}, place long, role string, text string, edit string")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and what its cheapest repair does.

    Takes the table of ``repair_conversations`` and returns one row per ``id``: ``gaps``
    (turn numbers missing between the first and the last), ``blank``, ``duplicate`` and
    ``truncated`` turns, ``illegal`` (adjacent roles that may not follow each other), the
    ``cost`` of the repair, ``audit`` (the initials of its edits) and ``repaired_sha256``
    (of the repaired turns as lines ``role:text``).

    The digest needs the turns of a conversation one after another, so one task reads them
    as a stream; it holds one letter per turn, as ``audit`` does.
    """

    def work(key, letters, texts):
        found = _Findings(letters)
        digest = hashlib.sha256()
        for place, (role, text, _) in enumerate(edited(texts, found.edits)):
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield key, found.gaps, *found.faults.values(), found.illegal, found.cost, found.edits, digest.hexdigest()

    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return _over_conversations(turns, work, f"id {_type(turns)}, {counts}, audit string, repaired_sha256 string")


def _type(turns: DataFrame) -> str:
    return turns.schema["id"].dataType.simpleString()

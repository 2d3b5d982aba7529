"""Write conversations as training text with a loss mask, and read them back.

``<turn>user<text>Hello</turn><turn>assistant<text>Hi<more>there</turn>`` holds three turns:
adjacent turns of one role share a block, parted by ``<more>``. Inside roles and texts a
backslash is doubled and a control string gets one behind its ``<``, so no control string
is left in them and every text can be had back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.rows import map_rows

TURN, TEXT, MORE, END = "<turn>", "<text>", "<more>", "</turn>"

_CONTROL = r"<(?=turn>|text>|more>|/turn>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(turns: DataFrame, learn: str = "assistant", part_turns: int = 128) -> DataFrame:
    """Training text and loss mask of every conversation.

    ``turns`` has ``id``, ``turn``, ``role`` and ``text``; other columns are ignored. A long
    conversation is written in parts of ``part_turns`` turn numbers, so that none is
    gathered whole: ``(id, part, formatted, loss_spans)``, where the conversation is the
    parts of an ``id`` in order, and ``loss_spans`` gives start and length (code points in
    ``formatted``) of the text of each turn whose role is ``learn``.

    Turns are ordered by number, those without one first, equal numbers by role and text.
    NULL roles and texts count as empty. Repeated rows are turns of their own. Turns on
    both sides of a part's edge stay in blocks of their own.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-(2**62))).cast("long")
    gathered = turns.select("id", part.alias("part"), row.alias("row")).groupBy("id", "part").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    blocks = gathered.select("id", "part", _merged(F.col("rows")).alias("blocks"))
    written = blocks.select("id", "part", F.flatten(F.transform("blocks", lambda b: _written(b, learn))).alias("written"))
    formatted = F.array_join(F.transform("written", lambda w: w["text"]), "")
    return written.select("id", "part", formatted.alias("formatted"), _loss_spans(F.col("written")).alias("loss_spans"))


def _merged(rows: Column) -> Column:
    """Blocks of a role and the texts of its adjacent turns."""

    def add(blocks: Column, row: Column) -> Column:
        last = F.element_at(blocks, -1)
        joined = F.struct(row["role"].alias("role"), F.array_append(last["texts"], row["text"]).alias("texts"))
        alone = F.struct(row["role"].alias("role"), F.array(row["text"]).alias("texts"))
        same = (F.size(blocks) > 0) & (F.try_element_at(blocks, F.lit(-1))["role"] == row["role"])
        return F.when(same, F.array_append(F.slice(blocks, 1, F.size(blocks) - 1), joined)).otherwise(F.array_append(blocks, alone))

    return F.aggregate(rows, F.lit([]).cast("array<struct<role:string,texts:array<string>>>"), add)


def _written(block: Column, learn: str) -> Column:
    """What is written for a block, piece by piece, with whether a piece is learned."""

    def piece(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    head = F.concat(F.lit(TURN), escape(block["role"]), F.lit(TEXT))
    texts = F.transform(
        block["texts"],
        lambda text, k: F.array(piece(F.when(k == 0, head).otherwise(F.lit(MORE)), F.lit(False)), piece(escape(text), block["role"] == learn)),
    )
    return F.concat(F.flatten(texts), F.array(piece(F.lit(END), F.lit(False))))


def _loss_spans(written: Column) -> Column:
    """Start and length of the learned pieces."""
    empty = F.struct(F.lit(0).cast("long").alias("at"), F.lit([]).cast("array<struct<start:long,length:long>>").alias("spans"))

    def add(so_far: Column, piece: Column) -> Column:
        length = F.length(piece["text"]).cast("long")
        span = F.struct(so_far["at"].alias("start"), length.alias("length"))
        spans = F.when(piece["learned"], F.array_append(so_far["spans"], span)).otherwise(so_far["spans"])
        return F.struct((so_far["at"] + length).alias("at"), spans.alias("spans"))

    return F.aggregate(written, empty, add, lambda so_far: so_far["spans"])


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted part, as an array of role and text."""

    def block(written: Column) -> Column:
        role = F.substring_index(written, TEXT, 1)
        texts = F.split(F.substr(written, F.length(role) + len(TEXT) + 1), MORE)
        return F.transform(texts, lambda text: F.struct(unescape(F.substr(role, F.lit(len(TURN) + 1))).alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, END)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), block))


def learned_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss_spans, lambda span: unescape(F.substr(formatted, span["start"].cast("int") + 1, span["length"].cast("int"))))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format every conversation, read it back and digest what was found.

    Takes the table of ``format_conversations`` and returns one row per ``id``: the number
    of turns, the digest of their roles and texts (each followed by a line end), length and
    digest of all text under the loss mask, and the length of the formatted text.

    A digest runs over a whole conversation, so its parts are sent to one task, which reads
    them one after another and holds one at a time.
    """
    found = format_conversations(turns.repartition("id")).select(
        "id", "part", F.length("formatted").cast("long").alias("chars"),
        read_turns(F.col("formatted")).alias("turns"), learned_texts(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = found.select("id", "part", F.size("turns").alias("n"), lines.alias("lines"), F.array_join("learned", "").alias("learned"), "chars")

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, mine in groupby(rows, key=lambda row: row[0]):
            n = loss = chars = 0
            all_turns, all_learned = hashlib.sha256(), hashlib.sha256()
            for _, _, turns_here, text, learned, chars_here in mine:
                n, loss, chars = n + turns_here, loss + len(learned), chars + chars_here
                all_turns.update(text.encode())
                all_learned.update(learned.encode())
            yield key, n, all_turns.hexdigest(), loss, all_learned.hexdigest(), chars

    kind = turns.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_rows(parts.sortWithinPartitions("id", "part"), digests, schema)

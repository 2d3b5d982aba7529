"""Rearrange documents so that a model learns to fill in their middle.

A document is cut at two places between its units, a unit being a word with the white space
before it. Its parts then stand as prefix, suffix, middle (``psm``) or suffix, prefix,
middle (``spm``), each behind a mark; the others stay as they are (``plain``).

The parts travel as pieces of a bounded number of units. One shuffle brings the pieces of a
document together, sorted by their place in the output, and a task reads them as a stream.
Telling the parts apart by form and marks alone, it gives each piece its place in the
original text; sorting the same partition again by that place restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.rows import map_rows, write_rows
from tallyhall.llm.words import Words, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_SPACE = r"\x20\x09-\x0D"
_UNIT = rf"[{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++"
_PIECE_UNITS = 1000

#: The parts in the order in which each form writes them, and in that of the original text.
_ORDER = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
_ORIGINAL = (PREFIX, MIDDLE, SUFFIX)


def cut_documents(docs: DataFrame, seed: int, share: float, suffix_first: float) -> DataFrame:
    """Each document's number of units ``n``, its form, and the units before its middle and before its suffix."""
    text = F.coalesce("text", F.lit(""))
    drawn = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))

    def draw(k: int) -> Column:
        return F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long")

    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (draw(2) % 100 >= 100 * share)
    cuts = [draw(k) % (F.col("n") + 1) for k in (0, 1)]
    return (
        docs.select("id", text.alias("text"), F.sha2(drawn.cast("binary"), 256).alias("digest"))
        .withColumn("n", F.regexp_count("text", F.lit(_UNIT)).cast("long"))
        .withColumn("form", F.when(plain, "plain").when(draw(3) % 100 < 100 * suffix_first, "spm").otherwise("psm"))
        .select("id", "text", "n", "form", F.least(*cuts).alias("first"), F.greatest(*cuts).alias("last"))
    )


def fill_in_middle(docs: DataFrame, seed: int = 42, share: float = 0.5, suffix_first: float = 0.8, with_text: bool = True) -> DataFrame:
    """Rearrange a ``share`` of the documents, ``suffix_first`` of them with the suffix in front.

    ``docs`` has ``id`` and ``text``; other columns are ignored. Returns one row per row of
    ``docs``: ``(id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256,
    output)``, where ``n`` counts units, the two lengths count code points (NULL if plain)
    and ``output`` is NULL unless ``with_text``.

    The draw depends on ``seed`` and ``id`` alone. NULL texts count as empty; empty texts
    and texts that hold a mark stay plain. Rows that share an id are told apart by their
    texts, and equal rows give equal results, one for each.
    """
    cut = cut_documents(docs, seed, share, suffix_first)
    digest = F.sha2(F.col("text").cast("binary"), 256)
    length = F.lit(None).cast("long")
    output = F.col("text") if with_text else F.lit(None).cast("string")
    plain = cut.where("form = 'plain'").select(
        "id", "n", "form", length.alias("prefix_chars"), length.alias("middle_chars"),
        digest.alias("output_sha256"), digest.alias("restored_sha256"), output.alias("output"),
    )

    key = f"id {docs.schema['id'].dataType.simpleString()}, version long, n long, form string"
    lengths = "prefix_chars long, middle_chars long, output_sha256 string"
    others = cut.where("form != 'plain'").select("id", F.xxhash64("text").alias("version"), "n", "form", "first", "last", "text")
    pieces = others.mapInArrow(_cut_pieces, f"{key}, place long, piece binary")
    sorted_as_output = pieces.repartition("id", "version").sortWithinPartitions("id", "version", "place")
    read = map_rows(sorted_as_output, _reader(with_text), f"{key}, place long, piece binary, copies long, {lengths}, output string")
    sorted_as_text = read.sortWithinPartitions("id", "version", "place")
    restored = map_rows(sorted_as_text, _restore, f"{key}, {lengths}, restored_sha256 string, output string")
    return plain.unionByName(restored.drop("version"))


def _cut_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of each document with their places in the output; the first of a part begins with its mark."""
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"))
        keys = batch.select(["id", "version", "n", "form"])
        schema = pa.schema([*keys.schema, ("place", pa.int64()), ("piece", pa.binary())])
        begins = words.begins.tolist()
        rows = zip(*(c.to_pylist() for c in keys.columns), batch["first"].to_pylist(), batch["last"].to_pylist(), strict=True)

        def pieces() -> Iterator[tuple]:
            for k, (*key, first, last) in enumerate(rows):
                # ends[i] is where the first i units end; white space behind the last word is one more unit
                ends = np.concatenate([[begins[k]], words.ends[words.first[k] : words.first[k + 1]], [begins[k + 1]]])
                parts = {PREFIX: (0, first), MIDDLE: (first, last), SUFFIX: (last, key[2])}
                place = 0
                for mark in _ORDER[key[3]]:
                    a, b = parts[mark]
                    cuts = [*range(a, b, _PIECE_UNITS), b] if b > a else [a, a]
                    for i, j in zip(cuts, cuts[1:], strict=False):
                        piece = words.data[ends[i] : ends[j]].tobytes()
                        yield *key, place, mark.encode() + piece if i == a else piece
                        place += 1

        yield from write_rows(pieces(), schema, 2000)


def _reader(with_text: bool) -> Callable[[Iterator[tuple]], Iterator[tuple]]:
    """Read outputs piece by piece: digest them, and give each piece its place in the original text.

    Behind a document's pieces comes a row with its digest and lengths and the place -1.
    Pieces of equal rows lie side by side, so only the first of each place is read.
    """
    marks = {mark.encode(): part for part, mark in enumerate(_ORIGINAL)}

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, pieces in groupby(rows, key=lambda row: row[:4]):
            digest, chars, output = hashlib.sha256(), [0, 0, 0], []
            part, copies, previous = 0, 0, -1
            for *_, place, piece in pieces:
                copies += place == 0
                if place == previous:
                    continue
                previous = place
                digest.update(piece)
                if with_text:
                    output.append(piece)
                if piece[:3] in marks:
                    part, piece = marks[piece[:3]], piece[3:]
                chars[part] += len(piece.decode())
                yield *key, (part << 40) + place, piece, *[None] * 5
            yield *key, -1, None, copies, chars[0], chars[1], digest.hexdigest(), b"".join(output).decode() if with_text else None

    return read


def _restore(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Digest each text from its pieces in their original order."""
    for key, pieces in groupby(rows, key=lambda row: row[:4]):
        *_, copies, prefix_chars, middle_chars, output_sha256, output = next(pieces)
        digest = hashlib.sha256()
        for row in pieces:
            digest.update(row[5])
        for _ in range(copies):
            yield *key, prefix_chars, middle_chars, output_sha256, digest.hexdigest(), output

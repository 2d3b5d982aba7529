"""Remove passages that repeat earlier ones, found through difference-cover anchors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.llm.words import Words, mix, slices
from tallyhall.sources.scratch import staged


def difference_cover(period: int) -> list[int]:
    """The first smallest set of residues whose differences reach every residue modulo ``period``.

    For any two places there is then a shift below ``period`` that moves both onto the set.
    """
    for size in range(1, period + 1):
        for rest in combinations(range(1, period), size - 1):
            cover = (0, *rest)
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return list(cover)
    return []


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20, period: int = 13
) -> DataFrame:
    """Cut every run of ``length`` words that also starts earlier out of the texts.

    Earlier means in a document of smaller id, or further up in the same one. Words are
    separated by white space and compared as they are; runs are judged on the texts as
    given, not on what is left of them. Returns ``(id, n_words, n_removed, text)`` per row
    that has an id, with what is left of the text in its own white space. A NULL text
    stays NULL and has no words. Different texts under one id count as parts of one
    document, in the order of a hash of theirs; equal rows are not copies of each other.
    Other columns are ignored.

    Only runs of ``length - period + 1`` words that start at a difference cover modulo
    ``period`` are hashed at first. Any two equal runs of ``length`` words hold such an
    anchor at the same offset, so only the runs around anchors that occur twice are hashed
    whole, and the first place of each is kept. What a task finds repeated among its own
    texts is settled there and sent on under spread keys, so a passage that many documents
    share brings one row per batch of documents to its key.
    """
    if not 1 <= period <= length:
        raise ValueError("the period must lie between 1 and the length")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    texts = _with_bases(texts)
    buckets = 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = "bucket int, keys array<long>, ids array<long>, places array<int>"

    anchors = _unpacked(texts.mapInArrow(_anchors(length - period + 1, period, buckets), packed))
    twice = anchors.withColumn("n", F.count("*").over(Window.partitionBy("bucket", "key"))).where("known or n > 1")
    around = twice.groupBy("id").agg(F.collect_set("place").alias("anchors"))

    runs = _unpacked(texts.join(around, "id").mapInArrow(_runs(length, period, buckets), packed))
    order = Window.partitionBy("bucket", "key").orderBy("id", "place")
    later = runs.withColumn("n", F.rank().over(order)).where("known or n > 1")
    repeats = later.groupBy("id").agg(F.collect_set("place").alias("repeats"))

    return texts.join(repeats, "id", "left").mapInArrow(_cut(length), "id long, n_words long, n_removed long, text string")


def _with_bases(texts: DataFrame) -> DataFrame:
    """Add ``base``, the place in its document at which each text begins.

    It is 0 unless an id has several different texts: these lie one behind the other, so a
    place belongs to one of them only. There is room for 2**31 characters under one id.
    """
    repeated = texts.groupBy("id").count().where("count > 1")
    version = F.xxhash64("text").alias("version")
    versions = texts.join(repeated, "id", "left_semi").select("id", version, F.coalesce(F.length("text"), F.lit(0)).alias("room")).distinct()
    before = Window.partitionBy("id").orderBy("version").rowsBetween(Window.unboundedPreceding, -1)
    bases = staged(versions.select("id", "version", F.sum("room").over(before).alias("base")).where("base > 0"), "bases")
    if bases.isEmpty():
        return texts.withColumn("base", F.lit(0).cast("long"))
    placed = texts.withColumn("version", version).join(bases, ["id", "version"], "left")
    return placed.select("id", "text", F.coalesce("base", F.lit(0)).cast("long").alias("base"))


def _unpacked(packed: DataFrame) -> DataFrame:
    """One row per hash, dealt out by bucket. Lists travel at little more than half the size of such rows."""
    rows = packed.repartition("bucket").select("bucket", F.explode(F.arrays_zip("keys", "ids", "places")).alias("x"))
    place = F.when(F.col("x.places") < 0, -1 - F.col("x.places")).otherwise(F.col("x.places"))
    return rows.select("bucket", F.col("x.keys").alias("key"), F.col("x.ids").alias("id"), place.alias("place"), (F.col("x.places") < 0).alias("known"))


def _settled(keys: np.ndarray, ids: np.ndarray, places: np.ndarray, buckets: int, all_known: bool) -> pa.RecordBatch:
    """A batch's hashes in one row per bucket. Of equal ones, the first by id and place keeps its
    key; those behind it are known to repeat, which a place of -1 - place marks, and get keys
    of their own. With ``all_known``, the first is known to repeat as well."""
    order = np.lexsort((places, ids, keys))
    keys, ids, places = keys[order], ids[order], places[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    group = np.cumsum(new) - 1
    first = np.flatnonzero(new)[group]
    behind = (ids != ids[first]) | (places != places[first])
    known = behind | (np.bincount(group, behind)[group] > 0) if all_known else behind
    keys = np.where(behind, mix(keys + mix(ids.astype(np.uint64)) + places.astype(np.uint64)), keys)
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort((places, ids, bucket))
    kinds, at = np.unique(bucket[order], return_index=True)
    edges = pa.array(np.append(at, len(keys)).astype(np.int32))
    places = np.where(known, -1 - places, places).astype(np.int32)
    lists = (pa.ListArray.from_arrays(edges, pa.array(x[order])) for x in (keys.view(np.int64), ids, places))
    return pa.RecordBatch.from_arrays([pa.array(kinds), *lists], ["bucket", "keys", "ids", "places"])


def _joined(parts: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    return [np.concatenate(x) for x in zip(*parts, strict=True)]


def _anchors(width: int, period: int, buckets: int):
    """A task that hashes the runs of ``width`` words at cover places."""
    covered = np.isin(np.arange(period), difference_cover(period))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for piece in slices([batch], "text"):
                h, text, place = Words(piece.column("text")).windows(width)
                on = covered[place % period]
                parts.append((h[on], piece.column("id").to_numpy()[text[on]], place[on] + piece.column("base").to_numpy()[text[on]]))
            yield _settled(*_joined(parts), buckets, all_known=True)

    return anchors


def _runs(length: int, period: int, buckets: int):
    """A task that hashes the runs of ``length`` words around each text's repeated anchors."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for piece in slices([batch], "text"):
                words = Words(piece.column("text"))
                text, anchor = _own(piece, "anchors", words)
                near = np.zeros(len(words.starts) + 1, dtype=np.int64)  # +1 where a stretch of starts begins, -1 behind it
                at = words.first[text] + anchor
                np.add.at(near, np.maximum(at - period + 1, words.first[text]), 1)
                np.add.at(near, at + 1, -1)
                h, text, place = words.windows(length)
                on = np.cumsum(near)[words.first[text] + place] > 0
                parts.append((h[on], piece.column("id").to_numpy()[text[on]], place[on] + piece.column("base").to_numpy()[text[on]]))
            yield _settled(*_joined(parts), buckets, all_known=False)

    return runs


def _cut(length: int):
    """A task that removes the words of repeated runs from each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            words = Words(piece.column("text"))
            text, place = _own(piece, "repeats", words)
            edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
            np.add.at(edges, words.first[text] + place, 1)
            np.add.at(edges, words.first[text] + place + length, -1)
            gone = np.cumsum(edges)[:-1] > 0
            total = np.append(0, np.cumsum(gone))
            removed = total[words.first[1:]] - total[words.first[:-1]]
            texts = piece.column("text")
            if removed.any():
                kept = texts.to_pylist()
                for d in np.flatnonzero(removed):
                    kept[d] = _without(words, d, gone)
                texts = pa.array(kept, pa.string())
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(words.counts), pa.array(removed), texts.cast(pa.string())], ["id", "n_words", "n_removed", "text"]
            )

    return cut


def _own(piece: pa.RecordBatch, column: str, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The places in a column of lists that lie in the row's own text, each with its row and counted from the text's first word."""
    lists = piece.column(column)
    row = pc.list_parent_indices(lists).to_numpy()
    place = lists.flatten().to_numpy().astype(np.int64) - piece.column("base").to_numpy()[row]
    own = (place >= 0) & (place < words.counts[row])
    return row[own], place[own]


def _without(words: Words, d: int, gone: np.ndarray) -> str:
    """Text ``d`` less the words marked ``gone`` and the white space behind each."""
    a, b = words.first[d], words.first[d + 1]
    stops = np.append(words.starts[a + 1 : b], words.ends[b - 1])
    keep = np.ones(words.begins[d + 1] - words.begins[d] + 1, dtype=np.int64)
    drop = np.zeros_like(keep)
    np.add.at(drop, words.starts[a:b][gone[a:b]] - words.begins[d], 1)
    np.add.at(drop, stops[gone[a:b]] - words.begins[d], -1)
    inside = np.cumsum(drop)[:-1] == 0
    return words.data[words.begins[d] : words.begins[d + 1]][inside].tobytes().decode()

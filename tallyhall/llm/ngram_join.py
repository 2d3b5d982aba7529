"""Join texts whose word n-gram sets are similar, by MinHash banding and exact checks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.components import components
from tallyhall.llm.words import Words, mix, slices
from tallyhall.sources.scratch import staged

#: Most rows and n-grams of one block of texts that a task compares with another block.
BLOCK_TEXTS, BLOCK_NGRAMS = 1024, 500_000

#: Pairs of texts that a task compares in the time that one more group costs it.
PAIRS_PER_GROUP = 20_000


def band_plan(similarity: float, recall: float, most_hashes: int = 150) -> tuple[int, int]:
    """Bands and hashes per band with which a pair of just ``similarity`` shares a band with probability ``recall``.

    Longer bands bring fewer chance candidates but need more bands; the longest that
    ``most_hashes`` allow are taken.
    """
    plans = []
    for rows in range(1, most_hashes + 1):
        shared = similarity**rows
        bands = 1 if shared == 1 else math.ceil(math.log(1 - recall) / math.log(1 - shared))
        if bands * rows > most_hashes:
            break
        plans.append((bands, rows))
        if shared == 1:
            break
    if not plans:
        raise ValueError(f"{most_hashes} hashes cannot find pairs of similarity {similarity} with recall {recall}")
    return plans[-1]


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct word n-grams, text by text, and where each text's begin.

    A text of fewer than ``n`` words has one n-gram, all its words; a text without words
    has none.
    """
    words = Words(texts)
    h, text, _ = words.windows(n)
    short = (words.counts > 0) & (words.counts < n)
    if short.any():
        inside = np.repeat(short, words.counts)
        place = np.arange(len(inside)) - np.repeat(words.first[:-1], words.counts)
        value = (words.hashes * mix(place.astype(np.uint64) + np.uint64(1)))[inside]
        whole = np.add.reduceat(value, np.cumsum(words.counts[short]) - words.counts[short])
        h, text = np.concatenate([h, mix(whole)]), np.concatenate([text, np.flatnonzero(short)])
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    h, text = h[new], text[new]
    return h, np.searchsorted(text, np.arange(len(texts) + 1))


def similar_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, similarity: float = 0.8, recall: float = 0.999
) -> DataFrame:
    """Class and number of links of every document.

    Two documents are linked if the Jaccard similarity of their sets of word ``n``-grams
    is at least ``similarity``; documents connected by links form a class. Returns one row
    ``(id, same_as, class_id, n_links)`` per id: ``same_as`` is the smallest id with the
    same n-gram set, ``class_id`` the smallest id of the class, and ``n_links`` counts the
    linked documents, copies included.

    Documents without words (NULL, empty or blank text) have no links and form classes of
    their own. Rows without an id take no part; of rows repeated under one id, one text counts, the same throughout.
    Other columns are ignored.

    Documents with equal sets are reduced to one representative first. Representatives
    that share a band are joined into candidate clusters without listing their pairs.
    A cluster's texts then meet once, or, in a long chain of loosely similar texts, only
    those that share a band do; either way in blocks of bounded size, where pairs are
    verified on the full sets. A pair just at the threshold is missed with probability
    ``1 - recall`` at most; every link that is reported is exact up to 64-bit hashes.
    """
    bands, rows = band_plan(similarity, recall)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    sketches = staged(
        texts.mapInArrow(_sketcher(n, bands, rows), "id long, set_a long, set_b long, n_grams long, bands array<long>"), "sketches"
    )
    sets = ["set_a", "set_b"]
    ids = sketches.groupBy("id").agg(F.min(F.struct(*sets)).alias("s")).select("id", "s.*")
    same = staged(ids.groupBy(*sets).agg(F.min("id").alias("same_as"), F.count("*").alias("copies")), "same")
    members = ids.join(same, sets).select("id", "same_as", "copies")

    first = sketches.join(same.select(F.col("same_as").alias("id"), "copies", *sets), ["id", *sets]).dropDuplicates(["id"])
    banded = first.select("id", F.posexplode("bands").alias("band", "value"))
    hubs = banded.groupBy("band", "value").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    clusters = components(banded.join(hubs, ["band", "value"]).select("id", "hub"))
    clusters = clusters.unionByName(clusters.select(F.col("component").alias("node"), "component").distinct())

    found = staged(_verified(texts, first.join(clusters.toDF("id", "cluster"), "id"), n, similarity), "links")
    links = found.groupBy("id").agg(F.sum("partners").alias("partners"))
    classes = components(found.select("id", "label"))
    return (
        members.join(links.withColumnRenamed("id", "same_as"), "same_as", "left")
        .join(classes.toDF("same_as", "class_id"), "same_as", "left")
        .select(
            "id",
            "same_as",
            F.coalesce("class_id", "same_as").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
        )
    )


def _sketcher(n: int, bands: int, rows: int):
    """A task that gives each text the key of its n-gram set and its band hashes."""
    random = np.random.default_rng(5)
    factors = random.integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            grams, first = ngram_sets(piece.column("text"), n)
            sizes = np.diff(first)
            some = np.flatnonzero(sizes)
            ids = piece.column("id").to_numpy()
            keys = _set_keys(grams, first, ids)
            banded = np.zeros((len(some), bands), dtype=np.uint64)
            if len(some):
                at = first[some]
                for b in range(bands):
                    for r in range(rows):
                        least = np.minimum.reduceat(grams * factors[b * rows + r], at)
                        banded[:, b] = mix(banded[:, b] + least)
            per = np.where(sizes > 0, bands, 0)
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(per)).astype(np.int32), pa.array(banded.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), *(pa.array(k.view(np.int64)) for k in keys), pa.array(sizes), lists],
                ["id", "set_a", "set_b", "n_grams", "bands"],
            )

    return sketch


def _verified(texts: DataFrame, candidates: DataFrame, n: int, similarity: float) -> DataFrame:
    """Links inside the clusters: per text and block ``(id, partners, label)``, the copies of the
    texts linked to it and the smallest id that links connect it to there."""
    rows = (
        _meetings(staged(candidates.select("id", "cluster", "copies", "n_grams", "bands"), "candidates"))
        .join(texts, "id")
        .select("id", "cluster", "band", "value", "copies", "earlier", "block", "at.a", "at.b", "text")
    )

    def verify(table: pa.Table) -> pa.Table:
        table = _one_text_each(table, n)
        ids = table.column("id").to_numpy()
        linked = _linked(table.column("text"), n, similarity)
        block = table.column("block").to_numpy()
        if table.column("a")[0].as_py() != table.column("b")[0].as_py():
            linked &= block[:, None] != block[None, :]
        for shared in _columns(table.column("earlier")):  # these pairs have met in an earlier band
            linked &= shared[:, None] != shared[None, :]
        label = np.arange(len(ids))
        while True:
            least = np.minimum(label, np.where(linked, label[None, :], len(ids)).min(axis=1))
            least = least[least]
            if (least == label).all():
                break
            label = least
        partners = linked @ table.column("copies").to_numpy()
        some = linked.any(axis=1)
        return pa.table({"id": ids[some], "partners": partners[some].astype(np.int64), "label": ids[label[some]]})

    return rows.groupBy("cluster", "band", "value", "a", "b").applyInArrow(verify, "id long, partners long, label long")


def _meetings(candidates: DataFrame) -> DataFrame:
    """Which texts are compared: a row for every text, group and pair of the group's blocks it is in.

    A group is a cluster (``band`` is -1), or the texts of a cluster that share one band.
    Clusters of several blocks are split into the latter where that is less work;
    ``earlier`` then holds the text's hashes of all earlier bands, since a pair counts in
    the first band that it shares. Bands with the same texts as an earlier one are left out.
    """
    size = (
        F.count("*").alias("n"),
        F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_grams") / BLOCK_NGRAMS)).alias("blocks"),
    )
    clusters = candidates.groupBy("cluster").agg(*size)
    banded = candidates.join(clusters.where("blocks > 1").select("cluster"), "cluster").select(
        "id", "cluster", "copies", "n_grams", "bands", F.posexplode("bands").alias("band", "value")
    )
    sharing = (
        banded.groupBy("band", "value")  # texts that share a band are in one cluster
        .agg(*size, F.min("cluster").alias("cluster"), F.min("id").alias("least"), F.bit_xor(F.xxhash64("id")).alias("texts"))
        .where("n > 1")
        .groupBy("cluster", "n", "least", "texts")
        .agg(F.min(F.struct("band", "value", "blocks")).alias("first"))
        .select("cluster", "n", "first.*")
    )
    pairs = sharing.groupBy("cluster").agg(F.sum(F.col("n") * F.col("n") + PAIRS_PER_GROUP).alias("pairs"))
    split = clusters.join(pairs, "cluster").where("pairs < n * n").select("cluster")
    whole = candidates.join(clusters.join(split, "cluster", "left_anti"), "cluster").select(
        "id", "cluster", F.lit(-1).alias("band"), F.lit(0).cast("long").alias("value"), "copies", "blocks",
        F.array().cast("array<long>").alias("earlier"),
    )
    parts = banded.join(sharing.join(split, "cluster", "left_semi").drop("cluster"), ["band", "value"]).select(
        "id", "cluster", "band", "value", "copies", "blocks", F.slice("bands", F.lit(1), F.col("band")).alias("earlier")
    )
    at = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("a"), F.greatest("block", other).alias("b")),
    )
    return whole.unionByName(parts).withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn("at", F.explode(at))


def _columns(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as a matrix with a row for each place in them."""
    values = lists.combine_chunks().flatten().to_numpy()
    return values.reshape(len(lists), -1).T


def _one_text_each(table: pa.Table, n: int) -> pa.Table:
    """One row per id, ordered by id: of different texts, the one with the least set key."""
    ids = table.column("id").to_numpy()
    if len(np.unique(ids)) == len(ids):
        return table.sort_by("id")
    keys = np.concatenate([_set_keys(*ngram_sets(piece.column("text"), n), piece.column("id").to_numpy()) for piece in slices(table.to_batches(), "text")], axis=1)
    order = np.lexsort((keys[1].view(np.int64), keys[0].view(np.int64), ids))
    return table.take(order[np.append(True, np.diff(ids[order]) != 0)])


def _set_keys(grams: np.ndarray, first: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Two hashes of each text's n-gram set; those of texts without words all differ."""
    keys = np.stack([mix(ids.astype(np.uint64)), ~ids.astype(np.uint64)])
    some = np.flatnonzero(np.diff(first))
    if len(some):
        keys[0, some] = np.add.reduceat(grams, first[some])
        keys[1, some] = np.add.reduceat(mix(grams ^ np.uint64(77)), first[some])
    return keys


def _linked(texts: pa.ChunkedArray, n: int, similarity: float) -> np.ndarray:
    """Which pairs of the texts are similar, as a matrix; the diagonal is false."""
    grams, first = ngram_sets(texts, n)
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(grams, kind="stable")
    grams, text = grams[order], text[order]
    new = np.append(True, grams[1:] != grams[:-1])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    text, column = text[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
    width = 4096
    for begin in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, [begin, begin + width])
        part = np.zeros((len(sizes), width), dtype=np.float32)
        part[text[a:b], column[a:b] - begin] = 1
        common += part @ part.T
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(linked, False)
    return linked

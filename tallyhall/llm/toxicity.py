"""Score texts for toxicity with a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.words import ALPHANUMERIC, Words, slices

#: Terms are hashed to so many buckets; a word's first bytes of these lengths are terms too.
BUCKETS, PREFIXES = 1 << 22, range(4, 9)


def hashed_terms(texts: pa.Array | pa.ChunkedArray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every distinct term of each text: its words in lower case, and their beginnings.

    ``known`` may mark the buckets that matter; others are then left out.
    """
    words = Words(pc.utf8_lower(texts), ALPHANUMERIC)
    text = np.repeat(np.arange(len(texts)), words.counts)
    both = []
    for hashes in (words.hashes, *words.prefixes(PREFIXES)):
        bucket = (hashes % np.uint64(BUCKETS)).astype(np.int64)
        on = slice(None) if known is None else known[bucket]
        both.append(text[on] * BUCKETS + bucket[on])
    both = np.unique(np.concatenate(both))
    return both % BUCKETS, both // BUCKETS


@dataclass
class FactorizationMachine:
    """A weight for each chosen term, and a vector whose products weigh each pair of terms."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, bucket: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
        """Probability of each text, from the buckets of its distinct terms."""
        at = np.searchsorted(self.terms, bucket)
        at[at == len(self.terms)] = 0
        known = self.terms[at] == bucket if len(self.terms) else np.zeros(len(bucket), bool)
        at, text = at[known], text[known]
        z = self.bias + np.bincount(text, self.weights[at], minlength=n_texts)
        for v in self.vectors.T:
            total = np.bincount(text, v[at], minlength=n_texts)
            z += (total**2 - np.bincount(text, v[at] ** 2, minlength=n_texts)) / 2
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train(
    bucket: np.ndarray, text: np.ndarray, toxic: np.ndarray, most_terms: int = 2048, factors: int = 4, epochs: int = 60, seed: int = 2
) -> FactorizationMachine:
    """Fit the machine by Adam on the terms that tell the two classes apart best.

    Terms are ranked by how many standard errors their share in toxic texts lies from
    that in the others; a term must occur in three texts.
    """
    r = np.random.default_rng(seed)
    n, ones = len(toxic), max(1, int(toxic.sum()))
    kinds, column = np.unique(bucket, return_inverse=True)
    found = np.bincount(column, minlength=len(kinds))
    found_toxic = np.bincount(column, toxic[text], minlength=len(kinds))
    p, q, rate = (found_toxic + 0.5) / (ones + 1), (found - found_toxic + 0.5) / (n - ones + 1), (found + 1) / (n + 2)
    apart = np.abs(p - q) / np.sqrt(rate * (1 - rate) * (1 / ones + 1 / max(1, n - ones)))
    apart[found < 3] = 0
    chosen = np.sort(np.argsort(-apart, kind="stable")[: min(most_terms, int((apart > 3).sum()))])
    place = np.full(len(kinds), -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((n, len(chosen)), dtype=np.float32)
    on = place[column] >= 0
    x[text[on], place[column[on]]] = 1

    values = [np.zeros(1, np.float32), np.zeros(len(chosen), np.float32), r.normal(0, 0.01, (len(chosen), factors)).astype(np.float32)]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs):
        order = r.permutation(n)
        for k in range(0, n, 256):
            rows, step = x[order[k : k + 256]], step + 1
            total = rows @ values[2]
            z = values[0] + rows @ values[1] + (total**2 - rows @ values[2] ** 2).sum(axis=1) / 2
            off = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic[order[k : k + 256]]).astype(np.float32) / len(rows)
            slopes = [
                off.sum(keepdims=True),
                rows.T @ off + 1e-4 * values[1],
                rows.T @ (off[:, None] * total) - (rows.T @ off)[:, None] * values[2] + 1e-3 * values[2],
            ]
            for v, g, a, b in zip(values, slopes, first, second, strict=True):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                v -= 0.02 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(kinds[chosen], float(values[0][0]), values[1].astype(float), values[2].astype(float))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_texts: int = 2000) -> FactorizationMachine:
    """Train on the texts of ``docs`` (``id``, ``text``) that ``labels`` (``id``, ``toxic``) marks 0 or 1.

    At most ``most_texts`` of either label are used, those that come first by a hash of
    their id. Their terms, not their texts, are collected. Ids with both labels count as toxic.
    """
    marked = labels.where("id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic"))
    # a limit after a sort is taken in every partition first, so no task sorts all ids of a label
    clean, toxic = (marked.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(most_texts) for label in (0, 1))
    sample = clean.unionByName(toxic)
    texts = docs.where("text is not null").join(F.broadcast(sample), "id").select("id", "toxic", "text")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            bucket, text = hashed_terms(piece.column("text"))
            edges = np.searchsorted(text, np.arange(piece.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(edges, pa.array(bucket.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([piece.column("id"), piece.column("toxic").cast(pa.int32()), lists], ["id", "toxic", "terms"])

    table = texts.mapInArrow(terms, f"id {dict(texts.dtypes)['id']}, toxic int, terms array<int>").toArrow().sort_by("id").combine_chunks()
    lists = table.column("terms").combine_chunks()
    text = pc.list_parent_indices(lists).to_numpy().astype(np.int32)
    return train(lists.flatten().to_numpy(), text, table.column("toxic").to_numpy().astype(float))


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability that each text is toxic, as ``(id, score)`` per row.

    A NULL text counts as empty, and a text without known terms has the score that the
    bias gives. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(BUCKETS, dtype=bool)
        known[machine.terms] = True
        for piece in slices(batches, "text"):
            found = machine.scores(*hashed_terms(piece.column("text"), known), piece.num_rows)
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(found)], ["id", "score"])

    return rows.mapInArrow(score, f"id {dict(rows.dtypes)['id']}, score double")

"""Name the language of texts with a small convolutional network over their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.llm.words import slices, text_bytes

#: Bytes of a window, size of a byte's embedding, and number of filters of each width.
WINDOW, EMBEDDING, FILTERS, WIDTHS = 256, 8, 10, (2, 3, 4)

#: Windows of one training step.
BATCH = 128


@dataclass
class ByteNetwork:
    """Byte embeddings, filters of several widths, their maximum over a window, and a softmax."""

    labels: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Every filter's response at each place of each window of bytes."""
        n, places = len(windows), WINDOW - max(WIDTHS) + 1
        spans = np.lib.stride_tricks.sliding_window_view(self.embedding[windows].reshape(n, -1), max(WIDTHS) * EMBEDDING, axis=1)
        return (spans[:, ::EMBEDDING].reshape(n * places, -1) @ self.filters).reshape(n, places, -1)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Of each label for each window, with the highest responses as features."""
        pooled = np.concatenate([self.responses(windows[k : k + 16]).max(axis=1) for k in range(0, len(windows), 16)])
        z = np.maximum(pooled + self.bias, 0) @ self.output + self.output_bias
        z -= z.max(axis=1, keepdims=True)
        return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def cut_windows(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows, the last of each filled up with zeros, and each window's text."""
    lengths = np.diff(begins)
    counts = -(-lengths // WINDOW)
    text = np.repeat(np.arange(len(lengths)), counts)
    start = begins[text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    at = start[:, None] + np.arange(WINDOW)
    inside = at < begins[text + 1][:, None]
    return np.where(inside, data[np.where(inside, at, 0)] if len(data) else 0, 0).astype(np.uint8), text


def train(texts: pa.Array, labels: list[str], steps: int = 500, seed: int = 3) -> ByteNetwork:
    """Fit the network by Adam on random windows of the texts, of any length from a few bytes up."""
    r = np.random.default_rng(seed)
    data, begins = text_bytes(texts)
    some = np.flatnonzero(np.diff(begins) > 0)
    known = sorted(set(labels))
    target = np.array([known.index(x) for x in labels])
    kinds = [some[target[some] == k] for k in range(len(known))]
    present = [k for k, x in enumerate(kinds) if len(x)]
    span, n_filters = max(WIDTHS) * EMBEDDING, FILTERS * len(WIDTHS)
    open_ = np.concatenate([np.repeat(np.arange(span) < w * EMBEDDING, FILTERS).reshape(span, FILTERS) for w in WIDTHS], axis=1)
    shapes = [(256, EMBEDDING), (span, n_filters), (n_filters,), (n_filters, len(known)), (len(known),)]
    values = [(r.normal(0, s, shape)).astype(np.float32) for s, shape in zip((0.5, 0.2, 0, 0.1, 0), shapes, strict=True)]
    values[1] *= open_
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    for step in range(1, steps + 1 if present else 1):
        y = r.choice(present, BATCH)
        docs = np.array([r.choice(kinds[k]) for k in y])
        sizes = np.minimum(np.where(r.random(BATCH) < 0.5, WINDOW, r.integers(6, WINDOW, BATCH)), np.diff(begins)[docs])
        starts = begins[docs] + (r.random(BATCH) * (np.diff(begins)[docs] - sizes + 1)).astype(np.int64)
        at = starts[:, None] + np.arange(WINDOW)
        inside = np.arange(WINDOW) < sizes[:, None]
        windows = np.where(inside, data[np.where(inside, at, 0)], 0)

        found = ByteNetwork(known, *values).responses(windows)
        places, pooled = found.argmax(axis=1), np.maximum(found.max(axis=1) + values[2], 0)
        z = pooled @ values[3] + values[4]
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(BATCH), y] -= 1
        p /= BATCH
        back = (p @ values[3].T) * (pooled > 0)
        spans = windows[np.arange(BATCH)[:, None, None], places[:, :, None] + np.arange(max(WIDTHS))]
        seen = values[0][spans].reshape(BATCH, n_filters, span)
        to_filters = np.einsum("bf,bfs->sf", back, seen) * open_
        to_bytes = np.zeros_like(values[0])
        np.add.at(to_bytes, spans, (back[:, :, None] * values[1].T).reshape(*spans.shape, EMBEDDING))
        slopes = [to_bytes, to_filters, back.sum(axis=0), pooled.T @ p, p.sum(axis=0)]
        for v, g, a, b in zip(values, slopes, first, second, strict=True):
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            v -= 0.01 * (1 - 0.9 * step / steps) * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(known, *values)


def fit_language_network(labelled: DataFrame, most_texts: int = 1000, excerpts: int = 80) -> ByteNetwork:
    """Train on ``labelled`` rows of ``id``, ``text`` and ``lang``, at most ``most_texts`` of each language.

    The rows are those that come first by a hash of their id, so the sample is bounded
    and does not depend on the order of the input. Texts longer than ``excerpts`` windows
    are represented by so many, spread evenly from their beginning to their end. Rows
    without text or language are left out.
    """
    usable = labelled.where("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = usable.select("id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= most_texts)
    spread = F.transform(
        F.sequence(F.lit(0), F.lit(excerpts - 1)),
        lambda k: F.col("text").substr((k * (F.length("text") - WINDOW) / max(1, excerpts - 1)).cast("int") + 1, F.lit(WINDOW)),
    )
    text = F.when(F.length("text") > excerpts * WINDOW, F.array_join(spread, " ")).otherwise(F.col("text"))
    sample = usable.join(F.broadcast(chosen.select("id").distinct()), "id").select(text.alias("text"), "lang", "id")
    table = sample.toArrow().sort_by([("id", "ascending"), ("lang", "ascending")])
    return train(table.column("text"), table.column("lang").to_pylist())


def name_languages(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The most probable language of each text, and its probability.

    Returns ``(id, lang_pred, score)`` per row. Every byte of the text counts: it is cut
    into windows, whose log probabilities are averaged. A text that is NULL or has no
    letter is ``und`` with score 0, as is every text if the network knows no language.
    Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).otherwise("").alias("text"),
    )

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            windows, text = cut_windows(*text_bytes(piece.column("text")))
            found, score = np.full(piece.num_rows, "und", dtype=object), np.zeros(piece.num_rows)
            if len(windows) and network.labels:
                some = np.unique(text)
                mean = np.add.reduceat(network.log_probabilities(windows), np.searchsorted(text, some)) / np.bincount(text)[some][:, None]
                p = np.exp(mean - mean.max(axis=1, keepdims=True))
                found[some] = np.array(network.labels, dtype=object)[p.argmax(axis=1)]
                score[some] = 1 / p.sum(axis=1)
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(found, pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    return rows.mapInArrow(name, f"id {dict(rows.dtypes)['id']}, lang_pred string, score double")

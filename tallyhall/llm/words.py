"""Words of Arrow text columns as numpy arrays of hashes, a batch at a time.

Inside a task, texts arrive as Arrow arrays whose characters lie in one buffer. Words are
found and hashed there with array operations, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: For each byte, whether it belongs to a word: all but space and the controls 9 to 13.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: For each byte, whether it belongs to a word of letters and digits (every byte of a
#: character beyond ASCII counts as a letter).
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_ODD = np.uint64(0x9E3779B97F4A7C15)
_PERIOD = 1 << 16
_BYTE_VALUES = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = np.concatenate([[np.uint64(1)], np.full(_PERIOD - 1, _ODD)]).cumprod(dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of their bits can serve as a hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Words:
    """The words of some texts, in order: the longest runs of ``word_bytes`` in each.

    Word ``k`` has the bytes ``data[starts[k]:ends[k]]`` and the hash ``hashes[k]``; the
    words of text ``d`` are ``first[d]`` up to ``first[d + 1]``, and its bytes begin at
    ``begins[d]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray = NOT_SPACE):
        self.data, self.begins = text_bytes(texts)
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = word_bytes[self.data]
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.begins] = True
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, self.begins)

    @cached_property
    def hashes(self) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        words = np.cumsum(lengths) - lengths  # where each begins once the bytes between words are left out
        place = np.arange(lengths.sum()) - np.repeat(words, lengths)
        values = _BYTE_VALUES[self.data[place + np.repeat(self.starts, lengths)]] * _POWERS[place & (_PERIOD - 1)]
        return mix(np.add.reduceat(values, words))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def prefixes(self, lengths: range) -> Iterator[np.ndarray]:
        """For each of some ascending lengths, hashes of the words' first bytes up to it."""
        h = np.ones(len(self.starts), dtype=np.uint64)
        for k in range(lengths[-1]):
            at = np.minimum(self.starts + k, self.ends - 1)
            h += np.where(self.starts + k < self.ends, _BYTE_VALUES[self.data[at]] * _POWERS[k + 1], np.uint64(0))
            if k + 1 in lengths:
                yield mix(h + np.uint64(k))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words inside one text, with each run's text and first word's place in it."""
        total = max(0, len(self.hashes) - n + 1)
        h = np.zeros(total, dtype=np.uint64)
        for k in range(n):
            h += self.hashes[k : k + total] * _POWERS[k + 1]
        text = np.repeat(np.arange(len(self.counts)), self.counts)[:total]
        place = np.arange(total) - self.first[text]
        inside = place + n <= self.counts[text]
        return mix(h[inside]), text[inside], place[inside]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    found = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return found, at - at[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most_bytes`` of ``column``, or a single longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(lengths) // most_bytes
        begins = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(begins, begins[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)

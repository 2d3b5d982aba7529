"""Tokenize documents and pack them into full training sequences by bin completion."""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.words import slices
from tallyhall.sources.scratch import staged

#: How byte-level BPE vocabularies of 50,257 ids split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts that stand for one id of their own, whatever is around them.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

#: Where that pattern always splits: before a single space between two other characters.
_BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")

#: Pieces that one task packs, and words whose ids a task remembers.
SHARD_PIECES, KNOWN_WORDS = 8_000, 400_000


class WordTokenizer:
    """Token ids of texts, with the ids of recent words remembered.

    ``ranks`` is the text of a rank file: a base64 token and its id on each line.
    """

    def __init__(self, ranks: bytes):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}).encode_ordinary
        self._known: dict[str, bytes] = {}
        self._special = {token: array("I", [i]).tobytes() for token, i in SPECIAL_TOKENS.items()}

    def ids(self, text: str) -> bytes:
        """The text's ids as native 32-bit integers."""
        for token, its_id in self._special.items():
            if token in text:
                return its_id.join(map(self.ids, text.split(token)))
        words = _BETWEEN_WORDS.split(text)
        known = self._known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > KNOWN_WORDS:
                known.clear()
            for w in words:
                if w not in known:
                    known[w] = array("I", self._encode(w)).tobytes()
            return b"".join([known[w] for w in words])


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Pack every document into as few sequences of at most ``length`` tokens as the search finds.

    A document is its token ids and then ``end_id``; a NULL text counts as empty. Documents
    of more than ``length`` ids are cut into pieces of that length, the first taking what
    is over. Returns a row ``(id, piece, start, length, ids_crc32, sequence_id, offset)``
    per piece, and its ``ids`` if asked for: ``start`` counts the document's ids before the
    piece, ``offset`` the sequence's. Rows without an id, and rows repeated under one id,
    are packed like all others. Other columns are ignored.

    ``ranks_file`` is a file of token ranks on this machine; it is sent to the executors.
    Pieces are dealt out evenly by a hash to groups of about ``SHARD_PIECES``, and each
    group is packed by one task, so no group grows with the input.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(ranks_file)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    schema = "id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    pieces = staged(texts.mapInArrow(_pieces(ranks_file.rsplit("/", 1)[-1], length, end_id, with_ids), schema), "pieces")
    shards = max(1, round(pieces.count() / SHARD_PIECES))
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(shards)))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("id", "ascending"), ("piece", "ascending")])
        sequence, offset = complete_bins(table.column("length").to_numpy(), length)
        sequence += table.column("shard")[0].as_py() << 32
        return table.drop_columns(["shard"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return dealt.groupBy("shard").applyInArrow(pack, schema + ", sequence_id long, offset long")


def _pieces(ranks_name: str, length: int, end_id: int, with_ids: bool):
    """A task that tokenizes texts and cuts their ids into pieces."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(ranks_name), "rb") as f:
            tokenizer = WordTokenizer(f.read())
        end = array("I", [end_id]).tobytes()
        for batch in slices(batches, "text"):
            rows, blocks = [], []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = tokenizer.ids(text) + end
                n = len(ids) // 4
                starts = [0, *range(n % length or length, n, length)]
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], n], strict=True)):
                    block = ids[4 * a : 4 * b]
                    rows.append((doc, k, a, b - a, zlib.crc32(block)))
                    blocks.append(block)
            columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [pa.int64(), pa.int32(), *[pa.int64()] * 3], strict=True)]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                edges = np.append(0, np.cumsum([len(b) // 4 for b in blocks])).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(edges, pa.array(np.frombuffer(b"".join(blocks), dtype=np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return pieces


def complete_bins(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item, for lengths in descending order and bins of ``room``.

    The largest item left opens a bin, and the best filling found for the rest of the bin
    completes it. Items of one length are alike, so a filling is used for as many bins as
    the items left allow.
    """
    counts = np.bincount(lengths, minlength=room + 1)
    first = np.append(0, np.cumsum(counts[::-1]))[:-1][::-1].copy()  # the next free item of each length
    bins, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    largest = room
    while True:
        while largest and not counts[largest]:
            largest -= 1
        if not largest:
            return bins, offsets
        counts[largest] -= 1
        items = [largest, *best_filling(counts, room - largest)]
        counts[largest] += 1
        kinds, each = np.unique(items, return_counts=True)
        times = int((counts[kinds] // each).min())
        at = 0
        for x in items:
            free = slice(first[x], first[x] + times)
            bins[free], offsets[free] = np.arange(used, used + times), at
            first[x] += times
            at += x
        counts[kinds] -= each * times
        used += times


def best_filling(counts: np.ndarray, room: int, most_steps: int = 300) -> list[int]:
    """Lengths that together fill ``room`` best, out of ``counts`` items of each length.

    Branch and bound. The best-fit filling, always the largest item that fits, is the
    first incumbent. Fillings are then tried from their largest item down. One item that
    fills the room dominates all other fillings, and two that do dominate those of more;
    a branch ends when all smaller items together could not beat the incumbent's waste.
    After ``most_steps`` branches the incumbent stands.
    """
    best, waste = _best_fit(counts, room)
    free, steps = counts.copy(), 0

    def search(left: int, largest: int, taken: list[int]) -> None:
        nonlocal best, waste, steps
        steps += 1
        if left < waste:
            best, waste = taken, left
        sizes = np.flatnonzero(free[: min(largest, left) + 1])
        if not waste or not sizes.size:
            return
        if sizes[-1] == left:
            best, waste = [*taken, left], 0
            return
        partners = left - sizes
        exact = sizes[(partners <= sizes) & (free[partners] > (partners == sizes))]
        if exact.size:
            best, waste = [*taken, int(exact[-1]), left - int(exact[-1])], 0
            return
        reach = np.cumsum(sizes * free[sizes])
        for x, most in zip(sizes[::-1].tolist(), reach[::-1].tolist(), strict=True):
            if not waste or steps >= most_steps or left - most >= waste:
                return
            free[x] -= 1
            search(left - x, x, [*taken, x])
            free[x] += 1

    if waste:
        search(room, room, [])
    return best


def _best_fit(counts: np.ndarray, room: int) -> tuple[list[int], int]:
    """Fill ``room`` with the largest item that fits, again and again; the items and what stays free."""
    taken: list[int] = []
    for x in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        times = min(int(counts[x]), room // x)
        taken += [x] * times
        room -= x * times
        if not room:
            break
    return taken, room

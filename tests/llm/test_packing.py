"""Packing: token ids against the plain tokenizer, every piece placed once, few sequences."""

import os
import zlib

import numpy as np
import pytest

from tallyhall.llm.packing import best_filling, complete_bins, pack_documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def plain():
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: [*t.encode(text or "", add_special_tokens=False).ids, 0]


def test_pieces_hold_the_ids_and_fill_sequences_without_gaps(spark, plain, made_up_words):
    texts = {i: " ".join(made_up_words(i, 10 + i * 7 % 900)) for i in range(200)}
    texts |= {300: None, 301: "", 302: "  two  spaces \n\n and\tthe rest's end ", 303: "<|endoftext|> it's <|endoftext|><|endoftext|>\n <|endoftext"  + "|>  12 o’clock  x　 y \x1c z\x85 q", 304: "long " * 9000}
    rows = [(i, t, 5) for i, t in texts.items()] + [(300, None, 5), (None, "no id", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    got = pack_documents(docs, RANKS, with_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for x in got:
        by_doc.setdefault(x.id, []).append(x)
        by_sequence.setdefault(x.sequence_id, []).append(x)
        assert len(x.ids) == x.length <= 2048 and zlib.crc32(np.array(x.ids, "<u4").tobytes()) == x.ids_crc32
    assert len(by_doc.pop(300)) == 2 and plain("no id") == by_doc.pop(None)[0].ids
    for i, pieces in by_doc.items():
        pieces.sort(key=lambda x: x.piece)
        assert [x.piece for x in pieces] == list(range(len(pieces)))
        assert sum((x.ids for x in pieces), []) == plain(texts[i]), i
        assert [x.start for x in pieces] == [sum(y.length for y in pieces[:k]) for k in range(len(pieces))]
    for pieces in by_sequence.values():
        pieces.sort(key=lambda x: x.offset)
        assert [x.offset for x in pieces] == [sum(y.length for y in pieces[:k]) for k in range(len(pieces))]
        assert sum(x.length for x in pieces) <= 2048
    assert len(by_sequence) == -(-sum(x.length for x in got) // 2048)


def test_bins_are_few_for_many_kinds_of_lengths():
    r = np.random.default_rng(1)
    for lengths in (r.integers(1, 2049, 5000), r.lognormal(6, 1, 8000).clip(1, 2048).astype(int), np.full(999, 700), np.ones(5000, int), np.zeros(0, int)):
        lengths = np.sort(lengths)[::-1]
        bins, offsets = complete_bins(lengths, 2048)
        filled = np.bincount(bins, lengths, minlength=1)
        assert (filled <= 2048).all() and len(np.unique(bins * 4096 + offsets)) == len(lengths)
        at_least = max(-(-lengths.sum() // 2048), (lengths > 1024).sum(), len(lengths) // 2 if (lengths == 700).all() else 0)
        assert len(np.unique(bins)) <= at_least * 1.01 + 1


def test_best_filling_finds_exact_sums_beyond_best_fit():
    counts = np.bincount([7, 6, 6, 4, 3], minlength=20)
    assert sum(best_filling(counts, 15)) == 15
    assert best_filling(counts, 2) == []


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0

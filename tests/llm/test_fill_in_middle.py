"""Rearranged documents against a plain version, on texts made up for the tests."""

import hashlib
import re
from collections import Counter

from tallyhall.llm.fill_in_middle import fill_in_middle

UNIT = re.compile("[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(i, text, share, suffix_first):
    text = text or ""
    units = UNIT.findall(text)
    h = [int(sha(f"42:{'' if i is None else i}")[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 100 * share:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 100 * suffix_first:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def check(spark, rows, share=0.5, suffix_first=0.8):
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "id long, text string, output string, place int")
    got = Counter(tuple(r) for r in fill_in_middle(docs, share=share, suffix_first=suffix_first).collect())
    want = Counter()
    for i, text in rows:
        n, form, p, m, output = expected(i, text, share, suffix_first)
        want[(i, n, form, p, m, sha(output), sha(text or ""), output)] += 1
    assert got == want
    return {form for _, _, form, *_ in got}


def test_every_form_and_odd_texts(spark):
    texts = ["one two  three\n", " \t ", "", None, "é ü x 😀 z", "a <P> b", "x< S>", "\x1cq\x1f r\x0b", "w", " lead", "a\nb\n\nc  "]
    assert check(spark, [(i, texts[i % len(texts)]) for i in range(300)]) == {"plain", "psm", "spm"}


def test_repeated_ids_equal_rows_and_very_long_texts(spark):
    long_text = " ".join(f"w{i}é" for i in range(25_000)) + "\n"
    rows = [(1, "same id one"), (1, "same id two"), (1, "same id two"), (None, "no id at all"), (2, long_text), (2, long_text), (3, long_text * 3), (4, " " * 50_000)]
    assert "plain" not in check(spark, rows, share=1.0, suffix_first=0.5)
    check(spark, rows, share=1.0, suffix_first=0.0)


def test_empty_table_and_no_text(spark):
    check(spark, [])
    docs = spark.createDataFrame([(1, "a b c d")], "id long, text string")
    assert fill_in_middle(docs, share=1.0, with_text=False).first()["output"] is None

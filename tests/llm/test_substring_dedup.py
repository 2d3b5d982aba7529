"""Passage removal against a plain scan over all runs of words, on made-up texts."""

import random

from tallyhall.llm.substring_dedup import difference_cover, drop_repeated_passages


def expected(texts, length=20):
    seen, out = set(), {}
    for i in sorted(texts):
        words = (texts[i] or "").split()
        gone = set()
        for k in range(len(words) - length + 1):
            run = tuple(words[k : k + length])
            if run in seen:
                gone.update(range(k, k + length))
            seen.add(run)
        out[i] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    return out


def test_removes_what_a_plain_scan_removes(spark, made_up_words):
    r = random.Random(5)
    passages = [made_up_words(k, r.choice([19, 20, 21, 33, 80])) for k in range(12)]
    texts = {}
    for i in range(300):
        words = made_up_words(1000 + i, r.choice([0, 3, 40, 150]))
        for _ in range(r.choice([0, 1, 3])):
            at = r.randrange(len(words) + 1)
            words[at:at] = r.choice(passages)
        texts[i * 7 % 1000] = r.choice([" ", "\n", " \t"]).join(words)
    texts |= {2000: None, 2001: "", 2002: "same " * 50, 2003: texts[7], 2004: texts[7], 2005: " ".join(made_up_words(1, 50000)), 1999: "é " * 21}
    rows = [(i, t, 0) for i, t in texts.items()] + [(None, texts[7], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int").repartition(5)
    got = {x.id: (x.n_words, x.n_removed, (x.text or "").split()) for x in drop_repeated_passages(docs).collect()}
    assert got == expected(texts)


def test_untouched_texts_keep_their_white_space(spark):
    docs = spark.createDataFrame([(1, " a\n\nb "), (2, "x " * 25 + "\nend")], "doc_id long, text string")
    got = {x.id: x.text for x in drop_repeated_passages(docs).collect()}
    assert got == {1: " a\n\nb ", 2: "x end"}


def test_rows_repeated_under_one_id_and_empty_tables(spark, made_up_words):
    text = " ".join(made_up_words(1, 60))
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [x.n_removed for x in drop_repeated_passages(docs).collect()] == [0, 0]
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_different_texts_under_one_id(spark, made_up_words):
    a, b, c, short, late = (made_up_words(k, 100) for k in range(5))
    rows = [(1, a), (2, [*short[:3]]), (2, [*b[:40], *a[10:40]]), (2, [*c[:30], *a[50:80], *c[30:]]), (3, late), (4, [*c[:25], *late[:19]]), (2, None)]
    docs = spark.createDataFrame([(i, " ".join(w) if w else None) for i, w in rows], "doc_id long, text string").coalesce(1)
    got = sorted((x.id, (x.text or "").rstrip(), x.n_words, x.n_removed) for x in drop_repeated_passages(docs).collect())
    left = [(1, a, 0), (2, [], 0), (2, short[:3], 0), (2, b[:40], 30), (2, c, 30), (3, late, 0), (4, late[:19], 25)]
    assert got == sorted((i, " ".join(w), len(w) + n, n) for i, w, n in left)


def test_cover_reaches_all_differences():
    assert difference_cover(13) == [0, 1, 3, 9]
    for period in range(1, 12):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))

"""The n-gram join against all pairs compared one by one, on made-up texts."""

import random

from tallyhall.llm import ngram_join
from tallyhall.llm.ngram_join import band_plan, similar_texts


def ngrams(text, n=5):
    words = (text or "").split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1)))


def expected(texts, similarity=0.8):
    sets = {i: ngrams(t) for i, t in texts.items()}
    links = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j])} for i in sets}
    out = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()] - seen:
                seen.add(j)
                todo.append(j)
        out[i] = (min([j for j in sets if sets[j] == sets[i] and sets[i]], default=i), min(seen), len(links[i]))
    return out


def test_classes_and_links_match_all_pairs(spark, made_up_words):
    r = random.Random(3)
    texts = {}
    for k in range(40):
        base = made_up_words(k, r.choice([3, 5, 12, 60, 200]))
        for _ in range(r.choice([1, 1, 2, 6])):
            words = list(base)
            for _ in range(r.choice([0, 0, 1, 2, 5])):
                words[r.randrange(len(words))] = f"edit{r.randrange(99)}"
            texts[len(texts)] = " ".join(words)
    texts |= {900: None, 901: "", 902: " \n", 903: " \n", 904: "one", 905: "one", 906: " ".join(made_up_words(99, 30000)), 907: "one two"}
    rows = [(i, t, "x") for i, t in texts.items()] + [(None, "one", "x"), (904, "one", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_grams string")
    got = {x.id: (x.same_as, x.class_id, x.n_links) for x in similar_texts(docs).collect()}
    assert got == expected(texts)


def test_large_groups_are_compared_in_blocks(spark, made_up_words):
    base = made_up_words(1, 100)
    texts = {i: " ".join([*base[:50], f"edit{i}", *base[50:]]) for i in range(1500)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {(x.class_id, x.n_links) for x in similar_texts(docs).collect()} == {(0, 1499)}


def test_long_chain_is_compared_where_texts_share_a_band(spark, made_up_words, monkeypatch):
    """Each text is similar to the next one only; all of them form one class."""
    monkeypatch.setattr(ngram_join, "PAIRS_PER_GROUP", 0)
    words = made_up_words(4, 4 * 1200 + 60)
    docs = spark.createDataFrame([(i, " ".join(words[4 * i : 4 * i + 60])) for i in range(1200)], "doc_id long, text string")
    got = {x.id: (x.class_id, x.n_links) for x in similar_texts(docs).collect()}
    assert got == {i: (0, 1 if i in (0, 1199) else 2) for i in range(1200)}


def test_of_two_texts_under_one_id_one_counts_throughout(spark, made_up_words):
    """Whichever text of an id counts, it has a near copy, so there is always one link."""
    rows = []
    for k in range(12):
        a, b = made_up_words(2 * k, 80), made_up_words(2 * k + 1, 80)
        rows += [(10 * k, a), (10 * k, b), (10 * k + 1, [*a, "more"]), (10 * k + 2, [*b, "more"])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    links = {x.id: x.n_links for x in similar_texts(docs).collect()}
    assert all(links[10 * k] == 1 == links[10 * k + 1] + links[10 * k + 2] for k in range(12))


def test_empty_table(spark):
    assert similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_band_plan_reaches_the_recall():
    bands, rows = band_plan(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 150

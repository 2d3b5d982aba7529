"""Odd rows, mixture targets and held-out accuracy on small texts made up for the tests."""

from itertools import product
from math import prod

from pyspark.sql import functions as F

from tallyhall.llm.language_id import fit_language_network, name_languages
from tallyhall.llm.quality_rules import judge_documents, text_statistics, vote_probabilities
from tallyhall.llm.source_mix import mix_sources


def test_statistics_of_odd_texts(spark):
    rows = [(1, "a b c a b c"), (2, None), (3, ""), (4, "x!\nx!\n\n#"), (None, "a")]
    got = {x.id: (x.n_words, x.n_repeat_words, x.n_dup_lines, x.n_symbols) for x in judge_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (6, 6, 0, 0), 2: (0, 0, 0, 0), 3: (0, 0, 0, 0), 4: (3, 0, 1, 1), None: (1, 0, 0, 0)}


def test_statistics_of_a_text_of_millions_of_words(spark):
    counting = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(3_000_000)), lambda i: F.conv(i, 10, 36)), " ")
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.concat(counting, F.lit(" 1 2 3 4")).alias("text"))
    found = text_statistics(docs).first()
    assert (found["n_words"], found["n_repeat_words"]) == (3_000_004, 8)


def test_votes_recover_how_accurate_the_rules_are(spark):
    """Votes in the proportions that rules of known accuracy would give, one of them no better than chance."""
    good = [(0.002, 0.05, 0.948)] * 4 + [(0.3, 0.4, 0.3)]  # against, abstaining, for
    bad = [(0.7, 0.1, 0.2), (0.6, 0.2, 0.2), (0.5, 0.1, 0.4), (0.3, 0.1, 0.6), (0.3, 0.4, 0.3)]
    chances = {
        votes: (0.8 * prod(g[v + 1] for g, v in zip(good, votes)), 0.2 * prod(b[v + 1] for b, v in zip(bad, votes)))
        for votes in product((-1, 0, 1), repeat=5)
    }
    patterns = spark.createDataFrame([(list(v), round(1e6 * sum(p))) for v, p in chances.items()], "votes array<int>, n long").where("n > 0")
    found = {tuple(r["votes"]): r["quality"] for r in vote_probabilities(patterns, [0.002] * 4 + [0.3]).collect()}
    wrong = sum(sum(chances[v]) for v, q in found.items() if (q >= 0.5) != (chances[v][0] > chances[v][1]))
    off = sum(sum(chances[v]) * abs(q - chances[v][0] / sum(chances[v])) for v, q in found.items())
    assert wrong < 0.01 and off < 0.03
    # the rule that votes at random decides nothing
    assert abs(found[1, 1, 1, 1, -1] - found[1, 1, 1, 1, 1]) < 0.1


def test_statistics_of_an_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_mixture_meets_capped_targets(spark):
    sized = spark.createDataFrame([(i, "a" if i < 100 else None, 10) for i in range(1000)], "id long, source string, size long")
    weights = spark.createDataFrame([("a", 1), (None, 1)], "source string, weight int")
    rows = mix_sources(sized, weights).collect()
    assert sum(x.size * x.times for x in rows if x.source == "a") == 3000
    assert abs(sum(x.size * x.times for x in rows if x.source is None) - 7000) <= 10


def test_languages_of_unseen_texts(spark):
    words = {"en": "the of and that with ", "de": "der und nicht schön über "}
    rows = [(i, words[k] * (i % 7 + 2), k) for i, k in enumerate(["en", "de"] * 20)]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    asked = spark.createDataFrame([(1, "und der schön nicht"), (2, "that and the with of"), (3, None), (4, "12 !")], "doc_id long, text string")
    assert {x.id: x.lang_pred for x in name_languages(asked, fit_language_network(docs)).collect()} == {1: "de", 2: "en", 3: "und", 4: "und"}

"""Toxicity of unseen texts, on two harmless words that are made up to be toxic only together."""

import random

from tallyhall.llm.toxicity import fit_toxicity, score_toxicity


def made_up_texts(n, seed, draw):
    r = random.Random(seed)
    rows = []
    for i in range(n):
        some = r.choice([[], ["grubling"], ["hillfolk"], ["grubling", "hillfolk"]])
        words = draw(seed * 10_000 + i, 30, 400) + some
        r.shuffle(words)
        rows.append((i, " ".join(words), int(len(some) == 2)))
    return rows


def test_pairs_of_terms_are_learned(spark, made_up_words):
    known, unseen = (spark.createDataFrame(made_up_texts(n, s, made_up_words), "id long, text string, toxic int") for n, s in ((1200, 1), (400, 2)))
    machine = fit_toxicity(known.select("id", "text"), known.select("id", "toxic"))
    found = score_toxicity(unseen, machine, id_col="id").join(unseen.select("id", "toxic"), "id").collect()
    assert sum((x.score >= 0.7) == x.toxic for x in found) >= 0.97 * 400


def test_odd_rows_have_a_score(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, ""), (None, "x " * 100_000)], "doc_id long, text string").selectExpr("*", "'x' as score")
    machine = fit_toxicity(docs.selectExpr("doc_id as id", "text"), spark.createDataFrame([(1, 1), (1, 0), (None, 1), (3, None)], "id long, toxic int"))
    found = score_toxicity(docs, machine).collect()
    assert len(found) == 5 and all(0 <= x.score <= 1 for x in found)
    nothing = fit_toxicity(docs.selectExpr("doc_id as id", "text").limit(0), spark.createDataFrame([], "id long, toxic int"))
    assert score_toxicity(docs, nothing).count() == 5 and score_toxicity(docs.limit(0), machine).count() == 0

"""Every stage of the corpus pipeline, and all in a row, on small documents made up for the tests."""

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, times string, id string, copy int"


@pytest.fixture
def table(spark):
    def build(texts, source=lambda i: "ab"[i % 2]):
        rows = [(i, t, "en", source(i) if i is not None else None, len(t or ""), "x", "y", 5) for i, t in texts]
        return spark.createDataFrame(rows, SCHEMA)

    return build


def texts_of(docs):
    return {x.doc_id: x.text for x in docs.collect()}


def test_only_texts_without_letters_go(spark, table):
    docs = table([(1, "some words"), (2, None), (3, ""), (4, "12 + 3"), (5, "über " * 50_000), (None, "no id"), (6, "again"), (6, "again")])
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert sorted(x.doc_id for x in kept.collect()) == [1, 5, 6, 6] and kept.columns == docs.columns


def test_first_of_near_copies_stays(spark, table, made_up_words):
    words = made_up_words(1, 200)
    other = " ".join(made_up_words(2, 200))
    docs = table([(4, " ".join(words)), (7, " ".join(words)), (2, " ".join([*words[:-1], "end"])), (3, other), (5, ""), (6, None), (8, "")])
    kept = pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(texts_of(kept)) == [2, 3, 5, 6, 8] and kept.columns == docs.columns


def test_passages_stay_where_they_occur_first(spark, table, made_up_words):
    passage, own = made_up_words(1, 30), [made_up_words(k, 10) for k in (2, 3)]
    docs = table([(1, " ".join(own[0] + passage)), (2, " ".join(passage + own[1])), (3, " ".join(passage)), (4, None)])
    kept = pipeline.cut_repeated_passages(spark, docs, "")
    assert {i: t.split() for i, t in texts_of(kept).items()} == {1: own[0] + passage, 2: own[1]}
    assert all(x.n_chars == len(x.text) for x in kept.collect()) and kept.columns == docs.columns


def test_documents_repeat_as_the_mixture_takes_them(spark, table):
    docs = table([(i, "five words in each text") for i in range(100)], lambda i: "a" if i < 10 else None)
    mixed = pipeline.mix_by_source(spark, docs, "")
    counts = {x.source: x["count"] for x in mixed.groupBy("source").count().collect()}
    assert counts == {"a": 30, None: 70} and mixed.columns == docs.columns


def test_whole_pipeline(spark, table, made_up_words, tmp_path):
    texts = [(i, " ".join(made_up_words(i // 2, 300))) for i in range(40)] + [(90, None), (91, "7"), (None, "no id")]
    table(texts).write.parquet(f"{tmp_path}/some/documents.parquet")
    packed = pipeline.run(spark, f"{tmp_path}/some").collect()
    assert {x.doc_id for x in packed} == set(range(0, 40, 2))
    filled = {}
    for x in packed:
        assert len(x.ids) == x.length
        filled[x.sequence_id] = filled.get(x.sequence_id, 0) + x.length
    assert packed and max(filled.values()) <= 2048
    table(texts).limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert pipeline.run(spark, f"{tmp_path}/none").count() == 0

"""The corpus jobs: each applies one operator to a whole table with production settings.

Every function takes ``(spark, root)`` and reads ``<root>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhall.llm.fill_in_middle import fill_in_middle
from tallyhall.llm.html_text import main_text
from tallyhall.llm.language_id import fit_language_network, name_languages
from tallyhall.llm.ngram_join import similar_texts
from tallyhall.llm.packing import pack_documents
from tallyhall.llm.quality_rules import judge_documents
from tallyhall.llm.source_mix import mix_sources
from tallyhall.llm.substring_dedup import drop_repeated_passages
from tallyhall.llm.toxicity import fit_toxicity, score_toxicity
from tallyhall.llm.vector_search import nearest_vectors

_SPACE = r"\x20\x09-\x0D"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_ranks() -> str:
    """The rank file of the 50,257-id byte-level vocabulary, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _fold(doc_id: Column, folds: int) -> Column:
    """The part of a fixed split of documents that one belongs to."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def documents_by_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts over every document's words and lines, and whether it is kept.

    Documents of under 50 words, or with over half of their words in repeated runs, fail
    outright; the others are kept if the weighted votes of all rules speak for them.
    """
    found = judge_documents(table(spark, root, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select(
        F.col("id").alias("doc_id"),
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & F.col("good")).alias("kept"),
        "quality",
    )


def documents_by_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic; a third of the documents is held out of training."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = _fold(F.col("doc_id"), 3) == 1
    labels = table(spark, root, "labels").where(~held_out).select(F.col("doc_id").alias("id"), "toxic")
    found = score_toxicity(docs, fit_toxicity(docs.where(~held_out).withColumnRenamed("doc_id", "id"), labels))
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def documents_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out of training."""
    docs = table(spark, root, "documents")
    held_out = _fold(F.col("doc_id"), 4) == 2
    network = fit_language_network(docs.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    found = name_languages(docs, network).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mixture takes from each document, with sources weighed 1, 2, 3 in turn and repeated 3 times at most."""
    size = F.regexp_count("text", F.lit(f"[^{_SPACE}]+"))
    sized = table(spark, root, "documents").select(F.col("doc_id").alias("id"), "source", F.coalesce(size, F.lit(0)).alias("size"))
    found = mix_sources(sized, alternating_weights(table(spark, root, "documents")))
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source")


def alternating_weights(docs: DataFrame) -> DataFrame:
    """A weight for each source: 1, 2, 3, 1 and so on in the order of their names, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().withColumn("weight", (place - 1) % 3 + 1)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class of near copies and number of links of every document (five-word shingles, similarity 0.8)."""
    return similar_texts(table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once runs of 20 words that occur earlier are cut, as a digest of its words."""
    left = drop_repeated_passages(table(spark, root, "documents"))
    words = F.regexp_replace(F.coalesce("text", F.lit("")), f"^[{_SPACE}]+|[{_SPACE}]+$", "")
    one_space = F.regexp_replace(words, f"[{_SPACE}]+", " ")
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(one_space, 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2,048 tokens."""
    return pack_documents(table(spark, root, "documents"), token_ranks()).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    found = main_text(table(spark, root, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    found = nearest_vectors(table(spark, root, "embeddings"), "vec_id % 100 = 0")
    return found.withColumnRenamed("id", "vec_id").select("query_id", "rank", "vec_id", "score")


def documents_with_middles_moved(spark: SparkSession, root: str) -> DataFrame:
    """Form, lengths and digests of every document, half of them rearranged with their middle last."""
    docs = table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    return fill_in_middle(docs, with_text=False).withColumnRenamed("id", "doc_id").drop("output")

"""From raw documents to packed training sequences, in stages that each write a table.

Stages take ``(spark, docs, root)`` and return a DataFrame; all but the last return the
columns of ``documents``. Between stages the result is written as Parquet and read again,
so a lost executor never costs more than the stage that was running.

Documents are told apart by ``doc_id``: rows without one go in the first stage, and rows
repeated under one stay together. A NULL source is a source of its own, and columns that
``documents`` has besides its usual ones are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm.language_id import fit_language_network, name_languages
from tallyhall.llm.ngram_join import similar_texts
from tallyhall.llm.packing import pack_documents
from tallyhall.llm.queries import alternating_weights, token_ranks
from tallyhall.llm.source_mix import mix_sources
from tallyhall.llm.substring_dedup import drop_repeated_passages
from tallyhall.sources.scratch import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language the network can tell: the likeliest beats all others together.

    Texts without any letter go as well. Of 2,499 texts that the network had not seen, only one
    of three letters scored less.
    """
    network = fit_language_network(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    named = name_languages(docs.select("doc_id", "text"), network).where("lang_pred != 'und' and score >= 0.5")
    return docs.join(named.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each class of near copies."""
    others = similar_texts(docs).where("id != class_id").select(F.col("id").alias("doc_id"))
    return docs.join(others, "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents without the passages that occur earlier; those of which nothing is left go."""
    left = drop_repeated_passages(docs).where("n_words > n_removed").select(F.col("id").alias("doc_id"), "text")
    rest = docs.select([c for c in docs.columns if c != "text"]).dropDuplicates(["doc_id"])
    return left.join(rest, "doc_id").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mixture of sources takes it."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    times = mix_sources(docs.select(F.col("doc_id").alias("id"), "source", size.alias("size")), alternating_weights(docs))
    taken = times.where("times > 0").select(F.col("id").alias("doc_id"), F.col("times").cast("int").alias("times")).dropDuplicates(["doc_id"])
    repeats = taken.select("doc_id", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc_id")
    return docs.join(repeats, "doc_id").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2,048."""
    return pack_documents(docs, token_ranks(), with_ids=True).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order over the ``documents`` table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)

"""From raw documents to token ids: filter, deduplicate, clean, mix and encode a corpus.

Each stage takes the documents that the one before it left, as a table of its own, so a
run can be looked at, and taken up again, between any two stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatframes.llm import bpe_trie, jaccard_join, quality_ranking, secret_scan, source_mix
from chatframes.llm.storage import stored


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking, learnt from the labels table, lets pass."""
    ranking = quality_ranking.fit_ranking(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality_ranking.score_documents(docs, ranking, score_col="_score")
    return scored.where(F.col("_score") >= ranking.passing).drop("_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones: that with the smallest id."""
    return jaccard_join.keep_one_of_each(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets blanked and lengths brought up to date."""
    return secret_scan.blank_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.take_mix(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return bpe_trie.encode(docs).drop("text", "n_chars")


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("source mix", mix_to_weights),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

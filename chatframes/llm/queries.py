"""The corpus operators as jobs over a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatframes.llm import (bpe_trie, importance_sampling, jaccard_join, line_dedup, nearest_vectors, passage_dedup,
                            quality_ranking, secret_scan, source_mix, suffix_dedup, top_products, unigram_trie)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _covered(spans: str) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once every repeated 400-byte string is cut."""
    cut = suffix_dedup.remove_repeated_strings(_table(spark, root, "documents"), length=400)
    return cut.select("doc_id", (F.length("kept") + _covered("spans")).alias("n_bytes"),
                      _covered("spans").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return nearest_vectors.nearest_vectors(_table(spark, root, "embeddings"), k=5, every=50)


def best_matching_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best other embeddings of every hundredth one, by inner product of whole numbers."""
    return top_products.top_inner_products(_table(spark, root, "embeddings"), k=10, every=100, scale=1024)


def unigram_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram tokens of each document."""
    return unigram_trie.count_tokens(_table(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    return source_mix.mix_sources(_table(spark, root, "documents")).drop("copies")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality score, learnt from labels of three quarters of the documents."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    ranking = quality_ranking.fit_ranking(docs, _table(spark, root, "labels").where(~held_out))
    return (quality_ranking.score_documents(docs, ranking)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = secret_scan.find_secrets(_table(spark, root, "documents"))
    counts = [number(kind) for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    encoded = bpe_trie.encode(_table(spark, root, "documents").select("doc_id", "text")).drop("text")
    return bpe_trie.decode(encoded).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def copied_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages of 50 words copied from earlier documents are cut."""
    cut = passage_dedup.remove_copied_passages(_table(spark, root, "documents"), length=50)
    return cut.select("doc_id", "n_words", _covered("spans").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of shingles and its group of near copies."""
    return jaccard_join.group_similar(_table(spark, root, "documents"), n=5, percent=75)


def common_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once lines of 40 characters that five documents hold are dropped."""
    cut = line_dedup.drop_common_lines(_table(spark, root, "documents"), min_docs=5, min_chars=40)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark's texts."""
    return importance_sampling.draw_like_target(_table(spark, root, "documents"), _table(spark, root, "benchmark"), percent=10)

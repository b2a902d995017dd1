"""The operators of this package applied to the tables of a folder, with production parameters.

Each function takes (spark, source), where ``source`` holds one Parquet table per name, and
returns its whole result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressmetrics.llm import (byte_bpe, divergence_audit, embedding_dedup, hilbert_sharding, language_id, lexical_search,
                              license_scan, ngram_join, quality_classifier, source_mixing, toxicity, url_blocking, vector_search)

GOOD = 0.7   # quality score from which a document counts as good
TOXIC = 0.5  # toxicity from which a document counts as toxic


def _read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def _held_out() -> Column:
    return (~language_id.kept_for_learning(F.col("doc_id"))).alias("held_out")


def nearest_by_inner_product(spark: SparkSession, source: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = _read(spark, source, "embeddings")
    return vector_search.top_k_search(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, source, "documents")
    model = language_id.fit_language_model(docs.where(language_id.kept_for_learning(F.col("doc_id"))))
    return language_id.identify_languages(docs.select("doc_id", "text"), model).select("doc_id", _held_out(), "lang_pred", "score")


def similar_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate links and groups of all vectors."""
    return embedding_dedup.near_duplicate_vectors(_read(spark, source, "embeddings"))


def page_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block every page, aliases included."""
    return url_blocking.url_verdicts(_read(spark, source, "pages"))


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return ngram_join.near_duplicate_groups(_read(spark, source, "documents"))


def token_digests(spark: SparkSession, source: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    ranks = byte_bpe.load_ranks()
    coded = byte_bpe.encode_and_decode(_read(spark, source, "documents"), ranks)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of every document."""
    mix = source_mixing.mix_sources(_read(spark, source, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, source, "documents").select("doc_id", "text")
    network = quality_classifier.fit_quality(docs.where(language_id.kept_for_learning(F.col("doc_id"))).join(
        _read(spark, source, "labels").select("doc_id", "quality"), "doc_id"))
    return quality_classifier.score_quality(docs, network).select(
        "doc_id", _held_out(), F.col("quality_score").alias("score"), (F.col("quality_score") >= GOOD).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = license_scan.scan_licenses(_read(spark, source, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"), F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Eight shards of all documents along a Hilbert curve over source, language and length."""
    placed = hilbert_sharding.hilbert_shards(_read(spark, source, "documents"), ["source", "lang", "n_bytes"], shards=8)
    return placed.select("doc_id", (F.col("n_bytes") + 1).alias("size"), "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def documents_for_items(spark: SparkSession, source: str) -> DataFrame:
    """The ten documents whose words match each benchmark item best."""
    return lexical_search.ranked_search(_read(spark, source, "documents"), _read(spark, source, "benchmark"), k=10)


def source_differences(spark: SparkSession, source: str) -> DataFrame:
    """How the sources of each language differ, and by which words."""
    return divergence_audit.source_divergence(_read(spark, source, "documents"))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = _read(spark, source, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    machine = toxicity.fit_toxicity(docs, _read(spark, source, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, machine).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))

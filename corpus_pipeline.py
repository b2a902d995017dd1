"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, source) and returns what it keeps.  ``docs`` has the columns
of the ``documents`` table; ``source`` is the folder that holds it and ``labels``.  Stages
are written as Parquet and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressmetrics.llm import byte_bpe, language_id, ngram_join, quality_classifier, source_mixing
from pressmetrics.llm.components import join_ids
from pressmetrics.llm.queries import GOOD
from pressmetrics.session import checkpoint_folder, cut_lineage

SURE = 0.3  # below this, neither the family nor the language of a text is clear


def keep_good(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that the quality classifier, fitted to the labels, takes for good."""
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "quality")
    learn = docs.select("doc_id", "text").where(language_id.kept_for_learning(F.col("doc_id"))).join(labels, "doc_id")
    scored = quality_classifier.score_quality(docs, quality_classifier.fit_quality(learn))
    return scored.where(F.col("quality_score") >= GOOD).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents in a recognisable language, with that language as ``lang``."""
    model = language_id.fit_language_model(docs.where(language_id.kept_for_learning(F.col("doc_id"))))
    found = language_id.identify_languages(docs, model)
    clear = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= SURE)
    return found.where(clear).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    Of rows that repeat a doc_id, any one stays.
    """
    groups = cut_lineage(ngram_join.near_duplicate_groups(docs).select("doc_id", "component_id"))
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    single = join_ids(docs, copies.union(repeated).distinct(), "left_anti")
    first = join_ids(docs, repeated.join(copies, "doc_id", "left_anti"), "left_semi").dropDuplicates(["doc_id"])
    return single.select(docs.columns).union(first.select(docs.columns))


def mix(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    copies = source_mixing.mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    return join_ids(docs, copies).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    ranks = byte_bpe.load_ranks()
    coded = byte_bpe.encode_and_decode(docs, ranks)
    return coded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good),
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources to target weights", mix),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; their tables stay in a new shared folder."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""Turn raw documents into training tokens, one stage after another.

Every stage takes (session, documents, table folder) and works on all that the stage before it kept.
All but the last return documents with their columns unchanged. Quality and language are decided row by
row. Documents without an id are never taken for copies or leaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.byte_bpe import encode_text, vocabulary_path
from clickwise.llm.decontamination import find_leaks
from clickwise.llm.language_profiles import UNKNOWN, learn_prototypes, predict_languages
from clickwise.llm.quality_rules import judge_documents
from clickwise.llm.similar_texts import link_texts
from clickwise.session import scratch_path

LEAST_LANGUAGE_SCORE = 0.3


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not among the rejected ones."""
    rejected = rejected.select(F.col("doc_id").alias("rejected_id"))
    return docs.join(rejected, F.col("doc_id").eqNullSafe(F.col("rejected_id")), "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the counting rules or read unlike any language."""
    judged = judge_documents(docs.withColumn("document", F.struct("*")), "document")
    return judged.where("kept").select("document.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be made out."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    predicted = predict_languages(docs.select(others, "text"), learn_prototypes(docs), keep_text=True)
    clear = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return predicted.where(clear).select("others.*", "text").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by similar wording, keep the one with the smallest id, once."""
    copies = link_texts(docs).where("component_id <> doc_id")
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return _without(_without(docs, repeated).unionByName(once.select(docs.columns)), copies)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids and their byte offsets, from which it can be decoded."""
    return encode_text(docs, vocabulary_path())


STAGES = [
    ("quality rules", keep_good_quality),
    ("language", keep_known_languages),
    ("similar texts", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

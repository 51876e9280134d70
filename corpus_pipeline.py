"""A corpus pipeline: raw documents to clean, unique, tokenisable documents.

Each stage takes (spark, docs, data_dir) and returns the documents that it keeps.
``run`` applies the stages to the table ``documents``, writing each result to the
shared store before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import bpe, decontaminate, jobs, language, near_duplicates, personal_data
from wardflow.llm.scratch import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents with a recognisable language, and fill it in where ``lang`` is null.

    Documents without a text or without letters go.
    """
    named = language.identify(docs, language.fit(jobs.learnable(docs)))
    return (named.where(F.col("lang_pred") != language.UNKNOWN)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near duplicates."""
    extra = near_duplicates.near_duplicates(docs).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*COLUMNS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the table ``benchmark``."""
    leaks = decontaminate.find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*COLUMNS)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in the place of personal data; ``n_chars`` follows the new text."""
    masked = personal_data.find_personal_data(docs)
    return masked.withColumn("text", F.col("masked")).withColumn("n_chars", F.length("masked").cast("long")).select(*COLUMNS)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document (little-endian 32-bit), their number, and the language and source."""
    encoded = bpe.tokenize(docs, keep=["doc_id", "lang", "source"], decoded=False)
    return encoded.select("doc_id", "lang", "source", "ids", F.floor(F.octet_length("ids") / 4).alias("n_tokens"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("personal_data", without_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs

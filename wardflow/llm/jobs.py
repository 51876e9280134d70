"""Corpus jobs over a data folder: each applies one operator to a whole table.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id,
url, html), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.config import fresh_path
from wardflow.llm import (archives, bpe, decontaminate, language, licenses, main_text, near_duplicates, nearest,
                          periodic_runs, personal_data, quality, repeats, resampling)
from wardflow.llm.scratch import stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.tokenize(_table(spark, data_dir, "documents"), keep=["doc_id"]).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to new web archives, each payload once, and report the records read back."""
    path = fresh_path(spark, "archives")
    archives.write_archives(_table(spark, data_dir, "pages"), path)
    return archives.page_records(stored(archives.read_archives(spark, path)))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places in documents that hold a benchmark passage."""
    return decontaminate.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def learnable(docs: DataFrame) -> DataFrame:
    """Documents to learn languages from: three in four by a checksum of the id; the rest is held out."""
    return docs.where(~_held_out())


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = _table(spark, data_dir, "documents")
    named = language.identify(docs, language.fit(learnable(docs)), keep=["doc_id"])
    return named.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in documents."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: openly written findings by kind, and all spans."""
    def count(kind: str):
        return F.regexp_count("plain", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")

    return personal_data.find_personal_data(_table(spark, data_dir, "documents"), keep=["doc_id"]).select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2("plain", 256).alias("base_sha256"), "spans")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document, against those labelled as good."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    trusted = _table(spark, data_dir, "labels").where("quality = 1")
    return quality.quality(docs, quality.likelihood_ratios(docs, trusted))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of one vector in fifty."""
    return nearest.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Digests of every document's runs and of the text without their repetitions, and its most repeated run.

    ``docs`` has doc_id and text.  The most repeated run holds its period most often; ties go to the
    first, then to the shorter period.
    """
    found = periodic_runs.collapse_runs(docs, keep=["doc_id"])
    top = F.array_max(F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("times"), (-r.start).alias("back"), (-r.period).alias("short"), r.length.alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return (found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.back")).alias("start"), "top.length",
        (-F.col("top.short")).alias("period"),
        F.expr("1000 * top.length div -top.short").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document towards the benchmark's texts, and a weighted draw of five in a hundred."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))

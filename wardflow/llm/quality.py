"""Quality rules in plain Spark SQL: text statistics and a corpus likelihood ratio.

Word unigrams and bigrams are hashed into a fixed number of cells.  One pass counts
the cells in all documents and in trusted ones; a document's score is the mean log
ratio of the two smoothed multinomials over its n-grams.  Text unlike the trusted
part (symbol noise, shouting, tables, repeated words) scores well below zero.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.scratch import light

#: Cells of the hashed n-gram multinomials; the model holds one number per cell.
CELLS = 10_000
#: Least mean log-likelihood ratio per n-gram of a document that is kept.
THRESHOLD = -0.05
#: Trusted ids up to this number (8 MB) are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000

# Word hashes in place of words: strings are read once, and n-grams are hashes of hashes.
_HASHES = "transform(words, w -> xxhash64(w))"
_CELLS = """
concat(transform(hashes, h -> int(pmod(h, {0}))),
       if(size(hashes) > 1,
          transform(sequence(1, size(hashes) - 1), k -> int(pmod(xxhash64(hashes[k - 1], hashes[k]), {0}))),
          cast(array() as array<int>)))
"""

# Three-word windows, one number each: a hash whose last bits give way to the window's first word.
# In ascending order, equal windows are neighbours.
_WINDOWS = """
if(size(hashes) > 2,
   sort_array(transform(sequence(1, size(hashes) - 2),
                        k -> (xxhash64(hashes[k - 1], hashes[k], hashes[k + 1]) & ~places) | k)),
   cast(array() as array<bigint>))
"""
_REPEATED = """
sort_array(transform(
    filter(windows, (w, k) -> (w | places) <=> (get(windows, k - 1) | places)
                              or (w | places) <=> (get(windows, k + 1) | places)), w -> int(w & places)))
"""
# Each repeated window covers three words, less those that the window before it covers.
_COVERED = """
aggregate(repeated, struct(0L as n, -3 as last),
          (a, at) -> struct(a.n + least(3, at - a.last) as n, at as last), a -> a.n)
"""


def words_of(text: Column) -> Column:
    """Words of a text: runs of characters other than space and tab to carriage return."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, cells: int = CELLS) -> list[float]:
    """Per cell, the log ratio of its smoothed share in trusted documents to that in all documents.

    ``docs`` has ``doc_id`` and ``text``, ``trusted`` has ``doc_id``.  Without trusted
    documents every ratio is 0.
    """
    ids = trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("trusted", F.lit(1))
    counts = (docs.join(light(ids, BROADCAST_IDS), "doc_id", "left").select("trusted", words_of(F.col("text")).alias("words"))
              .select("trusted", F.expr(_HASHES).alias("hashes"))
              .select("trusted", F.explode(F.expr(_CELLS.format(cells))).alias("cell"))
              .groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.count("trusted").alias("n_trusted")).collect())
    every, good = [1] * cells, [1] * cells
    for row in counts:
        every[row.cell] += row.n
        good[row.cell] += row.n_trusted
    shift = math.log(sum(every) / sum(good))
    if sum(good) == cells:
        return [0.0] * cells
    return [math.log(g / n) + shift for g, n in zip(good, every)]


def quality(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """Statistics, score and verdict of every document.

    ``docs`` has ``doc_id`` and ``text``; null text counts as empty.  Returns doc_id, n_words,
    word_chars, n_symbols, n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in three-word windows found twice or more), base_failed (under 50 words,
    or more than half of them repeated), score (0 without words) and kept.
    """
    model = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    hashes = F.col("hashes")

    def ratio(gram: Column) -> Column:
        return F.get(model, F.pmod(gram, F.lit(len(ratios))).cast("int"))

    def add(total: Column, k: Column) -> Column:
        """The ratios of the word at ``k`` and of the pair that ends there."""
        return total + ratio(hashes[k]) + F.when(k > 0, ratio(F.xxhash64(hashes[k - 1], hashes[k]))).otherwise(0.0)

    filled = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(filled, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    found = (
        docs.select("doc_id", words_of(F.col("text")).alias("words"), lines.alias("lines"),
                    F.regexp_count(filled, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
        .withColumn("hashes", F.expr(_HASHES))
        .withColumn("places", F.expr("shiftleft(1L, length(bin(size(words)))) - 1"))
        .withColumn("windows", F.expr(_WINDOWS))
        .withColumn("repeated", F.expr(_REPEATED))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            "n_symbols",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.expr(_COVERED).alias("n_repeat_words"),
            F.when(F.size("words") > 0, F.aggregate(F.sequence(F.lit(0), F.size("words") - 1), F.lit(0.0), add)
                   / (2 * F.size("words") - 1)).otherwise(0.0).alias("score"),
        )
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))

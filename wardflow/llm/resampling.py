"""Choosing documents that resemble a target collection, by importance weights.

Words and runs of words fall into a fixed number of buckets by checksum.  The buckets of
all documents and of the target texts are counted once; a bucket's gain is the log ratio of
its two smoothed shares, and a document's weight is the sum over its features.  Random noise
that depends only on the document's id turns the highest scores into a weighted sample
without replacement, so the same corpus always gives the same sample.

Inside a task, a slice of texts becomes one column of word numbers.  Neighbouring numbers
form pairs, pairs and words form triples, and each distinct one is hashed once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from wardflow.llm import words
from wardflow.llm.scratch import stored

#: Buckets of the hashed features; the model holds one number for each.
BUCKETS = 10_000
#: Words of the longest feature.
LONGEST = 3
#: Gains and noise are whole thousandths.
SCALE = 1000
#: Text bytes whose distinct features are hashed together.
SLICE_BYTES = 1 << 23

# Everything in ASCII but digits and lower-case letters.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _word_numbers(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words, the number of each word in the texts, and each row's first word."""
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), _GAP)
    coded = pc.list_flatten(parts).dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_pylist()
    number = coded.indices.to_numpy().astype(np.int64)
    real = np.array([len(w) > 0 for w in distinct], bool)[number]
    offsets = parts.offsets.to_numpy()
    return distinct, number[real], np.r_[0, np.cumsum(real)][offsets - offsets[0]]


def _features(distinct: list[bytes], number: np.ndarray, first: np.ndarray,
              buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... words: the first word of each run, and the run's bucket."""
    end = np.repeat(first[1:], np.diff(first))
    following = [b" " + w for w in distinct]
    start, run = np.arange(len(number)), number
    sums = np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct))
    yield start, (sums % buckets)[run]
    for more in range(1, LONGEST):
        start = start[start + more < end[start]]
        coded = pa.array(run[start] * len(distinct) + number[start + more]).dictionary_encode()
        shorter, last = np.divmod(coded.dictionary.to_numpy(), max(len(distinct), 1))
        sums = np.fromiter(map(zlib.crc32, map(following.__getitem__, last.tolist()), sums[shorter].tolist()),
                           np.int64, len(last))
        run = np.zeros(len(number), np.int64)
        run[start] = coded.indices.to_numpy()
        yield start, (sums % buckets)[run[start]]


def bucket_counts(docs: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Number of features of all texts in each bucket."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in words.slices(batches, "text", SLICE_BYTES):
            for _, bucket in _features(*_word_numbers(batch.column("text")), buckets):
                total += np.bincount(bucket, minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    counted = (docs.select(F.col(text_column).alias("text")).mapInArrow(count, "bucket long, n long")
               .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(buckets, np.int64)
    total[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share in the target to that in the corpus, in thousandths."""
    every, wanted = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(SCALE * math.log((t + 1.0) * every / ((s + 1.0) * wanted)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with n_words, n_features and weight, the sum of the gains of a text's features.

    Null and empty texts have no features and weight 0.  ``keep`` names the columns to carry over.
    """

    def compute():
        def weights(texts: pa.Array) -> list[pa.Array]:
            distinct, number, first = _word_numbers(texts)
            gain, n = np.zeros(len(number), np.int64), np.zeros(len(number), np.int64)
            for start, bucket in _features(distinct, number, first, len(gains)):
                gain[start] += gains[bucket]
                n[start] += 1
            by_text = [np.diff(np.r_[0, np.cumsum(x)][first]) for x in (n, gain)]
            return [pa.array(np.diff(first)), *map(pa.array, by_text)]

        return weights

    results = [StructField(name, LongType()) for name in ("n_words", "n_features", "weight")]
    return words.with_results(docs, text_column, keep, results, compute, SLICE_BYTES)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             id_column: str = "doc_id", text_column: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents, those more likely that resemble the texts of ``target``.

    Returns each document's id, n_features, weight, score and rank: 1, 2, 3, ... by falling score,
    ties by id, and null if not drawn.  Only documents of ``least_words`` words take part.  A document
    without an id gets neither score nor rank.  Rows that share an id are drawn each for itself.
    Without target texts the gains still favour rare features; without documents nothing is returned.
    """
    gains = bucket_gains(bucket_counts(docs, text_column, buckets), bucket_counts(target, text_column, buckets))
    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-SCALE * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    # Sorting by range reads its input twice, so the weights are written first.
    scored = stored(weigh(named, gains, keep=["id"])).withColumn("score", F.col("weight") + noise)
    return _ranked(scored, percent, least_words).withColumnRenamed("id", id_column)


def _ranked(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Number the highest scores without sorting all of them in one task.

    Rows are sorted over many partitions and written with their place in their own; the
    sizes of the partitions before it then give a row's rank.
    """
    taking_part = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    ordered = [F.desc("takes_part"), F.desc("score"), F.asc("id")]
    rows = stored(scored.withColumn("takes_part", taking_part)
                  .repartitionByRange(*ordered).sortWithinPartitions(*ordered)
                  .withColumn("at", F.monotonically_increasing_id())
                  .select("id", "n_features", "weight", "score", "takes_part",
                          F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND((1 << 33) - 1).alias("place")))
    sizes = rows.groupBy("part").agg(F.count("*").alias("n"), F.count_if("takes_part").alias("taking")).orderBy("part").collect()
    before, offsets = 0, []
    for row in sizes:
        offsets.append((row.part, before))
        before += row.n
    drawn = percent * sum(row.taking for row in sizes) // 100
    starts = rows.sparkSession.createDataFrame(offsets, "part long, before long")
    rank = F.col("before") + F.col("place") + 1
    return (rows.join(F.broadcast(starts), "part")
            .select("id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")))

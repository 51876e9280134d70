"""Procedure categories and coded procedures as flags, sets and category counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def vocabulary(df: DataFrame, col: str) -> Column:
    """Sorted distinct non-null values of ``col`` as one array, found when the query runs."""
    return df.agg(F.array_sort(F.collect_set(col))).scalar()


def category_sets(events: DataFrame, key: str, category: str) -> DataFrame:
    """Sorted distinct non-null categories per key, as an array column ``categories``."""
    return (
        events.where(F.col(key).isNotNull() & F.col(category).isNotNull())
        .groupBy(key)
        .agg(F.array_sort(F.collect_set(category)).alias("categories"))
    )


def category_flags(
    keys: DataFrame, events: DataFrame, key: str, category: str, vocabulary: Column
) -> DataFrame:
    """One row per key and vocabulary category: 1 when ``events`` has that pair, else 0.

    Each key row expands over the vocabulary with ``explode`` and looks its
    category up in the key's own set, so no join fans out over categories.
    """
    sets = category_sets(events, key, category)
    k = keys.select(key).distinct()
    joined = k.join(sets, key, "left")
    out = joined.withColumn("_vocabulary", vocabulary).select(
        key, F.explode("_vocabulary").alias("category"), "categories")
    return out.select(
        key,
        "category",
        F.coalesce(F.array_contains("categories", F.col("category")).cast("int"), F.lit(0)).alias("flag"),
    )


def code_flags(codes: DataFrame, key: str = "hadm_id", code: str = "icd9_code", seq: str = "seq_num") -> DataFrame:
    """0/1 flag per key and code: 1 when the mean sequence number is non-null and non-zero."""
    mean_seq = F.avg(F.col(seq))
    return (
        codes.where(F.col(code).isNotNull())
        .groupBy(key, code)
        .agg(mean_seq.alias("_mean_seq"))
        .select(
            key, code,
            F.when(F.col("_mean_seq").isNotNull() & (F.col("_mean_seq") != 0), 1).otherwise(0).alias("flag"),
        )
    )


def code_integer(code: str = "icd9_code"):
    """The code read as an integer; leading zeros are lost and non-numeric codes give null."""
    return F.expr(f"try_cast({code} AS BIGINT)")


def code_category_counts(
    flags: DataFrame, key: str = "hadm_id", code: str = "icd9_code", divisor: int = 10, size: int = 1000
) -> DataFrame:
    """Number of distinct flagged integer codes per key in each category ``code div divisor``.

    Only categories ``0 .. size - 1`` count.
    """
    c = code_integer(code)
    cat = F.floor(c / F.lit(divisor)).cast("int")
    return (
        flags.where(F.col("flag") == 1)
        .select(key, c.alias("_code"), cat.alias("category"))
        .where(F.col("_code").isNotNull() & (F.col("category") >= 0) & (F.col("category") < size))
        .groupBy(key, "category")
        .agg(F.count_distinct("_code").alias("n_codes"))
    )

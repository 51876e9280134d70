"""Categorical columns: vocabularies, value shares and one-hot indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.operators.joins import salted_join


def long_categories(df: DataFrame, cols: Sequence[str], key: str | None = None) -> DataFrame:
    """Unpivot categorical columns to ``(key?, column_name, value)`` rows."""
    ids = [key] if key else []
    return df.select(*ids, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        ids, list(cols), "column_name", "value"
    )


def category_vocabulary(
    df: DataFrame, cols: Sequence[str] = presets.CATEGORICALS, null_like: Sequence[str] = presets.NULL_LIKE
) -> DataFrame:
    """Distinct values per column, excluding nulls and null-like strings, ranked from 1 in binary order.

    The window runs over distinct values only, one partition per column.
    """
    vals = (
        long_categories(df, cols)
        .where(F.col("value").isNotNull() & ~F.col("value").isin(list(null_like)))
        .distinct()
    )
    w = Window.partitionBy("column_name").orderBy("value")
    return vals.withColumn("rank", F.row_number().over(w).cast("int"))


def category_distribution(df: DataFrame, cols: Sequence[str] = presets.CATEGORICALS) -> DataFrame:
    """Count and share of each non-null value among a column's non-null values."""
    counts = long_categories(df, cols).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("column_name")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


def vocabulary_levels(vocabulary: DataFrame) -> dict[str, list[str]]:
    """The vocabulary as ``{column: [levels in rank order]}``: the indicator columns of a design matrix."""
    levels: dict[str, list[tuple[int, str]]] = {}
    for r in vocabulary.select("column_name", "value", "rank").collect():
        levels.setdefault(r["column_name"], []).append((r["rank"], r["value"]))
    return {c: [v for _, v in sorted(lv)] for c, lv in levels.items()}


def one_hot_long(df: DataFrame, key: str, vocabulary: DataFrame, cols: Sequence[str] = presets.CATEGORICALS) -> DataFrame:
    """One ``(key, '<column>_<level>', flag)`` row per row of ``df`` and level of ``vocabulary``.

    Rows meet the levels by column name, each name split over several tasks.  A null or unseen
    value gives 0 for every level.
    """
    levels = vocabulary.select("column_name", F.col("value").alias("_level"))
    rows = salted_join(long_categories(df, cols, key), levels, ["column_name"])
    return rows.select(
        key, F.concat("column_name", F.lit("_"), "_level").alias("feature"),
        F.coalesce((F.col("value") == F.col("_level")).cast("int"), F.lit(0)).alias("flag"))

"""Fold-safe feature preparation: imputation and scaling fitted on training folds only.

Training statistics for fold ``k`` come from per-fold sums: the training
complement of fold ``k`` is the total minus fold ``k``.  Every fold's
statistics therefore come from one aggregation over the rows, without copying
training rows once per fold, and values of fold ``k`` never reach its own fill.
The windows that form the complements run over the per-fold aggregates
(``k`` rows per group), never over row-level data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.expressions import seeded_uniform
from wardflow.operators.joins import salted_join


def _groups(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str], bool]:
    if by:
        return df, list(by), False
    return df.withColumn("_all", F.lit(1)), ["_all"], True


def training_moments(df: DataFrame, value: str, fold: str = "fold", by: Sequence[str] = ()) -> DataFrame:
    """Per group and fold ``k``: training rows, training values, and the mean and population variance
    of the training values (all folds but ``k``) with nulls filled by that mean.

    Sums are taken around the group's overall mean, which keeps the variance
    accurate when values are large relative to their spread.
    """
    df, by, synthetic = _groups(df, by)
    centre = df.groupBy(*by).agg(F.avg(value).alias("_c"))
    d = F.col(value) - F.col("_c")
    per = salted_join(df, centre, by).groupBy(*by, fold, "_c").agg(
        F.count(F.lit(1)).alias("_rows"), F.count(value).alias("_vals"),
        F.sum(d).alias("_s1"), F.sum(d * d).alias("_s2"))
    w = Window.partitionBy(*by)
    comp = per.withColumns({c: F.sum(c).over(w) - F.col(c) for c in ("_rows", "_vals", "_s1", "_s2")})
    mean_d = F.col("_s1") / F.col("_vals")
    out = comp.select(
        *by, fold, F.col("_rows").alias("train_rows"), F.col("_vals").alias("train_values"),
        F.when(F.col("_vals") > 0, F.col("_c") + mean_d).alias("train_mean"),
        F.when(F.col("_vals") > 0, (F.col("_s2") - F.col("_s1") * mean_d) / F.col("_rows")).alias("train_var"),
    )
    return out.drop("_all") if synthetic else out


def impute_mean_by_fold(df: DataFrame, value: str, fold: str = "fold", by: Sequence[str] = ()) -> DataFrame:
    """Fill nulls of ``value`` with the mean of the training folds of the row's own fold."""
    m = training_moments(df, value, fold, by).select(*by, fold, "train_mean")
    return salted_join(df, m, [*by, fold], "left").withColumn(
        value, F.coalesce(F.col(value), F.col("train_mean"))).drop("train_mean")


def scale_by_fold(
    df: DataFrame, value: str, fold: str = "fold", by: Sequence[str] = (), divisor: str = "variance",
    out: str = "scaled",
) -> DataFrame:
    """``(value - m) / v`` with training mean ``m`` and training population variance ``v`` (0 becomes 1).

    Training values and the row's own value are filled with the training mean
    first, so nulls count in the variance's denominator and a filled value
    scales to 0; without any training value the result is null.
    ``divisor='stddev'`` divides by the deviation instead.
    """
    m = training_moments(df, value, fold, by)
    filled = salted_join(df, m, [*by, fold], "left")
    v = F.col("train_var") if divisor == "variance" else F.sqrt(F.col("train_var"))
    v = F.when(v == 0, F.lit(1.0)).otherwise(v)
    x = F.coalesce(F.col(value), F.col("train_mean"))
    return filled.withColumn(out, (x - F.col("train_mean")) / v).drop(
        "train_rows", "train_values", "train_mean", "train_var")


def impute_categorical_by_fold(
    df: DataFrame, value: str, id_col: str, fold: str = "fold", seed: int = 42
) -> DataFrame:
    """Fill nulls with a seeded draw from the training folds' value distribution (not the mode).

    Training counts of fold ``k`` and value ``v`` are the value's total minus
    its count in fold ``k``, over a (fold, value) grid built by repeating
    the vocabulary for every fold.  Running totals per fold form a small lookup array
    (vocabulary size), and each null row takes the value whose range holds its
    seeded draw times the training total.  Draws depend only on the seed and
    the row id.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(fold, value).agg(F.count(F.lit(1)).alias("_c"))
    totals = counts.groupBy(value).agg(F.sum("_c").alias("_t"))
    folds = df.agg(F.collect_set(fold)).scalar()
    grid = totals.withColumn("_folds", folds).select(value, "_t", F.explode("_folds").alias(fold))
    train = (grid.join(counts, [fold, value], "left")
             .withColumn("_n", F.col("_t") - F.coalesce(F.col("_c"), F.lit(0))).where(F.col("_n") > 0))
    running = Window.partitionBy(fold).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    train = train.withColumn("_end", F.sum("_n").over(running))
    lookup = train.groupBy(fold).agg(
        F.array_sort(F.collect_list(F.struct("_end", F.col(value).alias("value")))).alias("_lookup"),
        F.max("_end").alias("_total"))
    joined = salted_join(df, lookup, [fold], "left")
    target = seeded_uniform(seed, id_col, F.lit(value)) * F.col("_total")
    pick = F.element_at(F.filter("_lookup", lambda e: e["_end"] > target), 1)["value"]
    drawn = F.when(F.col("_total") > 0, pick)
    return joined.withColumn(value, F.coalesce(F.col(value), drawn)).drop("_lookup", "_total")

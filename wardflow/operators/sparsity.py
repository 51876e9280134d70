"""Null shares of feature columns and the sparsity rule that prunes them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow import presets


def null_shares(df: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """Share of null rows per column, from one aggregation job."""
    if not cols:
        return {}
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs).collect()[0]
    n = row["_n"]
    if n == 0:
        return {c: 0.0 for c in cols}
    return {c: 1.0 - row[f"_c{i}"] / n for i, c in enumerate(cols)}


def drop_sparse_columns(
    df: DataFrame, cols: Sequence[str] | None = None, max_null_share: float = presets.MAX_NULL_SHARE
) -> DataFrame:
    """Drop the columns among ``cols`` whose null share is strictly above ``max_null_share``.

    The share is taken over this frame's own rows.
    """
    cols = list(df.columns if cols is None else cols)
    shares = null_shares(df, cols)
    return df.drop(*[c for c, s in shares.items() if s > max_null_share])


def long_null_shares(
    long: DataFrame, entities: DataFrame, key: str, feature: str = "feature", value: str = "value"
) -> DataFrame:
    """Null share per feature of a long table ``(key, feature, value)`` over ``entities`` rows.

    Equivalent to pivoting to one column per feature and counting nulls, but
    computed while the data is long: a feature's share is one minus the number
    of entities with a non-null value over the number of entities.
    """
    n = entities.select(key).distinct().count()
    present = long.where(F.col(value).isNotNull()).groupBy(feature).agg(F.count_distinct(key).alias("_n_present"))
    feats = long.select(feature).distinct()
    share = F.lit(1.0) - F.coalesce(F.col("_n_present"), F.lit(0)) / F.lit(float(n)) if n else F.lit(0.0)
    return feats.join(present, feature, "left").select(feature, share.alias("null_share"))

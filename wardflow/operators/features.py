"""Generated feature blocks kept in long form ``(key, feature, value)``.

A block is the long form of a wide table with one column per feature.  The
sparsity rule and the dense layout (one row per entity and kept feature, null
where the wide cell would be empty) are computed without pivoting, so the width
of the block never enters a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.operators.sparsity import long_null_shares

STAT_SUFFIX = {"mean_val": "mean", "max_val": "max", "min_val": "min", "stddev_val": "stddev", "count_val": "count"}


def stats_long(stats: DataFrame, key: str = "icustay_id", item: str = "itemid") -> DataFrame:
    """``<item>_<stat>`` rows from a statistics table; counts become doubles."""
    cols = [F.col(c).cast("double").alias(s) for c, s in STAT_SUFFIX.items()]
    wide = stats.select(key, item, *cols)
    long = wide.unpivot([key, item], list(STAT_SUFFIX.values()), "stat", "value")
    return long.select(key, F.concat_ws("_", F.col(item).cast("string"), "stat").alias("feature"), "value")


def latest_long(latest: DataFrame, key: str = "icustay_id", item: str = "itemid", value: str = "lastmsrmt") -> DataFrame:
    """``<item>_lastmsrmt`` rows from a latest-value table."""
    return latest.select(
        key,
        F.concat(F.col(item).cast("string"), F.lit("_" + presets.LATEST_SUFFIX)).alias("feature"),
        F.col(value).cast("double").alias("value"),
    )


def block_null_shares(long: DataFrame, key: str = "icustay_id", max_null_share: float = presets.MAX_NULL_SHARE) -> DataFrame:
    """Null share of every feature of a block over the block's entities, and whether it is kept."""
    shares = long_null_shares(long, long, key)
    return shares.withColumn("kept", F.col("null_share") <= F.lit(max_null_share))


def kept_features(shares: DataFrame) -> list[str]:
    """Sorted names of the kept features: the columns that the block would have as a wide table."""
    return sorted(r[0] for r in shares.where("kept").select("feature").collect())


def dense_rows(entities: DataFrame, features: list[str], long: DataFrame, key: str = "icustay_id") -> DataFrame:
    """One row per entity and feature, with the block's value or null."""
    if not features:
        return entities.select(key).where(F.lit(False)).select(
            key, F.lit(None).cast("string").alias("feature"), F.lit(None).cast("double").alias("value"))
    grid = entities.select(key).distinct().select(key, F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    vals = long.where(F.col("feature").isin(features))
    return grid.join(vals, [key, "feature"], "left").select(key, "feature", "value")

"""Measurement summaries: per-group statistics, interval joins and latest values.

Plans are shaped for skewed keys.  Resent copies are removed by ``row_id``
(an evenly spread key) before any grouping, and every grouping is an
aggregation with a map-side partial step, so a stay or item holding a large
share of the rows still reaches the final reducer as one partial per task.
No operator here uses a window over row-level data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.joins import JOIN_SALTS, every_salt, row_salt

#: Rows that one task compares, whatever the size of the table.
TASK_ROWS = 250_000

STAT_COLUMNS = ["mean_val", "max_val", "min_val", "stddev_val", "count_val"]


def dealt_out(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Deal rows out by ``keys`` so that the ``n_rows`` rows made of them come in tasks of ``TASK_ROWS``.

    Spark sizes tasks by bytes read, which says little about rows that pack well or are yet to be made.
    """
    tasks = -(-n_rows // TASK_ROWS)
    return df.repartition(tasks, *keys) if tasks > 1 else df


def once_per_key(df: DataFrame, key: str | Sequence[str] = "row_id", n_rows: int = 0) -> DataFrame:
    """Keep one row per key; used where rows equal in the key are copies.

    With the number of rows given, no task of a large table holds more than its share of them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return dealt_out(df, n_rows, *keys).dropDuplicates(keys)


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove rows with a null in any of ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def measurement_stats(events: DataFrame, keys: Sequence[str], value: str = "valuenum") -> DataFrame:
    """Mean, max, min, sample deviation and count of ``value`` per ``keys``.

    Nulls are ignored; a group with one reading has a null deviation.
    """
    v = F.col(value)
    return events.groupBy(*keys).agg(
        F.avg(v).alias("mean_val"),
        F.max(v).alias("max_val"),
        F.min(v).alias("min_val"),
        F.stddev_samp(v).alias("stddev_val"),
        F.count(v).alias("count_val"),
    )


def measurement_summary(events: DataFrame, keys: Sequence[str], time: str = "charttime", value: str = "valuenum") -> DataFrame:
    """Statistics and latest value per ``keys`` from one pass over the events.

    Adds the columns of ``measurement_stats``, then last_time, last_val (the mean of the values at
    that time) and n_tied.  Readings are first combined per time; the second aggregation merges these
    parts, so both steps combine on the map side and no group is held whole.  Null values are ignored.
    """
    v = F.col(value)
    parts = events.where(v.isNotNull()).groupBy(*keys, time).agg(
        F.sum(v).alias("_s"), F.count(v).alias("_n"), F.min(v).alias("_lo"), F.max(v).alias("_hi"),
        (F.var_pop(v) * F.count(v)).alias("_m2"))
    merged = parts.groupBy(*keys).agg(
        F.sum("_s").alias("_s"), F.sum("_n").alias("count_val"), F.min("_lo").alias("min_val"), F.max("_hi").alias("max_val"),
        F.sum(F.col("_m2") + F.col("_s") * F.col("_s") / F.col("_n")).alias("_q"),
        F.max(time).alias("last_time"), F.max_by(F.struct("_s", "_n"), F.col(time)).alias("_last"))
    n, mean = F.col("count_val"), F.col("_s") / F.col("count_val")
    # Equal readings deviate by exactly nothing, whatever the sums round to.
    spread = F.when(F.col("min_val") == F.col("max_val"), F.lit(0.0)).otherwise(
        F.sqrt(F.greatest(F.col("_q") - F.col("_s") * mean, F.lit(0.0)) / (n - 1)))
    return merged.select(
        *keys, mean.alias("mean_val"), "max_val", "min_val", F.when(n > 1, spread).alias("stddev_val"), "count_val",
        "last_time", (F.col("_last._s") / F.col("_last._n")).alias("last_val"), F.col("_last._n").alias("n_tied"))


def events_in_stay(
    events: DataFrame,
    stays: DataFrame,
    key: str = "hadm_id",
    time: str = "charttime",
    start: str = "intime",
    end: str = "outtime",
    stay_id: str = "icustay_id",
    salts: int = JOIN_SALTS,
) -> DataFrame:
    """Attach each event to every stay of the same ``key`` whose closed interval holds its time.

    Planned as an equi-join on ``key`` and a salt with the interval as a
    residual condition; an event inside two overlapping stays appears once per
    stay.  Stays with an open interval match nothing.  The salt splits every
    key ``salts`` ways: events take one way by a hash of the row, stays are
    copied to all, so an admission holding a large share of the events is
    joined by ``salts`` tasks, and the join's output is not partitioned by
    ``key`` alone, so aggregations above it pre-aggregate before their own
    shuffle instead of inheriting a skewed partition.
    """
    s = stays.select(
        F.col(key).alias("_stay_key"), F.col(stay_id), F.col(start).alias("_start"), F.col(end).alias("_end")
    ).where(F.col("_start").isNotNull() & F.col("_end").isNotNull() & F.col("_stay_key").isNotNull())
    s = s.withColumn("_stay_salt", every_salt(salts))
    e = events.withColumn("_salt", row_salt(events, salts))
    joined = e.join(
        s,
        (e[key] == s["_stay_key"]) & (e["_salt"] == s["_stay_salt"])
        & (e[time] >= s["_start"]) & (e[time] <= s["_end"]),
        "inner",
    )
    return joined.drop("_stay_key", "_start", "_end", "_salt", "_stay_salt")


def latest_values(
    events: DataFrame,
    keys: Sequence[str],
    time: str = "charttime",
    value: str = "valuenum",
    value_name: str = "lastmsmt",
) -> DataFrame:
    """Latest ``time`` per group, the mean of non-null values at that time and how many tie there.

    Two aggregations instead of a rank window: readings are first summed per
    (group, time), then ``max_by`` picks the latest time's sums.  Both steps
    combine partially on the map side, so a hot group never lands whole in one
    task.
    """
    keys = list(keys)
    per_time = (
        events.where(F.col(value).isNotNull())
        .groupBy(*keys, time)
        .agg(F.sum(value).alias("_sum"), F.count(value).alias("_n"))
    )
    latest = per_time.groupBy(*keys).agg(
        F.max(time).alias("last_time"),
        F.max_by(F.struct("_sum", "_n"), F.col(time)).alias("_at_last"),
    )
    return latest.select(
        *keys,
        "last_time",
        (F.col("_at_last._sum") / F.col("_at_last._n")).alias(value_name),
        F.col("_at_last._n").cast("long").alias("n_tied"),
    )

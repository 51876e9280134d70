"""Vital-sign concepts: unit conversion, synonym folding, range cleaning and long feature rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import presets

CONVERTED_STATS = ["mean_val", "max_val", "min_val", "stddev_val"]


def concept_table(
    spark: SparkSession,
    concepts: dict[str, list[int]] | None = None,
    conversions: dict[int, tuple[float, float]] | None = None,
) -> DataFrame:
    """The preset as a small table ``(itemid, concept, scale, offset)``; its size is fixed by the preset."""
    concepts = presets.CONCEPT_ITEMS if concepts is None else concepts
    conversions = presets.ITEM_CONVERSIONS if conversions is None else conversions
    rows = []
    for concept, items in concepts.items():
        for item in items:
            scale, offset = conversions.get(item, (1.0, 0.0))
            rows.append((int(item), concept, float(scale), float(offset)))
    return spark.createDataFrame(rows, "itemid bigint, concept string, scale double, offset double")


def convert_units(df: DataFrame, table: DataFrame, cols: list[str], scale_offset_deviation: bool = True) -> DataFrame:
    """Apply each item's ``value * scale + offset`` to ``cols`` after a broadcast join to the preset.

    By default the offset is also added to a deviation column, as the
    published features do; pass ``scale_offset_deviation=False`` to scale
    deviations only.  Rows of items outside the preset are dropped.
    """
    joined = df.join(F.broadcast(table), "itemid", "inner")
    new = {}
    for c in cols:
        offset = F.col("offset") if (scale_offset_deviation or c != "stddev_val") else F.lit(0.0)
        new[c] = F.col(c) * F.col("scale") + offset
    return joined.withColumns(new)


def _concepts(table: DataFrame) -> list[str]:
    """Names in a concept table, in order."""
    return sorted(r.concept for r in table.select("concept").where("concept is not null").distinct().collect())


def merge_synonyms(stats: DataFrame, table: DataFrame, key: str = "icustay_id", pooled: bool = False,
                   keys: DataFrame | None = None) -> DataFrame:
    """Fold item statistics into concepts for every key with any statistics row.

    ``keys`` (one column ``key``) names the keys to cover when ``stats`` holds
    only the concept items; by default they are the keys of ``stats``.

    By default mean, max, min and deviation are the unweighted mean of the
    present item values and the count is the largest item count, 0 when no
    item is present, as the published features define them.  ``pooled=True``
    gives the statistics of all the concept's readings together instead:
    count-weighted mean, overall max and min, pooled sample deviation and the
    total count (unit offsets do not shift a deviation there).
    """
    if pooled:
        return _pooled_synonyms(stats, table, key, keys)
    conv = convert_units(stats, table, CONVERTED_STATS)
    folded = conv.groupBy(key, "concept").agg(
        *[F.avg(c).alias(c) for c in CONVERTED_STATS],
        F.max("count_val").alias("count_val"),
    )
    concepts = _concepts(table)
    keys = stats.select(key).distinct() if keys is None else keys.select(key)
    grid = keys.select(key, F.explode(F.array(*[F.lit(c) for c in concepts])).alias("concept"))
    out = grid.join(folded, [key, "concept"], "left")
    return out.select(
        key, "concept", *CONVERTED_STATS, F.coalesce(F.col("count_val"), F.lit(0)).cast("long").alias("count_val")
    )


def _pooled_synonyms(stats: DataFrame, table: DataFrame, key: str, keys: DataFrame | None) -> DataFrame:
    conv = convert_units(stats, table, ["mean_val", "max_val", "min_val"]).withColumn(
        "stddev_val", F.col("stddev_val") * F.abs(F.col("scale")))
    n = F.col("count_val").cast("double")
    m2 = F.coalesce(F.col("stddev_val") * F.col("stddev_val") * (n - 1), F.lit(0.0))
    parts = conv.groupBy(key, "concept").agg(
        F.sum("count_val").alias("count_val"), F.sum(n * F.col("mean_val")).alias("_s"),
        F.sum(m2 + n * F.col("mean_val") * F.col("mean_val")).alias("_q"),
        F.max("max_val").alias("max_val"), F.min("min_val").alias("min_val"))
    total = F.col("count_val").cast("double")
    mean = F.col("_s") / total
    sd = F.when(total > 1, F.sqrt(F.greatest((F.col("_q") - total * mean * mean) / (total - 1), F.lit(0.0))))
    folded = parts.select(key, "concept", mean.alias("mean_val"), "max_val", "min_val", sd.alias("stddev_val"),
                          "count_val")
    concepts = _concepts(table)
    keys = stats.select(key).distinct() if keys is None else keys.select(key)
    grid = keys.select(key, F.explode(F.array(*[F.lit(c) for c in concepts])).alias("concept"))
    out = grid.join(folded, [key, "concept"], "left")
    return out.select(
        key, "concept", *CONVERTED_STATS, F.coalesce(F.col("count_val"), F.lit(0)).cast("long").alias("count_val"))


def merge_latest_synonyms(
    latest: DataFrame, table: DataFrame, key: str = "icustay_id", value: str = "lastmsmt",
    concepts: list[str] | None = None,
) -> DataFrame:
    """Mean of the items' own last values per key and concept, after unit conversion."""
    concepts = presets.LATEST_CONCEPTS if concepts is None else concepts
    t = table.where(F.col("concept").isin(concepts))
    conv = convert_units(latest, t, [value])
    return conv.groupBy(key, "concept").agg(F.avg(value).alias("lastmsrmt"))


def range_rule(concept: Column, value: Column, ranges: dict[str, tuple[float, float]] | None = None) -> Column:
    """``value`` when inside its concept's inclusive range (or the concept has none), else null."""
    ranges = presets.CONCEPT_RANGES if ranges is None else ranges
    rule = None
    for name, (lo, hi) in ranges.items():
        cond = concept == F.lit(name)
        inside = F.when(value.between(F.lit(lo), F.lit(hi)), value)
        rule = F.when(cond, inside) if rule is None else rule.when(cond, inside)
    return value if rule is None else rule.otherwise(value)


def concept_feature_rows(folded: DataFrame, latest: DataFrame, key: str = "icustay_id",
                         keys: DataFrame | None = None) -> DataFrame:
    """Long rows ``(key, '<Concept>_<stat>', value)``: five statistics per concept and the last values.

    Every key of ``folded`` (or of ``keys`` when given) gets each last-value
    feature, null when absent.  Non-count values outside their concept's
    range become null.
    """
    stat_names = dict(zip(["mean_val", "max_val", "min_val", "stddev_val", "count_val"], presets.STATS))
    stats = folded.select(key, "concept", *[F.col(c).cast("double").alias(s) for c, s in stat_names.items()])
    stats_long = stats.unpivot([key, "concept"], list(stat_names.values()), "stat", "value")
    keys = folded.select(key).distinct() if keys is None else keys.select(key)
    keys = keys.select(key, F.explode(F.array(*[F.lit(c) for c in presets.LATEST_CONCEPTS])).alias("concept"))
    last = keys.join(latest.select(key, "concept", F.col("lastmsrmt").alias("value")), [key, "concept"], "left")
    last = last.withColumn("stat", F.lit(presets.LATEST_SUFFIX)).select(key, "concept", "stat", "value")
    rows = stats_long.unionByName(last)
    cleaned = F.when(F.col("stat") == "count", F.col("value")).otherwise(range_rule(F.col("concept"), F.col("value")))
    return rows.select(key, F.concat_ws("_", "concept", "stat").alias("feature"), cleaned.alias("value"))

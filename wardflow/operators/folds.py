"""Seeded, exact sample splits: stratified folds, quota folds and hold-out splits.

All three need each row's exact rank within its class in a seeded random
order.  A window over the class would send a whole class to one task, so the
rank is built in two levels: rows fall into ``buckets`` by their seeded draw,
bucket sizes are totalled per class (a table of classes x buckets), running
offsets over those totals are joined back, and only the rows of one
(class, bucket) are ordered together.  The draw is a hash of the seed and the
row id, so the split does not depend on partitioning and is repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.expressions import seeded_uniform

DEFAULT_SEED = 42
DEFAULT_BUCKETS = 1024


def seeded_rank(
    df: DataFrame, id_col: str, by: Sequence[str] = (), seed: int = DEFAULT_SEED, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Add ``_rank`` (1-based, exact, no ties) within ``by`` in a seeded random order, and ``_n`` the class size."""
    by = list(by)
    u = seeded_uniform(seed, id_col)
    rows = df.withColumns({"_u": u, "_bucket": F.least(F.floor(u * buckets), F.lit(buckets - 1)).cast("int")})
    sizes = rows.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    if not by:
        return _ranked_single_class(rows, sizes, id_col, buckets)
    w = Window.partitionBy(*by).orderBy("_bucket")
    whole = Window.partitionBy(*by)
    offsets = sizes.withColumns({
        "_offset": F.coalesce(F.sum("_size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_n": F.sum("_size").over(whole),
    }).drop("_size")
    joined = rows.join(offsets, [*by, "_bucket"], "inner")
    inner = Window.partitionBy(*by, "_bucket").orderBy("_u", id_col)
    return joined.withColumn("_rank", F.col("_offset") + F.row_number().over(inner)).drop("_u", "_bucket", "_offset")


def _ranked_single_class(rows: DataFrame, sizes: DataFrame, id_col: str, buckets: int) -> DataFrame:
    """Without classes, the bucket sizes (at most ``buckets`` numbers) become constant offsets."""
    counts = [0] * buckets
    for r in sizes.collect():
        counts[r["_bucket"]] = r["_size"]
    offsets, total = [], 0
    for c in counts:
        offsets.append(total)
        total += c
    off = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_bucket") + 1)
    inner = Window.partitionBy("_bucket").orderBy("_u", id_col)
    return rows.withColumn("_rank", off + F.row_number().over(inner)).withColumn(
        "_n", F.lit(total).cast("long")).drop("_u", "_bucket")


def stratified_folds(df: DataFrame, id_col: str, label: str, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fold ``1..k`` per row; within each class fold sizes differ by at most one."""
    ranked = seeded_rank(df, id_col, [label], seed)
    return ranked.withColumn("fold", (((F.col("_rank") - 1) % k) + 1).cast("int")).drop("_rank", "_n")


def quota_folds(df: DataFrame, id_col: str, label: str, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Folds ``1..k-1`` take ``round-half-even(n / k)`` rows of each class and fold ``k`` the rest.

    A class too small for a quota of one raises when the job runs.
    """
    ranked = seeded_rank(df, id_col, [label], seed)
    quota = F.bround(F.col("_n") / F.lit(float(k)), 0)
    fold = F.when(quota < 1, F.raise_error(F.lit(f"a class has fewer rows than needed for {k} quota folds"))).otherwise(
        F.least(F.lit(k), F.ceil(F.col("_rank") / quota)))
    return ranked.withColumn("fold", fold.cast("int")).drop("_rank", "_n")


def holdout_split(df: DataFrame, id_col: str, proportion: float = 0.8, seed: int = DEFAULT_SEED,
                  first: str = "train", second: str = "test") -> DataFrame:
    """Exactly ``round-half-even(proportion * n)`` rows on the first side, the rest on the second."""
    ranked = seeded_rank(df, id_col, [], seed)
    cut = F.bround(F.col("_n") * F.lit(float(proportion)), 0)
    side = F.when(F.col("_rank") <= cut, F.lit(first)).otherwise(F.lit(second))
    return ranked.withColumn("side", side).drop("_rank", "_n")

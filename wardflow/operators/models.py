"""Design matrices, fold-safe preparation and Spark ML model fitting.

Preparation is one distributed plan for every outcome and fold at once:

* the master table's feature map becomes a dense ``array<double>`` in a fixed
  feature order (zero for absent procedure, code and score entries);
* categoricals become 0/1 indicators over one sorted vocabulary, or integer
  codes from 1 for factors kept as numbers;
* rows are repeated per outcome with that outcome's label, and stratified
  folds are drawn per outcome;
* training means per (outcome, fold, feature) come from per-fold sums and their
  complement, so held-out rows never inform their own fill.

Fitting loops over (outcome, fold) on the driver, but every fit is a
distributed Spark ML job on the prepared table, and independent fits run
concurrently from a thread pool.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.functions.expressions import seeded_uniform
from wardflow.operators.folds import DEFAULT_SEED, seeded_rank
from wardflow.operators.joins import salted_join
from wardflow.operators.metrics import roc_auc

ZERO_FILLED_PREFIXES = ("PROCEDURE_", "ICD9_")
ZERO_FILLED_SUFFIXES = ("_score", "_prob")


def feature_names(master: DataFrame, col: str = "features") -> list[str]:
    """Sorted distinct keys of the feature map: the design matrix's numeric columns."""
    return sorted(r[0] for r in master.select(F.explode(F.map_keys(col)).alias("k")).distinct().collect())


def zero_filled(name: str) -> bool:
    return name.startswith(ZERO_FILLED_PREFIXES) or name.endswith(ZERO_FILLED_SUFFIXES)


def feature_array(names: Sequence[str], col: str = "features") -> Column:
    """Dense array of the map's values in ``names`` order; absent zero-meaning entries become 0.

    Each entry of the map is placed once, so the work grows with the entries and not with names times entries.
    """
    order, zeros = pa.array(names, pa.string()), np.array([zero_filled(n) for n in names], bool)

    @F.arrow_udf("array<double>")
    def dense(maps: pa.Array) -> pa.Array:
        lists = maps.cast(pa.list_(pa.struct([("key", pa.string()), ("value", pa.float64())])))
        entries, row = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
        at = pc.fill_null(pc.index_in(entries.field("key"), order), -1).to_numpy(zero_copy_only=False)
        value = entries.field("value")
        placed = (at >= 0) & value.is_valid().to_numpy(zero_copy_only=False)
        cell = row[placed] * len(names) + at[placed]
        out, gap = np.zeros(len(maps) * len(names)), np.tile(~zeros, len(maps))
        out[cell], gap[cell] = value.to_numpy(zero_copy_only=False)[placed], False
        return pa.ListArray.from_arrays(pa.array(np.arange(len(maps) + 1, dtype=np.int32) * len(names)), pa.array(out, mask=gap))

    return dense(F.col(col))


def encode(
    master: DataFrame,
    names: Sequence[str],
    levels: dict[str, list[str]],
    factors: dict[str, list[str]] | None = None,
    extra: Sequence[str] = ("age", "log_los", "is_short_los"),
) -> tuple[DataFrame, list[str]]:
    """Add ``x``: extra numeric columns, map features, one-hot indicators and factor codes.

    Returns the frame and the list of column names behind ``x``.
    """
    factors = factors or {}
    parts = [F.col(c).cast("double") for c in extra]
    cols = list(extra)
    parts.append(feature_array(names))
    cols += list(names)
    onehot = []
    for c, lv in levels.items():
        for v in lv:
            onehot.append(F.coalesce((F.col(c) == F.lit(v)).cast("double"), F.lit(0.0)))
            cols.append(f"{c}_{v}")
    codes = []
    for c, lv in factors.items():
        pos = F.array_position(F.array(*[F.lit(v) for v in lv]), F.col(c))
        codes.append(F.when(pos > 0, pos.cast("double")))
        cols.append(c)
    x = F.concat(F.array(*parts[:len(extra)]) if extra else F.array().cast("array<double>"), parts[len(extra)],
                 F.array(*onehot) if onehot else F.array().cast("array<double>"),
                 F.array(*codes) if codes else F.array().cast("array<double>"))
    return master.withColumn("x", x), cols


def by_outcome(df: DataFrame, outcomes: dict[str, str] | None = None, keep: Sequence[str] = ("icustay_id", "x")) -> DataFrame:
    """One row per stay and outcome with that outcome's 0/1 ``label``."""
    outcomes = presets.OUTCOME_LABELS if outcomes is None else outcomes
    entries = F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(c).cast("int").alias("label"))
                        for o, c in outcomes.items()])
    return df.select(*keep, F.explode(entries).alias("_o")).select(*keep, "_o.outcome", "_o.label")


def stratified(df: DataFrame, k: int, seed: int = DEFAULT_SEED, by: Sequence[str] = ("outcome",),
               id_col: str = "icustay_id", out: str = "fold") -> DataFrame:
    """Stratified folds ``1..k`` per group and label class."""
    ranked = seeded_rank(df, id_col, [*by, "label"], seed)
    return ranked.withColumn(out, (((F.col("_rank") - 1) % k) + 1).cast("int")).drop("_rank", "_n")


def quota(df: DataFrame, k: int, seed: int = DEFAULT_SEED, by: Sequence[str] = ("outcome",),
          id_col: str = "icustay_id", out: str = "fold") -> DataFrame:
    """Quota folds per group and label class (see ``folds.quota_folds``)."""
    ranked = seeded_rank(df, id_col, [*by, "label"], seed)
    q = F.bround(F.col("_n") / F.lit(float(k)), 0)
    fold = F.when(q < 1, F.raise_error(F.lit("a class is too small for the quota folds"))).otherwise(
        F.least(F.lit(k), F.ceil(F.col("_rank") / q)))
    return ranked.withColumn(out, fold.cast("int")).drop("_rank", "_n")


def training_means(rows: DataFrame, by: Sequence[str] = ("outcome",), fold: str = "fold", x: str = "x") -> DataFrame:
    """Per group and fold ``k``: the array of feature means over the other folds (null when none)."""
    by = list(by)
    long = rows.select(*by, fold, F.posexplode(x).alias("_i", "_v"))
    per = long.groupBy(*by, fold, "_i").agg(F.sum("_v").alias("_s"), F.count("_v").alias("_c"))
    w = Window.partitionBy(*by, "_i")
    comp = per.withColumns({"_s": F.sum("_s").over(w) - F.col("_s"), "_c": F.sum("_c").over(w) - F.col("_c")})
    comp = comp.withColumn("_m", F.when(F.col("_c") > 0, F.col("_s") / F.col("_c")))
    return comp.groupBy(*by, fold).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_i", "_m"))), lambda e: e["_m"]).alias("_means"))


def fill_missing(rows: DataFrame, means: DataFrame, by: Sequence[str], fold: str, x: str = "x") -> DataFrame:
    """Replace nulls in ``x`` by the fold's training means; a feature never seen in training becomes 0.

    ``means`` has one row per group and fold, so it goes to the rows, which stay where they are.
    """
    j = rows.join(F.broadcast(means), [*by, fold], "left")
    filled = F.transform(x, lambda v, i: F.coalesce(v, F.element_at(F.col("_means"), i + 1), F.lit(0.0)))
    return j.withColumn(x, filled).drop("_means")


def fold_rows(prepared: DataFrame, k: int, fold: str = "fold") -> DataFrame:
    """Each row as ``test`` in its own split and ``train`` in every other, with ``split_fold``."""
    out = prepared.withColumn("split_fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    return out.withColumn("split", F.when(F.col(fold) == F.col("split_fold"), "test").otherwise("train"))


def prepared_splits(rows: DataFrame, k: int, by: Sequence[str] = ("outcome",), fold: str = "fold") -> DataFrame:
    """All (group, split) train and test rows with ``x`` filled by that split's training means."""
    by = list(by)
    means = training_means(rows, by, fold).withColumnRenamed(fold, "split_fold")
    return fill_missing(fold_rows(rows, k, fold), means, by, "split_fold")


def with_vector(df: DataFrame, x: str = "x", out: str = "features") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(x)))


def positive_probability(model, df: DataFrame, out: str = "probability") -> DataFrame:
    """Positive-class probability of a fitted classifier, as a plain double."""
    scored = model.transform(df.drop(out) if out in df.columns else df)
    return scored.withColumn(out, vector_to_array(F.col("probability")).getItem(1))


def boosted_trees(depth: int, trees: int, rate: float, seed: int = DEFAULT_SEED, weight: str | None = None) -> GBTClassifier:
    """Boosted trees with logistic loss."""
    gbt = GBTClassifier(featuresCol="features", labelCol="label_d", maxDepth=depth, maxIter=trees, stepSize=rate,
                        seed=seed, lossType="logistic")
    if weight:
        gbt.setWeightCol(weight)
    return gbt


def lasso(penalty: float, weight: str | None = None) -> LogisticRegression:
    """L1 logistic regression on standardised features."""
    lr = LogisticRegression(featuresCol="features", labelCol="label_d", elasticNetParam=1.0, regParam=penalty,
                            standardization=True, maxIter=100)
    if weight:
        lr.setWeightCol(weight)
    return lr


def as_training(df: DataFrame) -> DataFrame:
    return with_vector(df).withColumn("label_d", F.col("label").cast("double"))


def for_fitting(df: DataFrame, id_col: str = "icustay_id") -> DataFrame:
    """Training rows placed and sorted by id, so a fit does not depend on the order they came in.

    Adaptive execution sizes the partitions by their bytes.
    """
    return df.repartition(id_col).sortWithinPartitions(id_col)


def run_parallel(tasks: Sequence[Callable[[], object]], workers: int = 4) -> list:
    """Run independent fits concurrently; each is a distributed job of its own."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def held_out_auc(model, test: DataFrame) -> float | None:
    scored = positive_probability(model, as_training(test)).select(
        F.lit(1).alias("g"), "probability", "label")
    row = roc_auc(scored, by=["g"]).collect()
    return row[0]["auc"] if row else None


def split_category_fill(
    splits: DataFrame, rows: DataFrame, col: str, by: Sequence[str] = ("outcome",), fold: str = "fold",
    split_fold: str = "split_fold", id_col: str = "icustay_id", seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fill nulls of ``col`` in every split by a seeded draw from that split's training rows.

    A value that none of these training rows has becomes null, so it sets no indicator.

    Training counts of split ``k`` are the counts over all folds minus fold ``k``
    (from ``rows``, one row per stay and group); their running totals form one
    small lookup array per (group, split), so train and test rows of a split
    draw from the same fitted distribution.
    """
    by = list(by)
    counts = rows.where(F.col(col).isNotNull()).groupBy(*by, fold, col).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*by, col)
    comp = counts.withColumn("_c", F.sum("_c").over(w) - F.col("_c")).where(F.col("_c") > 0)
    order = Window.partitionBy(*by, fold).orderBy(col)
    comp = comp.withColumn("_end", F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    lookup = comp.groupBy(*by, F.col(fold).alias(split_fold)).agg(
        F.array_sort(F.collect_list(F.struct("_end", F.col(col).alias("value")))).alias("_lookup"),
        F.max("_end").alias("_total"))
    j = salted_join(splits, lookup, [*by, split_fold], "left")
    target = seeded_uniform(seed, id_col, F.lit(col)) * F.col("_total")
    pick = F.element_at(F.filter("_lookup", lambda e: e["_end"] > target), 1)["value"]
    known = F.exists("_lookup", lambda e: e["value"] == F.col(col))
    return j.withColumn(col, F.when(F.col(col).isNull(), pick).when(known, F.col(col))).drop("_lookup", "_total")


def append_indicators(df: DataFrame, levels: dict[str, list[str]], x: str = "x") -> DataFrame:
    """Append one-hot indicators of the categorical columns to ``x``."""
    flags = [F.coalesce((F.col(c) == F.lit(v)).cast("double"), F.lit(0.0)) for c, lv in levels.items() for v in lv]
    return df.withColumn(x, F.concat(F.col(x), F.array(*flags))) if flags else df

"""Severity scores side by side per stay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.operators.sparsity import drop_sparse_columns


def severity_features(
    scores: DataFrame,
    systems: Sequence[str] = presets.SCORE_SYSTEMS,
    probability_systems: Sequence[str] = presets.SCORE_PROBABILITY_SYSTEMS,
    max_null_share: float = presets.MAX_NULL_SHARE,
    prune: bool = True,
) -> DataFrame:
    """One row per stay that has every score system, with scores and probabilities side by side.

    Conditional aggregation over the long score table replaces one join per
    system: a stay missing any system is left out, as an inner join would.
    Absent scores and probabilities count as 0; the oasis pre-unit hours keep
    their nulls and the column is dropped when it is mostly null.
    """
    s = scores.dropDuplicates(["icustay_id", "score_system"]).where(F.col("score_system").isin(list(systems)))
    aggs = [F.count_distinct("score_system").alias("_n_systems")]
    for name in systems:
        is_sys = F.col("score_system") == F.lit(name)
        aggs.append(F.max(F.when(is_sys, F.col("score"))).alias(f"_{name}_score"))
    for name in probability_systems:
        is_sys = F.col("score_system") == F.lit(name)
        aggs.append(F.max(F.when(is_sys, F.col("score_probability"))).alias(f"_{name}_prob"))
    aggs.append(F.max(F.when(F.col("score_system") == "oasis", F.col("preiculos_hours"))).alias("oasis_preiculos_hours"))
    wide = s.groupBy("icustay_id").agg(*aggs).where(F.col("_n_systems") == len(systems))
    cols = [F.col("icustay_id")]
    cols += [F.coalesce(F.col(f"_{n}_score"), F.lit(0)).cast("int").alias(f"{n}_score") for n in systems]
    cols += [F.coalesce(F.col(f"_{n}_prob"), F.lit(0.0)).cast("double").alias(f"{n}_prob") for n in probability_systems]
    cols.append(F.col("oasis_preiculos_hours").cast("double"))
    out = wide.select(*cols)
    if prune:
        out = drop_sparse_columns(out, [c for c in out.columns if c != "icustay_id"], max_null_share)
    return out

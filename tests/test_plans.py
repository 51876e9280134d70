"""Physical plans: no Cartesian products, nested-loop joins, Python UDFs on rows or unpartitioned windows."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from wardflow.plans import cohort, evaluation, events, features, importance, ingest, master, preparation, static

JOBS = {
    "lab_summary": lambda s, d: events.lab_summary_frame(*_t(s, d, "labevents", "icustays")),
    "chart_summary": lambda s, d: events.chart_summary_frame(_t(s, d, "chartevents")[0]),
    "readmission_labels": cohort.readmission_labels,
    "static_stay_features": static.static_stay_features,
    "severity_features": static.severity_features,
    "procedure_flags": static.procedure_flags,
    "one_hot_categoricals": static.one_hot_categoricals,
    "lab_features": features.lab_features,
    "chart_concept_features": features.chart_concept_features,
    "master_table": lambda s, d: master.master_table_frame(s, _tables(s, d)),
    "threshold_sweep": evaluation.threshold_sweep,
    "roc_auc": evaluation.roc_auc,
    "calibration_deciles": lambda s, d: evaluation.cal.calibration_table(evaluation.predictions(s, d), bins=10),
    "brier_decomposition": evaluation.brier_decomposition,
    "rank_across_folds": lambda s, d: importance.rk.rank_across_folds(importance.importances(s, d)),
    "stratified_folds": preparation.stratified_folds,
    "quota_folds": preparation.quota_folds,
    "holdout_split": preparation.holdout_split,
    "scale_by_fold": preparation.scale_by_fold,
    "impute_categorical_by_fold": preparation.impute_categorical_by_fold,
    "quarantine_summary": ingest.quarantine_summary,
}

BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def unpartitioned_windows(plan: str) -> list[str]:
    """Window nodes without partition columns.

    Spark prints ``Window [exprs], [partition], [order]`` and leaves out empty
    groups, so a node with one group, or two whose second is an ordering, is
    unpartitioned.
    """
    found = []
    for line in plan.splitlines():
        i = line.find("Window [")
        if i < 0:
            continue
        groups, depth, current = [], 0, ""
        for ch in line[i + len("Window "):]:
            if ch == "[":
                depth += 1
                if depth == 1:
                    current = ""
                    continue
            elif ch == "]":
                depth -= 1
                if depth == 0:
                    groups.append(current)
                    continue
            if depth >= 1:
                current += ch
        ordered_only = len(groups) == 2 and (" ASC" in groups[1] or " DESC" in groups[1])
        if len(groups) == 1 or ordered_only:
            found.append(line.strip())
    return found


def _tables(spark, d):
    from wardflow.sources.tables import Tables

    return Tables(spark, d)


def _t(spark, d, *names):
    t = _tables(spark, d)
    return [getattr(t, n) for n in names]


def test_window_check_sees_unpartitioned_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(df._jdf.queryExecution().executedPlan().toString())
    ok = spark.range(5).withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("id")))
    assert not unpartitioned_windows(ok._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, name):
    d = os.path.join(data_root(), "sf0.001")
    df = JOBS[name](spark, d)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in BANNED:
        assert node not in plan, f"{name} plans a {node}"
    assert not unpartitioned_windows(plan), f"{name} has an unpartitioned window"
    assert "FileScan parquet" in plan

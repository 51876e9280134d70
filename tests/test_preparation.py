"""Fold assignment and fold-safe preparation."""

from __future__ import annotations

from collections import Counter

import pytest

from compare import assert_same
from wardflow.operators import folds as fo
from wardflow.operators import prepare as pr
from wardflow.plans import preparation as pp


def test_impute_mean_by_fold(spark, data_dir, duck):
    assert_same(pp.impute_mean_by_fold(spark, data_dir), duck, pp.IMPUTE_MEAN_BY_FOLD_SQL)


def test_scale_by_fold(spark, data_dir, duck):
    assert_same(pp.scale_by_fold(spark, data_dir), duck, pp.SCALE_BY_FOLD_SQL)


def _balanced(rows, k):
    by_class = {}
    for r in rows:
        by_class.setdefault(r.label, Counter())[r.fold] += 1
    for counts in by_class.values():
        sizes = [counts.get(f, 0) for f in range(1, k + 1)]
        assert max(sizes) - min(sizes) <= 1


def test_stratified_folds(spark, data_dir):
    a = pp.stratified_folds(spark, data_dir).collect()
    b = pp.stratified_folds(spark, data_dir).collect()
    assert sorted(a) == sorted(b)
    assert len({r.icustay_id for r in a}) == len(a)
    _balanced(a, 5)


def test_quota_and_holdout(spark, data_dir):
    q = pp.quota_folds(spark, data_dir).collect()
    assert len({r.icustay_id for r in q}) == len(q)
    h = pp.holdout_split(spark, data_dir).collect()
    n = len(h)
    assert sum(r.side == "train" for r in h) == round(0.8 * n)


def test_fold_examples(spark):
    df = spark.createDataFrame([(i, 1) for i in range(13)], "id bigint, label int")
    strat = Counter(r.fold for r in fo.stratified_folds(df, "id", "label").collect())
    assert sorted(strat.values(), reverse=True) == [3, 3, 3, 2, 2]
    quota = Counter(r.fold for r in fo.quota_folds(df, "id", "label").collect())
    assert [quota[f] for f in range(1, 6)] == [3, 3, 3, 3, 1]
    # Partitioning must not change the assignment.
    again = {r.id: r.fold for r in fo.stratified_folds(df.repartition(7), "id", "label").collect()}
    assert again == {r.id: r.fold for r in fo.stratified_folds(df, "id", "label").collect()}
    with pytest.raises(Exception):
        fo.quota_folds(spark.createDataFrame([(1, 1), (2, 1)], "id bigint, label int"), "id", "label").collect()


def test_mean_and_scale_examples(spark):
    rows = [(1, 1, 0.0), (2, 1, 4.0), (3, 2, None), (4, 2, 6.0)]
    df = spark.createDataFrame(rows, "id bigint, fold int, value double")
    filled = {r.id: r.value for r in pr.impute_mean_by_fold(df, "value").collect()}
    assert filled[3] == 2.0
    scaled = {r.id: r.scaled for r in pr.scale_by_fold(df, "value").collect()}
    assert scaled[4] == pytest.approx(1.0)


def test_categorical_draws(spark):
    # Fold 1 holds the nulls; the other folds hold a 3:1 distribution of two values.
    rows = [(i, 1, None) for i in range(4000)]
    rows += [(10000 + i, 2, "MARRIED" if i % 4 else "SINGLE") for i in range(400)]
    rows += [(20000 + i, 3, "MARRIED") for i in range(3)] + [(30000, 3, "WIDOWED")]
    df = spark.createDataFrame(rows, "id bigint, fold int, marital_status string")
    out = pr.impute_categorical_by_fold(df, "marital_status", "id")
    first = Counter(r.marital_status for r in out.where("fold = 1").collect())
    total = sum(first.values())
    assert total == 4000 and set(first) <= {"MARRIED", "SINGLE", "WIDOWED"}
    assert abs(first["SINGLE"] / total - 100 / 404) < 0.03
    again = Counter(r.marital_status for r in pr.impute_categorical_by_fold(df, "marital_status", "id")
                    .where("fold = 1").collect())
    assert again == first
    kept = {r.id: r.marital_status for r in out.where("fold = 2").collect()}
    assert kept[10001] == "MARRIED"


def test_impute_categorical_job(spark, data_dir):
    out = pp.impute_categorical_by_fold(spark, data_dir)
    seen = {r[0] for r in out.select("marital_status").distinct().collect()}
    assert None not in seen or out.where("marital_status IS NOT NULL").count() == 0

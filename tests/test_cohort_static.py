"""Cohort, label and static-feature jobs against SQL over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from wardflow.plans import cohort, static
from wardflow.sources.tables import SCHEMAS


def test_age_at_entry(spark, data_dir, duck):
    assert_same(cohort.age_at_entry(spark, data_dir), duck, cohort.AGE_AT_ENTRY_SQL)


def test_adult_cohort(spark, data_dir, duck):
    assert_same(cohort.adult_cohort(spark, data_dir), duck, cohort.ADULT_COHORT_SQL)


def test_length_of_stay(spark, data_dir, duck):
    assert_same(cohort.length_of_stay(spark, data_dir), duck, cohort.LENGTH_OF_STAY_SQL)


def test_readmission_labels(spark, data_dir, duck):
    assert_same(cohort.readmission_labels(spark, data_dir), duck, cohort.READMISSION_LABELS_SQL)


def test_labels_are_nested(spark, data_dir):
    rows = cohort.readmission_labels(spark, data_dir).collect()
    for r in rows:
        assert r.r24hrs <= r.r48hrs <= r.r72hrs <= r.r7days <= r.r30days
        assert r.bounceback <= r.r30days
        assert r.r24to72hrs == (1 if r.r72hrs and not r.r24hrs else 0)


def test_procedure_flags(spark, data_dir, duck):
    assert_same(static.procedure_flags(spark, data_dir), duck, static.PROCEDURE_FLAGS_SQL)


def test_code_flags(spark, data_dir, duck):
    assert_same(static.code_flags(spark, data_dir), duck, static.CODE_FLAGS_SQL)


def test_code_category_counts(spark, data_dir, duck):
    assert_same(static.code_category_counts(spark, data_dir), duck, static.CODE_CATEGORY_COUNTS_SQL)


def test_static_stay_features(spark, data_dir, duck):
    assert_same(static.static_stay_features(spark, data_dir), duck, static.STATIC_STAY_FEATURES_SQL)


def test_severity_features(spark, data_dir, duck):
    assert_same(static.severity_features(spark, data_dir), duck, static.SEVERITY_FEATURES_SQL)


@pytest.mark.parametrize("known, kept", [(4, True), (3, False)])
def test_severity_features_keep_a_sparse_column(spark, tmp_path, known, kept):
    """Of ten stays, four or three have the hours: at over 60% gaps the column stays but is null."""
    rows = [(i, 1, 1, name, 5, 0.5, 1, 1, "a", 2.0 if i < known else None)
            for i in range(10) for name in ("sapsii", "sofa", "sirs", "lods", "apsiii", "oasis")]
    spark.createDataFrame(rows, SCHEMAS["severity_scores"]).write.parquet(f"{tmp_path}/severity_scores.parquet")
    got = static.severity_features(spark, str(tmp_path))
    assert len(got.columns) == 12 and got.count() == 10
    assert got.where("oasis_preiculos_hours = 2").count() == (known if kept else 0)


def test_category_vocabulary(spark, data_dir, duck):
    assert_same(static.category_vocabulary(spark, data_dir), duck, static.CATEGORY_VOCABULARY_SQL)


def test_category_distribution(spark, data_dir, duck):
    got = static.category_distribution(spark, data_dir)
    assert_same(got, duck, static.CATEGORY_DISTRIBUTION_SQL)
    for r in got.groupBy("column_name").sum("share").collect():
        assert abs(r[1] - 1.0) < 1e-9


def test_one_hot_categoricals(spark, data_dir, duck):
    assert_same(static.one_hot_categoricals(spark, data_dir), duck, static.ONE_HOT_CATEGORICALS_SQL)

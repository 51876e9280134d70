"""Measurement feature blocks against SQL over the same tables."""

from __future__ import annotations

from compare import assert_same
from wardflow.plans import features


def test_lab_sparse_columns(spark, data_dir, duck):
    assert_same(features.lab_sparse_columns(spark, data_dir), duck, features.LAB_SPARSE_COLUMNS_SQL)


def test_lab_features(spark, data_dir, duck):
    assert_same(features.lab_features(spark, data_dir), duck, features.LAB_FEATURES_SQL)


def test_chart_concept_stats(spark, data_dir, duck):
    assert_same(features.chart_concept_stats(spark, data_dir), duck, features.CHART_CONCEPT_STATS_SQL)


def test_chart_concept_latest(spark, data_dir, duck):
    assert_same(features.chart_concept_latest(spark, data_dir), duck, features.CHART_CONCEPT_LATEST_SQL)


def test_chart_concept_features(spark, data_dir, duck):
    got = features.chart_concept_features(spark, data_dir)
    assert_same(got, duck, features.CHART_CONCEPT_FEATURES_SQL)
    per_stay = got.groupBy("icustay_id").count().select("count").distinct().collect()
    assert [r[0] for r in per_stay] in ([58], [])


def test_event_features_keep_lab_stays(spark, data_dir):
    ev = features.event_features(spark, data_dir)
    labs = features.lab_features(spark, data_dir)
    assert set(r[0] for r in ev.select("icustay_id").distinct().collect()) == set(
        r[0] for r in labs.select("icustay_id").distinct().collect())
    n_lab = labs.count()
    n_stays = labs.select("icustay_id").distinct().count()
    assert ev.count() == n_lab + 58 * n_stays

"""Model preparation and Spark ML fits."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from wardflow.operators import models as md
from wardflow.plans.master import master_table_frame
from wardflow.sources.tables import Tables


@pytest.fixture(scope="module")
def master(spark, sf_dir):
    return master_table_frame(spark, Tables(spark, sf_dir)).checkpoint(eager=True)


def _planted(spark, n=400):
    # Synthetic rows with a label planted from the first two features plus hash noise.
    df = spark.range(n).select(
        F.col("id").alias("icustay_id"),
        (F.abs(F.hash(F.col("id"), F.lit(1))) % 1000 / 1000.0).alias("a"),
        (F.abs(F.hash(F.col("id"), F.lit(2))) % 1000 / 1000.0).alias("b"),
        (F.abs(F.hash(F.col("id"), F.lit(3))) % 1000 / 1000.0).alias("noise"),
    )
    df = df.withColumn("label", ((F.col("a") + F.col("b") + 0.3 * F.col("noise")) > 1.1).cast("int"))
    return df.select("icustay_id", F.array("a", "b", "noise").alias("x"), "label", F.lit("o").alias("outcome"))


def test_planted_signal(spark):
    rows = md.stratified(_planted(spark), 2)
    splits = md.prepared_splits(rows, 2).cache()
    part = splits.where("split_fold = 1")
    model = md.boosted_trees(2, 10, 0.3).fit(md.as_training(part.where("split = 'train'")))
    test = part.where("split = 'test'")
    assert md.held_out_auc(model, test) > 0.85


def test_shuffled_labels_score_near_half(spark):
    rows = _planted(spark).withColumn("label", (F.abs(F.hash("icustay_id", F.lit(9))) % 2).cast("int"))
    splits = md.prepared_splits(md.stratified(rows, 2), 2).cache()
    part = splits.where("split_fold = 1")
    model = md.boosted_trees(2, 10, 0.3).fit(md.as_training(part.where("split = 'train'")))
    assert abs(md.held_out_auc(model, part.where("split = 'test'")) - 0.5) < 0.15


def test_fold_means_ignore_held_out_rows(spark):
    rows = spark.createDataFrame(
        [(1, "o", 1, 0, [0.0]), (2, "o", 2, 0, [4.0]), (3, "o", 1, 1, [None]), (4, "o", 3, 1, [100.0])],
        "icustay_id bigint, outcome string, fold int, label int, x array<double>")
    splits = {(r.split_fold, r.icustay_id): r.x[0] for r in md.prepared_splits(rows, 3).collect()}
    assert splits[(1, 3)] == pytest.approx(52.0)
    edited = rows.withColumn("x", F.when(F.col("icustay_id") == 1, F.array(F.lit(50.0))).otherwise(F.col("x")))
    again = {(r.split_fold, r.icustay_id): r.x[0] for r in md.prepared_splits(edited, 3).collect()}
    assert again[(1, 3)] == splits[(1, 3)]


def test_feature_coverage(spark, master):
    from wardflow.plans.master import feature_coverage_frame

    got = {r.feature: (r.n_stays, r.share) for r in feature_coverage_frame(master).collect()}
    rows = master.select("icustay_id", "features").collect()
    expect = {}
    for r in rows:
        for k, v in r.features.items():
            if v is not None:
                expect[k] = expect.get(k, 0) + 1
    assert {k: v[0] for k, v in got.items()} == expect
    assert all(abs(share - n / len(rows)) < 1e-12 for n, share in got.values())


def test_fits_do_not_depend_on_row_order(spark):
    rows = _planted(spark, 12_000)
    scores = []
    for order in (F.col("icustay_id"), F.col("icustay_id").desc()):
        train = md.for_fitting(md.as_training(rows.repartition(3).orderBy(order)))
        model = md.boosted_trees(2, 3, 0.3).fit(train)
        scores.append({r.icustay_id: r.probability for r in
                       md.positive_probability(model, md.as_training(rows)).select("icustay_id", "probability").collect()})
    assert scores[0] == scores[1]


def test_dense_features_follow_the_names(spark):
    rows = spark.createDataFrame(
        [(1, {"b": 2.0, "ICD9_1": 3.0, "other": 9.0}), (2, {"a": None, "ICD9_1": None}), (3, None), (4, {})],
        "id int, features map<string,double>")
    found = {r.id: r.x for r in rows.select("id", md.feature_array(["a", "b", "ICD9_1"]).alias("x")).collect()}
    assert found == {1: [None, 2.0, 3.0]} | dict.fromkeys((2, 3, 4), [None, None, 0.0])


def test_dense_features_take_time_in_proportion(spark):
    # Looking up every name in every map would compare text 32 billion times here.
    names = [f"n{i:05d}" for i in range(8_000)]
    rows = spark.range(0, 1_000, 1, 4).select(F.map_from_arrays(
        F.array(*map(F.lit, names)), F.array_repeat(F.lit(1.0), len(names))).alias("features"))
    started = time.monotonic()
    assert rows.select(F.explode(md.feature_array(names))).agg(F.sum("col")).first()[0] == 8_000_000
    assert time.monotonic() - started < 30


def test_filling_gaps_moves_no_rows(spark):
    rows = spark.range(10).select("id", F.lit("o").alias("outcome"), F.lit(1).alias("fold"), F.array(F.lit(None).cast("double")).alias("x"))
    means = spark.range(1).select(F.lit("o").alias("outcome"), F.lit(1).alias("fold"), F.array(F.lit(2.0)).alias("_means")).repartition(2)
    filled = md.fill_missing(rows, means, ["outcome"], "fold")
    assert "SortMergeJoin" not in filled._jdf.queryExecution().executedPlan().toString()
    assert [r.x for r in filled.collect()] == [[2.0]] * 10

"""Encoders, scores of recent stays and the readable fold export."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.config import fresh_path
from wardflow.operators.encoder import Encoder, fit_encoder


@pytest.fixture(scope="module")
def stays(spark):
    # Made up for the test: items 1 and 2 share a label, and stay 1 has a gender that fold 2 lacks.
    rows = spark.createDataFrame([
        (1, {"1_mean": 1.0, "2_mean": 5.0, "3_max": 2.0, "4_min": None, "ICD9_39": 1.0}, "F", 0, 1),
        (2, {"1_mean": 3.0, "2_mean": 5.0, "3_max": None, "4_min": None}, "M", 1, 2),
        (3, {"1_mean": None, "2_mean": 5.0, "3_max": 4.0, "4_min": 7.0}, None, 0, 1),
        (4, {"1_mean": 5.0, "2_mean": 5.0, "3_max": 8.0}, "M", 1, 2),
    ], "icustay_id bigint, features map<string,double>, gender string, label int, fold int")
    others = {c: F.lit("a") for c in presets.CATEGORICALS if c != "gender"}
    return rows.withColumns(others | {"age": F.lit(60.0), "log_los": F.lit(1.0), "is_short_los": F.lit(0)})


def test_encoder_learns_from_training_stays_alone(spark, stays):
    encoder = fit_encoder(stays.where("fold = 2"), ["1_mean", "4_min"], ["gender"])
    assert encoder.columns == ["age", "log_los", "is_short_los", "1_mean", "4_min", "gender_M"]
    x = {r["icustay_id"]: r["x"][3:] for r in encoder.encode(stays).collect()}
    assert x == {1: [1.0, None, 0.0], 2: [3.0, None, 1.0], 3: [4.0, None, 1.0], 4: [5.0, None, 1.0]}
    path = fresh_path(spark, "encoders")
    encoder.save(spark, path)
    again = {r["icustay_id"]: r["x"][3:] for r in Encoder.load(spark, path).encode(stays).collect()}
    assert again == x

"""Sampling and fold-safe preparation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import folds as fo
from wardflow.operators import prepare as pr
from wardflow.plans import cohort
from wardflow.sources.tables import Tables

SEED = fo.DEFAULT_SEED


def _labelled(t: Tables) -> DataFrame:
    return cohort.labelled_stays(t).select("icustay_id", F.col("r30days").alias("label"))


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Seeded stratified assignment of labelled stays (30-day label) to five folds."""
    return fo.stratified_folds(_labelled(Tables(spark, data_dir)), "icustay_id", "label", k, seed).select(
        "icustay_id", "label", "fold")


def quota_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Seeded per-class quota folds of labelled stays (30-day label)."""
    return fo.quota_folds(_labelled(Tables(spark, data_dir)), "icustay_id", "label", k, seed).select(
        "icustay_id", "label", "fold")


def holdout_split(spark: SparkSession, data_dir: str, proportion: float = 0.8, seed: int = SEED) -> DataFrame:
    """Seeded split of adult stays with exactly a rounded proportion on the training side."""
    stays = cohort.adult_stays(Tables(spark, data_dir)).select("icustay_id")
    return fo.holdout_split(stays, "icustay_id", proportion, seed).select("icustay_id", "side")


def prediction_folds(t: Tables, outcome: str = "30days") -> DataFrame:
    """Each stay's fold in the stored predictions of one outcome."""
    return t.model_predictions.where(F.col("outcome") == outcome).select("icustay_id", "fold").distinct()


def severity_by_fold(t: Tables) -> DataFrame:
    scores = t.severity_scores.dropDuplicates(["icustay_id", "score_system"]).select(
        "icustay_id", "score_system", F.col("score").cast("double").alias("value"))
    return scores.join(prediction_folds(t), "icustay_id", "inner")


def impute_mean_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing severity scores of held-out stays filled with the training folds' mean."""
    rows = severity_by_fold(Tables(spark, data_dir))
    return pr.impute_mean_by_fold(rows, "value", "fold", ["score_system"]).select(
        "fold", "icustay_id", "score_system", "value")


def scale_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out severity scores scaled by training mean and training population variance."""
    rows = severity_by_fold(Tables(spark, data_dir))
    return pr.scale_by_fold(rows, "value", "fold", ["score_system"]).select(
        "fold", "icustay_id", "score_system", "scaled")


def impute_categorical_by_fold(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Missing marital status of held-out stays drawn from the training folds' distribution."""
    t = Tables(spark, data_dir)
    stays = t.icustays.select("icustay_id", "hadm_id").join(prediction_folds(t), "icustay_id", "inner")
    adm = t.admissions.select("hadm_id", "marital_status")
    rows = stays.join(adm, "hadm_id", "left").select("fold", "icustay_id", "marital_status")
    return pr.impute_categorical_by_fold(rows, "marital_status", "icustay_id", "fold", seed).select(
        "fold", "icustay_id", "marital_status")


# ------------------------------------------------------------ check SQL

_SEVERITY_FOLDS_SQL = """
WITH f AS (SELECT DISTINCT icustay_id, fold FROM model_predictions WHERE outcome = '30days'),
s AS (SELECT DISTINCT icustay_id, score_system, CAST(score AS DOUBLE) AS value FROM severity_scores)
SELECT f.fold, s.icustay_id, s.score_system, s.value FROM s JOIN f ON f.icustay_id = s.icustay_id
"""

_TRAINING_SQL = f"""
WITH r AS ({_SEVERITY_FOLDS_SQL}), k AS (SELECT DISTINCT fold FROM r)
SELECT k.fold, r.score_system, avg(r.value) AS m, count(*) AS n_rows, count(r.value) AS n_vals
FROM k JOIN r ON r.fold <> k.fold GROUP BY k.fold, r.score_system
"""

IMPUTE_MEAN_BY_FOLD_SQL = f"""
WITH r AS ({_SEVERITY_FOLDS_SQL}), t AS ({_TRAINING_SQL})
SELECT r.fold, r.icustay_id, r.score_system, coalesce(r.value, t.m) AS value
FROM r LEFT JOIN t ON t.fold = r.fold AND t.score_system = r.score_system
"""

SCALE_BY_FOLD_SQL = f"""
WITH r AS ({_SEVERITY_FOLDS_SQL}), t AS ({_TRAINING_SQL}),
v AS (
  SELECT t.fold, t.score_system, t.m,
    sum(CASE WHEN r.value IS NULL THEN 0 ELSE (r.value - t.m) ^ 2 END) / count(*) AS var
  FROM t JOIN r ON r.fold <> t.fold AND r.score_system = t.score_system GROUP BY t.fold, t.score_system, t.m
)
SELECT r.fold, r.icustay_id, r.score_system,
  (coalesce(r.value, v.m) - v.m) / CASE WHEN v.var = 0 THEN 1 ELSE v.var END AS scaled
FROM r LEFT JOIN v ON v.fold = r.fold AND v.score_system = r.score_system
"""

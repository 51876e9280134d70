"""Patient-level jobs: grouped folds, overlap between folds, subgroup performance and cohort description."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from wardflow import presets
from wardflow.functions.expressions import days_between
from wardflow.operators import folds as fo
from wardflow.operators import metrics as mt
from wardflow.operators.categorical import long_categories
from wardflow.operators.joins import salted_join
from wardflow.plans import cohort, static
from wardflow.sources.store import replace_table
from wardflow.sources.tables import Tables

RUN_GROUP = ["run_id", "outcome", "model"]


# ------------------------------------------------------------ folds by patient

def grouped_folds(rows: DataFrame, group: str = "subject_id", label: str = "label", k: int = 5,
                  seed: int = fo.DEFAULT_SEED) -> DataFrame:
    """Fold ``1..k`` per row such that all rows of a ``group`` share one.

    Groups with a positive row and groups without form two classes; within each, the numbers of
    groups per fold differ by at most one.
    """
    groups = rows.groupBy(group).agg(F.max(label).alias("_class"))
    assigned = fo.stratified_folds(groups, group, "_class", k, seed).select(group, "fold")
    return salted_join(rows, assigned, [group])


def patient_grouped_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = fo.DEFAULT_SEED) -> DataFrame:
    """Balanced folds of the labelled stays (30-day label) that never split a patient."""
    stays = cohort.labelled_stays(Tables(spark, data_dir)).select(
        "icustay_id", "subject_id", F.col("r30days").alias("label"))
    return grouped_folds(stays, k=k, seed=seed).select("icustay_id", "subject_id", "label", "fold")


# --------------------------------------------------- patients on both sides

def patient_overlap(predictions: DataFrame, stays: DataFrame) -> DataFrame:
    """Rows and AUC per fold, apart for patients who also have rows in other folds of the same run.

    A stay without a known patient counts as a patient of its own.
    """
    known = stays.select("icustay_id", "subject_id").dropDuplicates(["icustay_id"])
    patient = F.coalesce(F.concat(F.lit("p"), F.col("subject_id")), F.concat(F.lit("s"), F.col("icustay_id")))
    rows = predictions.join(known, "icustay_id", "left").withColumn("patient", patient)
    spread = rows.groupBy(*RUN_GROUP, "patient").agg((F.min("fold") < F.max("fold")).alias("shared"))
    sides = mt.roc_auc(salted_join(rows, spread, [*RUN_GROUP, "patient"]), by=[*mt.GROUP, "shared"])
    n = F.col("n_pos") + F.col("n_neg")

    def side(name: str, chosen):
        return [F.coalesce(F.sum(F.when(chosen, n)), F.lit(0)).alias(f"n_{name}"),
                F.max(F.when(chosen, F.col("auc"))).alias(f"auc_{name}")]

    both = [*side("shared", F.col("shared")), *side("unshared", ~F.col("shared"))]
    return sides.groupBy(*mt.GROUP).agg(*both).select(
        *mt.GROUP, "n_shared", "n_unshared", "auc_shared", "auc_unshared")


def patient_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far saved cross-validation results profit from patients with stays in several folds."""
    t = Tables(spark, data_dir)
    return patient_overlap(mt.prediction_rows(t.model_predictions), t.icustays)


def _auc_sql(rows: str, by: str) -> str:
    """AUC per group from mean ranks: an independent form of the Mann-Whitney count."""
    return f"""
SELECT {by}, count(*) AS n, count(*) FILTER (WHERE label = 1) AS positives, 100 * avg(probability) AS predicted,
  100 * avg(label) AS observed,
  CASE WHEN count(DISTINCT label) = 2 THEN
    (sum(rk) FILTER (WHERE label = 1) - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
    / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label = 0)) END AS auc
FROM (SELECT *, rank() OVER (PARTITION BY {by} ORDER BY probability)
        + (count(*) OVER (PARTITION BY {by}, probability) - 1) / 2.0 AS rk FROM ({rows}) q) k
GROUP BY {by}
"""


_OVERLAP_ROWS_SQL = """
WITH p AS (SELECT DISTINCT p.*, s.subject_id FROM model_predictions p LEFT JOIN icustays s ON s.icustay_id = p.icustay_id)
SELECT a.*, EXISTS (SELECT 1 FROM p b WHERE b.run_id = a.run_id AND b.outcome = a.outcome AND b.model = a.model
                    AND b.subject_id = a.subject_id AND b.fold <> a.fold) AS shared
FROM p a
"""

PATIENT_OVERLAP_REPORT_SQL = f"""
SELECT run_id, outcome, model, fold, CAST(coalesce(sum(n) FILTER (WHERE shared), 0) AS BIGINT) AS n_shared,
  CAST(coalesce(sum(n) FILTER (WHERE NOT shared), 0) AS BIGINT) AS n_unshared,
  max(auc) FILTER (WHERE shared) AS auc_shared, max(auc) FILTER (WHERE NOT shared) AS auc_unshared
FROM ({_auc_sql(_OVERLAP_ROWS_SQL, "run_id, outcome, model, fold, shared")}) x
GROUP BY run_id, outcome, model, fold
"""


# ------------------------------------------------------------------ subgroups

def stay_categories(t: Tables) -> DataFrame:
    """The categorical columns of every stay, null where its admission or patient is unknown."""
    adm = t.admissions.select("hadm_id", *[c for c in presets.CATEGORICALS if c not in ("first_careunit", "gender")])
    stays = t.icustays.select("icustay_id", "subject_id", "hadm_id", "first_careunit")
    people = t.patients.select("subject_id", "gender")
    return stays.join(adm, "hadm_id", "left").join(people, "subject_id", "left").select(
        "icustay_id", *presets.CATEGORICALS)


def subgroup_metrics(predictions: DataFrame, categories: DataFrame) -> DataFrame:
    """Size, mean prediction, observed rate and AUC per run and value of every categorical column."""
    rows = predictions.join(categories, "icustay_id", "left")
    parts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in presets.CATEGORICALS])
    long = rows.select(*RUN_GROUP, "probability", "label", F.explode(parts).alias("_p")).select(
        *RUN_GROUP, "probability", "label", "_p.column_name", F.col("_p.value").isNull().alias("_missing"),
        F.coalesce("_p.value", F.lit("")).alias("_value"))
    by = [*RUN_GROUP, "column_name", "_missing", "_value"]
    size = long.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("positives"),
        (F.avg("probability") * 100).alias("predicted"), (F.avg("label") * 100).alias("observed"))
    return size.join(mt.roc_auc(long, by=by).select(*by, "auc"), by).select(
        *RUN_GROUP, "column_name", F.when(~F.col("_missing"), F.col("_value")).alias("value"),
        "n", "positives", "predicted", "observed", "auc")


def subgroup_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored: discrimination and calibration of saved predictions within each patient subgroup."""
    t = Tables(spark, data_dir)
    report = subgroup_metrics(mt.prediction_rows(t.model_predictions), stay_categories(t))
    return replace_table(spark, report, "reports/subgroup_performance")


_COLUMNS_SQL = ", ".join(presets.CATEGORICALS)

_SUBGROUP_ROWS_SQL = f"""
SELECT run_id, outcome, model, probability, label, column_name, value FROM (
  SELECT p.run_id, p.outcome, p.model, p.probability, p.label, {_COLUMNS_SQL}
  FROM (SELECT DISTINCT * FROM model_predictions) p LEFT JOIN icustays s ON s.icustay_id = p.icustay_id
  LEFT JOIN admissions a ON a.hadm_id = s.hadm_id LEFT JOIN patients t ON t.subject_id = s.subject_id
) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_COLUMNS_SQL}))
"""

SUBGROUP_PERFORMANCE_SQL = _auc_sql(_SUBGROUP_ROWS_SQL, "run_id, outcome, model, column_name, value")


# ---------------------------------------------------------- cohort description

def baseline_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adult stays described apart for patients who returned within 30 days and those who did not.

    One row per label, categorical column and value (null is a value), with its share; and one per
    label and numeric characteristic, with count, mean and sample deviation of the known values.
    """
    t = Tables(spark, data_dir)
    labels = cohort.labelled_stays(t).select("icustay_id", F.col("r30days").cast("int").alias("label"))
    stays = static.static_stay_features_frame(t).join(labels, "icustay_id")
    levels = long_categories(stays, presets.CATEGORICALS, "label").groupBy(
        "label", F.col("column_name").alias("characteristic"), F.col("value").alias("level")).agg(
        F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("label", "characteristic"))
    categorical = levels.select(
        "label", "characteristic", "level", "n", (F.col("n") / total).alias("share"),
        F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("sd"))

    scores = t.severity_scores.groupBy("icustay_id").pivot("score_system", presets.SCORE_SYSTEMS).agg(F.max("score"))
    numbers = ["age", "los_days", *presets.SCORE_SYSTEMS]
    wide = stays.withColumn("los_days", days_between("intime", "outtime")).join(scores, "icustay_id", "left")
    long = wide.select("label", *[F.col(c).cast("double").alias(c) for c in numbers]).unpivot(
        ["label"], numbers, "characteristic", "value")
    numeric = long.groupBy("label", "characteristic").agg(
        F.count("value").alias("n"), (F.count("value") / F.count(F.lit(1))).alias("share"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    return categorical.unionByName(numeric.withColumn("level", F.lit(None).cast("string")))


_SCORE_COLUMNS_SQL = ", ".join(
    f"(SELECT max(score) FROM severity_scores v WHERE v.icustay_id = s.icustay_id AND score_system = '{x}')::DOUBLE AS {x}"
    for x in presets.SCORE_SYSTEMS)

BASELINE_CHARACTERISTICS_SQL = f"""
WITH s AS (
  SELECT l.r30days AS label, s.*, trunc((epoch_us(outtime) - epoch_us(intime)) / 1000000.0) / 86400.0 AS los_days,
    {_SCORE_COLUMNS_SQL}
  FROM ({static.STATIC_STAY_FEATURES_SQL}) s JOIN ({cohort.READMISSION_LABELS_SQL}) l ON l.icustay_id = s.icustay_id
), t AS (SELECT label, count(*) AS total FROM s GROUP BY label),
c AS (SELECT label, characteristic, level, count(*) AS n FROM (
  SELECT label, {_COLUMNS_SQL} FROM s) UNPIVOT INCLUDE NULLS (level FOR characteristic IN ({_COLUMNS_SQL}))
  GROUP BY label, characteristic, level),
v AS (SELECT label, characteristic, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd FROM (
  SELECT label, CAST(age AS DOUBLE) AS age, los_days, {", ".join(presets.SCORE_SYSTEMS)} FROM s)
  UNPIVOT INCLUDE NULLS (value FOR characteristic IN (age, los_days, {", ".join(presets.SCORE_SYSTEMS)}))
  GROUP BY label, characteristic)
SELECT c.label, characteristic, level, n, n / total AS share, NULL::DOUBLE AS mean, NULL::DOUBLE AS sd
FROM c JOIN t ON t.label = c.label
UNION ALL
SELECT v.label, characteristic, NULL, n, n / total, mean, sd FROM v JOIN t ON t.label = v.label
"""

"""Evaluation jobs over stored predictions: confusion, sweeps, AUC, calibration and the Brier split.

Every job reads the prediction table with resent copies removed and groups by
run, outcome, model and fold, so all models of all runs are scored in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import calibration as cal
from wardflow.operators import metrics as mt
from wardflow.sources.store import replace_table
from wardflow.sources.tables import Tables

GROUP = mt.GROUP
RUN_GROUP = ["run_id", "outcome", "model"]


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.prediction_rows(Tables(spark, data_dir).model_predictions)


SWEEP_COLUMNS = [*GROUP, "i", "threshold", "tp", "fp", "tn", "fn", "precision", "recall", "specificity", "f1"]


def confusion_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall, specificity and F1 per group at threshold 0.5."""
    return mt.confusion_at_threshold(predictions(spark, data_dir)).select(
        *GROUP, "tp", "fp", "tn", "fn", "precision", "recall", "specificity", "f1")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and metrics at 100 evenly spaced thresholds per group, positive above the threshold."""
    return mt.threshold_sweep(predictions(spark, data_dir), points=100, inclusive=False).select(*SWEEP_COLUMNS)


def threshold_sweep_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and metrics at 101 evenly spaced thresholds per group, positive at or above the threshold."""
    return mt.threshold_sweep(predictions(spark, data_dir), points=101, inclusive=True).select(*SWEEP_COLUMNS)


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """False and true positive rate at each threshold of the 100-point sweep."""
    return mt.roc_points(mt.threshold_sweep(predictions(spark, data_dir), points=100))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve per group, ties counting half."""
    return mt.roc_auc(predictions(spark, data_dir))


def auc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum and maximum fold AUC per run, outcome and model."""
    return mt.auc_summary(mt.roc_auc(predictions(spark, data_dir)))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100-point sweep row with the highest F1 per group, lowest threshold on ties."""
    best = mt.best_threshold(mt.threshold_sweep(predictions(spark, data_dir), points=100))
    return best.select(*GROUP, "threshold", "precision", "recall", "specificity", "f1")


def fold_report_frame(preds: DataFrame) -> DataFrame:
    best = mt.best_threshold(mt.threshold_sweep(preds, points=101, inclusive=True))
    auc = mt.roc_auc(preds).select(*GROUP, "auc")
    return auc.join(best, GROUP, "inner").select(*GROUP, "auc", "threshold", "f1", "precision", "recall")


def fold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored: per group AUC and F1, precision, recall at the first best inclusive-sweep threshold."""
    return replace_table(spark, fold_report_frame(predictions(spark, data_dir)), "reports/fold_report")


def quantile_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven decile and five quartile cut points of predicted probability per group."""
    p = predictions(spark, data_dir)
    return cal.quantile_cutpoints(p, [10, 4]).select(*GROUP, "bins", "j", "cut")


CALIBRATION_COLUMNS = [*GROUP, "bin", "n", "predicted", "observed"]


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored: calibration table per group at the group's own probability deciles."""
    table = cal.calibration_table(predictions(spark, data_dir), bins=10).select(*CALIBRATION_COLUMNS)
    return replace_table(spark, table, "reports/calibration_deciles")


def calibration_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration table per group with four bins at the group's own probability quartiles."""
    return cal.calibration_table(predictions(spark, data_dir), bins=4).select(*CALIBRATION_COLUMNS)


def calibration_at_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration per fold at cut points pooled over all folds of the same run, outcome and model."""
    return cal.calibration_table(predictions(spark, data_dir), bins=10, cut_by=RUN_GROUP).select(
        *CALIBRATION_COLUMNS)


def calibration_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled-cut calibration bins with the sample deviation and 95% t interval of the mean score."""
    return cal.calibration_table(predictions(spark, data_dir), bins=10, cut_by=RUN_GROUP, intervals=True).select(
        *CALIBRATION_COLUMNS, "sd", "lower", "upper")


def pooled_calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile calibration over all folds together per run, outcome and model: one calibration plot per model."""
    return cal.calibration_table(predictions(spark, data_dir), bins=10, by=RUN_GROUP).select(
        *RUN_GROUP, "bin", "n", "predicted", "observed")


def brier_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score split into reliability, resolution and uncertainty per fold and pooled."""
    return cal.brier_decomposition(predictions(spark, data_dir))


def approx_calibration_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate decile cut points per run, outcome and model, in bounded memory per group."""
    return cal.approx_cutpoints(predictions(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class weight per run, outcome and held-out fold of the lasso predictions."""
    lasso = predictions(spark, data_dir).where(F.col("model") == "lasso")
    return mt.class_weights(lasso)


# ------------------------------------------------------------ check SQL

PREDICTIONS_SQL = "SELECT DISTINCT * FROM model_predictions"

_METRICS_SQL = """
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS specificity"""


def _with_f1(inner: str, cols: str) -> str:
    return f"""SELECT {cols}, precision, recall, specificity,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM ({inner}) m"""


CONFUSION_AT_THRESHOLD_SQL = _with_f1(f"""
SELECT run_id, outcome, model, fold, tp, fp, tn, fn, {_METRICS_SQL} FROM (
  SELECT run_id, outcome, model, fold,
    count(*) FILTER (WHERE probability > 0.5 AND label = 1) AS tp,
    count(*) FILTER (WHERE probability > 0.5 AND label <> 1) AS fp,
    count(*) FILTER (WHERE NOT probability > 0.5 AND label <> 1) AS tn,
    count(*) FILTER (WHERE NOT probability > 0.5 AND label = 1) AS fn
  FROM ({PREDICTIONS_SQL}) p GROUP BY run_id, outcome, model, fold
) c""", "run_id, outcome, model, fold, tp, fp, tn, fn")


def _sweep_sql(points: int, op: str) -> str:
    last = points - 1
    return _with_f1(f"""
SELECT run_id, outcome, model, fold, i, threshold, tp, fp, tn, fn, {_METRICS_SQL} FROM (
  SELECT t.run_id, t.outcome, t.model, t.fold, CAST(t.i AS INT) AS i, t.threshold,
    count(*) FILTER (WHERE p.probability {op} t.threshold AND p.label = 1) AS tp,
    count(*) FILTER (WHERE p.probability {op} t.threshold AND p.label <> 1) AS fp,
    count(*) FILTER (WHERE NOT p.probability {op} t.threshold AND p.label <> 1) AS tn,
    count(*) FILTER (WHERE NOT p.probability {op} t.threshold AND p.label = 1) AS fn
  FROM (
    SELECT g.*, r.i, CASE WHEN r.i = {last} THEN hi ELSE lo + (r.i * (hi - lo)) / CAST({last} AS DOUBLE) END AS threshold
    FROM (SELECT run_id, outcome, model, fold, min(probability) AS lo, max(probability) AS hi
          FROM ({PREDICTIONS_SQL}) q GROUP BY run_id, outcome, model, fold) g, range(0, {points}) r(i)
  ) t JOIN ({PREDICTIONS_SQL}) p
    ON p.run_id = t.run_id AND p.outcome = t.outcome AND p.model = t.model AND p.fold = t.fold
  GROUP BY t.run_id, t.outcome, t.model, t.fold, t.i, t.threshold
) c""", "run_id, outcome, model, fold, i, threshold, tp, fp, tn, fn")


THRESHOLD_SWEEP_SQL = _sweep_sql(100, ">")
THRESHOLD_SWEEP_INCLUSIVE_SQL = _sweep_sql(101, ">=")

ROC_POINTS_SQL = f"""
SELECT run_id, outcome, model, fold, i, threshold, 1 - specificity AS fpr, recall AS tpr FROM ({THRESHOLD_SWEEP_SQL}) s
"""

BEST_F1_THRESHOLD_SQL = f"""
SELECT run_id, outcome, model, fold, threshold, precision, recall, specificity, f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, outcome, model, fold ORDER BY f1 DESC, i) AS rn
  FROM ({THRESHOLD_SWEEP_SQL}) s
) WHERE rn = 1
"""

ROC_AUC_SQL = f"""
WITH p AS ({PREDICTIONS_SQL}),
c AS (SELECT run_id, outcome, model, fold, count(*) FILTER (WHERE label = 1) AS n_pos,
        count(*) FILTER (WHERE label <> 1) AS n_neg FROM p GROUP BY run_id, outcome, model, fold),
w AS (SELECT a.run_id, a.outcome, a.model, a.fold,
        sum(CASE WHEN a.probability > b.probability THEN 1.0 WHEN a.probability = b.probability THEN 0.5 ELSE 0.0 END) AS wins
      FROM p a JOIN p b ON a.run_id = b.run_id AND a.outcome = b.outcome AND a.model = b.model AND a.fold = b.fold
      WHERE a.label = 1 AND b.label <> 1 GROUP BY a.run_id, a.outcome, a.model, a.fold)
SELECT c.run_id, c.outcome, c.model, c.fold, c.n_pos, c.n_neg,
  CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN w.wins / (c.n_pos * c.n_neg) END AS auc
FROM c LEFT JOIN w ON c.run_id = w.run_id AND c.outcome = w.outcome AND c.model = w.model AND c.fold = w.fold
"""

AUC_SUMMARY_SQL = f"""
SELECT run_id, outcome, model, avg(auc) AS mean_auc, min(auc) AS min_auc, max(auc) AS max_auc, count(auc) AS n_folds
FROM ({ROC_AUC_SQL}) a GROUP BY run_id, outcome, model
"""

FOLD_REPORT_SQL = f"""
SELECT a.run_id, a.outcome, a.model, a.fold, a.auc, b.threshold, b.f1, b.precision, b.recall
FROM ({ROC_AUC_SQL}) a JOIN (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, outcome, model, fold ORDER BY f1 DESC, i) AS rn
    FROM ({THRESHOLD_SWEEP_INCLUSIVE_SQL}) s) WHERE rn = 1
) b ON a.run_id = b.run_id AND a.outcome = b.outcome AND a.model = b.model AND a.fold = b.fold
"""


def _quantiles_sql(bins: int, group: str) -> str:
    ps = ", ".join(repr(j / bins) for j in range(bins + 1))
    return f"SELECT {group}, quantile_cont(probability, [{ps}]) AS cuts FROM ({PREDICTIONS_SQL}) p GROUP BY {group}"


QUANTILE_CUTPOINTS_SQL = " UNION ALL ".join(
    f"""SELECT run_id, outcome, model, fold, {b} AS bins, CAST(unnest(range(0, {b + 1})) AS INT) AS j, unnest(cuts) AS cut
FROM ({_quantiles_sql(b, 'run_id, outcome, model, fold')}) q""" for b in (10, 4))


def _calibration_sql(bins: int, cut_group: str, intervals: bool = False) -> str:
    on = " AND ".join(f"p.{c} = q.{c}" for c in cut_group.split(", "))
    sd = ", stddev_samp(100 * probability) AS sd" if intervals else ""
    sd_out = ", CASE WHEN coalesce(b.n, 0) >= 2 THEN b.sd END AS sd" if intervals else ""
    return f"""
WITH p AS ({PREDICTIONS_SQL}), q AS ({_quantiles_sql(bins, cut_group)}),
b AS (
  SELECT run_id, outcome, model, fold, bin, count(*) AS n, 100 * avg(probability) AS predicted,
    100 * avg(label) AS observed{sd}
  FROM (SELECT p.*, CAST(1 + len(list_filter(q.cuts[2:{bins}], lambda c: c <= p.probability)) AS INT) AS bin
        FROM p JOIN q ON {on}) x
  GROUP BY run_id, outcome, model, fold, bin
),
g AS (SELECT DISTINCT run_id, outcome, model, fold FROM p)
SELECT g.run_id, g.outcome, g.model, g.fold, CAST(r.bin AS INT) AS bin, coalesce(b.n, 0) AS n, b.predicted, b.observed{sd_out}
FROM g CROSS JOIN range(1, {bins + 1}) r(bin)
LEFT JOIN b ON b.run_id = g.run_id AND b.outcome = g.outcome AND b.model = g.model AND b.fold = g.fold AND b.bin = r.bin
"""


CALIBRATION_DECILES_SQL = _calibration_sql(10, "run_id, outcome, model, fold")

POOLED_CALIBRATION_DECILES_SQL = f"""
WITH p AS ({PREDICTIONS_SQL}), q AS ({_quantiles_sql(10, 'run_id, outcome, model')}),
b AS (
  SELECT run_id, outcome, model, bin, count(*) AS n, 100 * avg(probability) AS predicted, 100 * avg(label) AS observed
  FROM (SELECT p.*, CAST(1 + len(list_filter(q.cuts[2:10], lambda c: c <= p.probability)) AS INT) AS bin
        FROM p JOIN q ON p.run_id = q.run_id AND p.outcome = q.outcome AND p.model = q.model) x
  GROUP BY run_id, outcome, model, bin
),
g AS (SELECT DISTINCT run_id, outcome, model FROM p)
SELECT g.run_id, g.outcome, g.model, CAST(r.bin AS INT) AS bin, coalesce(b.n, 0) AS n, b.predicted, b.observed
FROM g CROSS JOIN range(1, 11) r(bin)
LEFT JOIN b ON b.run_id = g.run_id AND b.outcome = g.outcome AND b.model = g.model AND b.bin = r.bin
"""
CALIBRATION_QUARTILES_SQL = _calibration_sql(4, "run_id, outcome, model, fold")
CALIBRATION_AT_CUTPOINTS_SQL = _calibration_sql(10, "run_id, outcome, model")
CALIBRATION_INTERVAL_PARTS_SQL = _calibration_sql(10, "run_id, outcome, model", intervals=True)

BRIER_DECOMPOSITION_SQL = f"""
WITH p AS (SELECT *, CAST(fold AS VARCHAR) AS f,
    1 + len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9], lambda e: probability > e)) AS bin
  FROM ({PREDICTIONS_SQL}) q),
a AS (SELECT run_id, outcome, model, f, probability, label, bin FROM p
      UNION ALL SELECT run_id, outcome, model, 'total' AS f, probability, label, bin FROM p),
o AS (SELECT run_id, outcome, model, f, avg(label) AS o, count(*) AS n, avg((probability - label) ^ 2) AS mse
      FROM a GROUP BY run_id, outcome, model, f),
k AS (SELECT run_id, outcome, model, f, bin, count(*) AS nk, avg(probability) AS pk, avg(label) AS ok
      FROM a GROUP BY run_id, outcome, model, f, bin)
SELECT o.run_id, o.outcome, o.model, o.f AS fold,
  sum(nk * (pk - ok) ^ 2) / o.n AS rel, sum(nk * (ok - o.o) ^ 2) / o.n AS res, o.o * (1 - o.o) AS unc,
  sum(nk * (pk - ok) ^ 2) / o.n - sum(nk * (ok - o.o) ^ 2) / o.n + o.o * (1 - o.o) AS score, o.mse
FROM o JOIN k ON o.run_id = k.run_id AND o.outcome = k.outcome AND o.model = k.model AND o.f = k.f
GROUP BY o.run_id, o.outcome, o.model, o.f, o.n, o.o, o.mse
"""

CLASS_WEIGHTS_SQL = f"""
WITH p AS (SELECT * FROM ({PREDICTIONS_SQL}) q WHERE model = 'lasso'),
f AS (SELECT run_id, outcome, fold, count(*) FILTER (WHERE label <> 1) AS neg, count(*) FILTER (WHERE label = 1) AS pos
      FROM p GROUP BY run_id, outcome, fold),
t AS (SELECT run_id, outcome, sum(neg) AS tn, sum(pos) AS tp FROM f GROUP BY run_id, outcome)
SELECT f.run_id, f.outcome, f.fold, CAST(t.tn - f.neg AS BIGINT) AS negatives, CAST(t.tp - f.pos AS BIGINT) AS positives,
  CASE WHEN t.tp - f.pos > 0 THEN round_even((t.tn - f.neg) / (t.tp - f.pos), 0) END AS pos_weight
FROM f JOIN t ON f.run_id = t.run_id AND f.outcome = t.outcome
"""

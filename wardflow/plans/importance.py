"""Feature importance jobs: mean ranks, rank stability and readable names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import naming as nm
from wardflow.operators import ranking as rk
from wardflow.sources.store import replace_table
from wardflow.sources.tables import Tables


def importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.importance_rows(Tables(spark, data_dir).feature_importances)


def mean_importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean feature importance over five folds and its rank per run, outcome and model."""
    return rk.mean_importance(importances(spark, data_dir)).select(
        "run_id", "outcome", "model", "feature", "mean_importance", "rank")


def rank_across_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's rank under every outcome, with mean and population deviation."""
    return rk.rank_across_outcomes(rk.mean_importance(importances(spark, data_dir)))


def rank_across_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored: each fold-1 feature's rank in every fold, with strict and null-ignoring statistics."""
    return replace_table(spark, rk.rank_across_folds(importances(spark, data_dir)), "reports/rank_across_folds")


def parse_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family, reference and statistic of each generated feature name."""
    return nm.parse_feature_names(Tables(spark, data_dir).feature_importances)


def name_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable names for item features from the measurement dictionary."""
    t = Tables(spark, data_dir)
    return nm.name_item_features(t.feature_importances, t.d_items)


def name_code_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable names for code-category features, applied after the item names."""
    t = Tables(spark, data_dir)
    return nm.name_code_features(nm.name_item_features(t.feature_importances, t.d_items), t.d_icd_procedures)


# ------------------------------------------------------------ check SQL

IMPORTANCES_SQL = "SELECT DISTINCT * FROM feature_importances"

MEAN_IMPORTANCE_RANKS_SQL = f"""
SELECT run_id, outcome, model, feature, mean_importance,
  CAST(row_number() OVER (PARTITION BY run_id, outcome, model ORDER BY round(mean_importance, 12) DESC, feature) AS INT) AS rank
FROM (SELECT run_id, outcome, model, feature, sum(importance) / 5.0 AS mean_importance
      FROM ({IMPORTANCES_SQL}) i GROUP BY run_id, outcome, model, feature) m
"""

RANK_ACROSS_OUTCOMES_SQL = f"""
WITH r AS ({MEAN_IMPORTANCE_RANKS_SQL}),
n AS (SELECT run_id, model, count(DISTINCT outcome) AS n_out FROM r GROUP BY run_id, model)
SELECT r.run_id, r.model, r.feature, map_from_entries(list(struct_pack(k := r.outcome, v := r.rank))) AS ranks,
  avg(r.rank) AS ranking_avg, stddev_pop(r.rank) AS ranking_std
FROM r JOIN n ON r.run_id = n.run_id AND r.model = n.model
GROUP BY r.run_id, r.model, r.feature, n.n_out HAVING count(DISTINCT r.outcome) = n.n_out
"""

RANK_ACROSS_FOLDS_SQL = f"""
WITH r AS (
  SELECT run_id, outcome, model, fold, feature,
    CAST(row_number() OVER (PARTITION BY run_id, outcome, model, fold ORDER BY round(importance, 12) DESC, feature) AS INT) AS rank
  FROM ({IMPORTANCES_SQL}) i WHERE fold BETWEEN 1 AND 5
), f AS (SELECT run_id, outcome, model, feature FROM r WHERE fold = 1),
g AS (
  SELECT f.run_id, f.outcome, f.model, f.feature,
    [max(r.rank) FILTER (WHERE r.fold = 1), max(r.rank) FILTER (WHERE r.fold = 2), max(r.rank) FILTER (WHERE r.fold = 3),
     max(r.rank) FILTER (WHERE r.fold = 4), max(r.rank) FILTER (WHERE r.fold = 5)] AS fold_ranks,
    count(r.rank) AS n, avg(r.rank) AS na_mean, stddev_samp(r.rank) AS na_std
  FROM f JOIN r ON r.run_id = f.run_id AND r.outcome = f.outcome AND r.model = f.model AND r.feature = f.feature
  GROUP BY f.run_id, f.outcome, f.model, f.feature
)
SELECT run_id, outcome, model, feature, fold_ranks, CASE WHEN n = 5 THEN na_mean END AS full_mean,
  CASE WHEN n = 5 THEN na_std END AS full_std, na_mean, na_std FROM g
"""

_ITEM = nm.ITEM_PATTERN
NAME_ITEM_FEATURES_SQL = f"""
WITH f AS (SELECT DISTINCT feature FROM feature_importances),
p AS (SELECT feature, CASE WHEN regexp_matches(feature, '{_ITEM}')
        THEN try_cast(regexp_extract(feature, '{_ITEM}', 1) AS BIGINT) END AS item,
        regexp_extract(feature, '{_ITEM}', 2) AS stat FROM f)
SELECT p.feature, CASE WHEN d.label IS NOT NULL THEN d.label || ' (' || p.stat || ')' ELSE p.feature END AS display
FROM p LEFT JOIN (SELECT DISTINCT ON (itemid) itemid, label FROM d_items) d ON d.itemid = p.item
"""

_CODE = nm.CODE_PATTERN
NAME_CODE_FEATURES_SQL = f"""
WITH n AS ({NAME_ITEM_FEATURES_SQL}),
c AS (SELECT try_cast(icd9_code AS BIGINT) AS code, icd9_code, long_title FROM d_icd_procedures
      WHERE try_cast(icd9_code AS BIGINT) IS NOT NULL),
t AS (SELECT floor(code / 10) AS category, arg_min(long_title, (code, icd9_code)) AS title FROM c GROUP BY floor(code / 10)),
p AS (SELECT feature, display, CASE WHEN regexp_matches(feature, '{_CODE}') THEN regexp_extract(feature, '{_CODE}', 1) END AS digits FROM n)
SELECT p.feature, CASE WHEN p.digits IS NOT NULL THEN 'ICD9_' || p.digits || '_' || coalesce(t.title, 'UNKNOWN') ELSE p.display END AS display
FROM p LEFT JOIN t ON t.category = try_cast(p.digits AS BIGINT)
"""

_CONCEPTS = "|".join(["Heart_Rate", "Weight", "Respiratory_Rate", "Arterial_BP_Systolic", "Arterial_BP_Diastolic",
                      "Mean_Arterial_BP", "NBP_Systolic", "NBP_Diastolic", "Mean_NBP", "Temperature", "SpO2"])
PARSE_FEATURE_NAMES_SQL = f"""
WITH f AS (SELECT DISTINCT feature FROM feature_importances)
SELECT feature,
  CASE WHEN regexp_matches(feature, '{nm.ITEM_PATTERN}') THEN 'item'
       WHEN regexp_matches(feature, '{nm.CODE_PATTERN}') THEN 'code'
       WHEN regexp_matches(feature, '{nm.PROCEDURE_PATTERN}') THEN 'procedure'
       WHEN regexp_matches(feature, '{nm.SEVERITY_PATTERN}') THEN 'severity'
       WHEN regexp_matches(feature, '{nm.CONCEPT_PATTERN}') THEN 'concept' ELSE 'other' END AS family,
  CASE WHEN regexp_matches(feature, '{nm.ITEM_PATTERN}') THEN regexp_extract(feature, '{nm.ITEM_PATTERN}', 1)
       WHEN regexp_matches(feature, '{nm.CODE_PATTERN}') THEN regexp_extract(feature, '{nm.CODE_PATTERN}', 1)
       WHEN regexp_matches(feature, '{nm.PROCEDURE_PATTERN}') THEN regexp_extract(feature, '{nm.PROCEDURE_PATTERN}', 1)
       WHEN regexp_matches(feature, '{nm.SEVERITY_PATTERN}') THEN regexp_extract(feature, '{nm.SEVERITY_PATTERN}', 1)
       WHEN regexp_matches(feature, '{nm.CONCEPT_PATTERN}') THEN regexp_extract(feature, '{nm.CONCEPT_PATTERN}', 1) END AS ref,
  CASE WHEN regexp_matches(feature, '{nm.ITEM_PATTERN}') THEN regexp_extract(feature, '{nm.ITEM_PATTERN}', 2)
       WHEN regexp_matches(feature, '{nm.CODE_PATTERN}') OR regexp_matches(feature, '{nm.PROCEDURE_PATTERN}')
         OR regexp_matches(feature, '{nm.SEVERITY_PATTERN}') THEN NULL
       WHEN regexp_matches(feature, '{nm.CONCEPT_PATTERN}') THEN regexp_extract(feature, '{nm.CONCEPT_PATTERN}', 2) END AS stat
FROM f
"""

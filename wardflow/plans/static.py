"""Static stay features: admission categoricals, procedures, codes, severity scores and their encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.operators import categorical as cat
from wardflow.operators import codes
from wardflow.operators import severity
from wardflow.operators import stays as st
from wardflow.operators.sparsity import null_shares
from wardflow.plans.cohort import AGE_SQL
from wardflow.sources.tables import Tables


def procedure_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 flag per stay and procedure category: did the stay have any procedure of that category."""
    t = Tables(spark, data_dir)
    proc = t.procedureevents.select("icustay_id", "ordercategoryname")
    vocab = codes.vocabulary(proc, "ordercategoryname")
    return codes.category_flags(t.icustays, proc, "icustay_id", "ordercategoryname", vocab)


PROCEDURE_FLAGS_SQL = """
WITH c AS (SELECT DISTINCT ordercategoryname AS category FROM procedureevents WHERE ordercategoryname IS NOT NULL),
p AS (SELECT DISTINCT icustay_id, ordercategoryname AS category FROM procedureevents
      WHERE icustay_id IS NOT NULL AND ordercategoryname IS NOT NULL),
s AS (SELECT DISTINCT icustay_id FROM icustays)
SELECT s.icustay_id, c.category, CASE WHEN p.icustay_id IS NULL THEN 0 ELSE 1 END AS flag
FROM s CROSS JOIN c LEFT JOIN p ON p.icustay_id = s.icustay_id AND p.category = c.category
"""


def code_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 flag per admission and coded procedure."""
    return codes.code_flags(Tables(spark, data_dir).procedures_icd)


CODE_FLAGS_SQL = """
SELECT hadm_id, icd9_code, CASE WHEN avg(seq_num) IS NOT NULL AND avg(seq_num) <> 0 THEN 1 ELSE 0 END AS flag
FROM procedures_icd WHERE icd9_code IS NOT NULL GROUP BY hadm_id, icd9_code
"""


def code_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission, distinct flagged procedure codes in each of 1,000 integer code categories."""
    return codes.code_category_counts(codes.code_flags(Tables(spark, data_dir).procedures_icd))


CODE_CATEGORY_COUNTS_SQL = f"""
WITH f AS ({CODE_FLAGS_SQL}),
c AS (SELECT hadm_id, try_cast(icd9_code AS BIGINT) AS code FROM f WHERE flag = 1)
SELECT hadm_id, CAST(floor(code / 10) AS INT) AS category, count(DISTINCT code) AS n_codes
FROM c WHERE code IS NOT NULL AND floor(code / 10) BETWEEN 0 AND 999
GROUP BY hadm_id, floor(code / 10)
"""


STATIC_COLUMNS = [
    "icustay_id", "hadm_id", "subject_id", "intime", "outtime", *presets.CATEGORICALS[:-1], "gender", "age",
    "procedure_categories", "icd9_codes",
]


def static_stay_features_frame(t: Tables) -> DataFrame:
    stays = st.closed_stays(t.icustays).select(
        "icustay_id", "hadm_id", "subject_id", "intime", "outtime", "first_careunit")
    adm = t.admissions.select(
        F.col("hadm_id").alias("_a_hadm"), "admission_type", "insurance", "language", "religion",
        "marital_status", "ethnicity")
    p = t.patients.select(F.col("subject_id").alias("_p_subject"), "gender", "dob")
    joined = (stays.join(adm, stays["hadm_id"] == adm["_a_hadm"], "left")
              .join(p, stays["subject_id"] == p["_p_subject"], "left"))
    joined = st.adult_cohort(joined.withColumn("age", st.age_at_entry("dob", "intime")))
    proc = codes.category_sets(t.procedureevents, "icustay_id", "ordercategoryname").withColumnRenamed(
        "categories", "procedure_categories")
    flagged = codes.code_flags(t.procedures_icd).where(F.col("flag") == 1)
    icd = codes.category_sets(flagged, "hadm_id", "icd9_code").withColumnRenamed("categories", "icd9_codes")
    empty = F.array().cast("array<string>")
    out = joined.join(proc, "icustay_id", "left").join(icd, "hadm_id", "left")
    return out.select(
        *[c for c in STATIC_COLUMNS if c not in ("procedure_categories", "icd9_codes")],
        F.coalesce("procedure_categories", empty).alias("procedure_categories"),
        F.coalesce("icd9_codes", empty).alias("icd9_codes"),
    )


def static_stay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per adult stay with categoricals, gender, age, procedure categories and admission codes."""
    return static_stay_features_frame(Tables(spark, data_dir))


STATIC_STAY_FEATURES_SQL = f"""
WITH s AS (
  SELECT s.icustay_id, s.hadm_id, s.subject_id, s.intime, s.outtime, a.admission_type, a.insurance, a.language,
    a.religion, a.marital_status, a.ethnicity, s.first_careunit, p.gender, {AGE_SQL} AS age
  FROM icustays s LEFT JOIN admissions a ON s.hadm_id = a.hadm_id LEFT JOIN patients p ON s.subject_id = p.subject_id
  WHERE s.intime IS NOT NULL AND s.outtime IS NOT NULL
), pc AS (
  SELECT icustay_id, list_sort(list(DISTINCT ordercategoryname)) AS cats FROM procedureevents
  WHERE icustay_id IS NOT NULL AND ordercategoryname IS NOT NULL GROUP BY icustay_id
), ic AS (
  SELECT hadm_id, list_sort(list(DISTINCT icd9_code)) AS codes FROM ({CODE_FLAGS_SQL}) f WHERE flag = 1 GROUP BY hadm_id
)
SELECT s.*, coalesce(pc.cats, []) AS procedure_categories, coalesce(ic.codes, []) AS icd9_codes
FROM s LEFT JOIN pc ON pc.icustay_id = s.icustay_id LEFT JOIN ic ON ic.hadm_id = s.hadm_id
WHERE s.age >= {presets.ADULT_AGE}
"""


def severity_features_frame(scores: DataFrame) -> DataFrame:
    """Scores and probabilities side by side; hours before the unit become null throughout if mostly missing."""
    wide = severity.severity_features(scores, prune=False)
    sparse = null_shares(wide, ["oasis_preiculos_hours"])["oasis_preiculos_hours"] > presets.MAX_NULL_SHARE
    return wide.withColumn("oasis_preiculos_hours", F.lit(None).cast("double")) if sparse else wide


def severity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stay with all six severity scores, scores and probabilities side by side."""
    return severity_features_frame(Tables(spark, data_dir).severity_scores)


SEVERITY_FEATURES_SQL = """
WITH s AS (SELECT DISTINCT * FROM severity_scores),
w AS (
  SELECT icustay_id, count(DISTINCT score_system) AS n,
    max(score) FILTER (WHERE score_system = 'sapsii') AS sapsii_score,
    max(score) FILTER (WHERE score_system = 'sofa') AS sofa_score,
    max(score) FILTER (WHERE score_system = 'sirs') AS sirs_score,
    max(score) FILTER (WHERE score_system = 'lods') AS lods_score,
    max(score) FILTER (WHERE score_system = 'apsiii') AS apsiii_score,
    max(score) FILTER (WHERE score_system = 'oasis') AS oasis_score,
    max(score_probability) FILTER (WHERE score_system = 'sapsii') AS sapsii_prob,
    max(score_probability) FILTER (WHERE score_system = 'lods') AS lods_prob,
    max(score_probability) FILTER (WHERE score_system = 'apsiii') AS apsiii_prob,
    max(score_probability) FILTER (WHERE score_system = 'oasis') AS oasis_prob,
    max(preiculos_hours) FILTER (WHERE score_system = 'oasis') AS oasis_preiculos_hours
  FROM s WHERE score_system IN ('sapsii', 'sofa', 'sirs', 'lods', 'apsiii', 'oasis') GROUP BY icustay_id
)
SELECT icustay_id, coalesce(sapsii_score, 0) AS sapsii_score, coalesce(sofa_score, 0) AS sofa_score,
  coalesce(sirs_score, 0) AS sirs_score, coalesce(lods_score, 0) AS lods_score,
  coalesce(apsiii_score, 0) AS apsiii_score, coalesce(oasis_score, 0) AS oasis_score,
  coalesce(sapsii_prob, 0) AS sapsii_prob, coalesce(lods_prob, 0) AS lods_prob,
  coalesce(apsiii_prob, 0) AS apsiii_prob, coalesce(oasis_prob, 0) AS oasis_prob,
  CASE WHEN 1 - count(oasis_preiculos_hours) OVER () / count(*) OVER () <= 0.6 THEN oasis_preiculos_hours END
    AS oasis_preiculos_hours
FROM w WHERE n = 6
"""


def adult_categoricals(t: Tables) -> DataFrame:
    return static_stay_features_frame(t).select("icustay_id", *presets.CATEGORICALS)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct values of the eight categorical columns over adult stays."""
    return cat.category_vocabulary(adult_categoricals(Tables(spark, data_dir)))


_UNPIVOT_SQL = f"""
SELECT column_name, value FROM (
  SELECT {", ".join(presets.CATEGORICALS)} FROM ({STATIC_STAY_FEATURES_SQL}) x
) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(presets.CATEGORICALS)}))
"""

CATEGORY_VOCABULARY_SQL = f"""
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) AS INT) AS rank
FROM (SELECT DISTINCT column_name, value FROM ({_UNPIVOT_SQL}) u
      WHERE value IS NOT NULL AND value NOT IN ('nan', 'NaN', 'NAN', 'null')) d
"""


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each value of each categorical column among its non-null values over adult stays."""
    return cat.category_distribution(adult_categoricals(Tables(spark, data_dir)))


CATEGORY_DISTRIBUTION_SQL = f"""
SELECT column_name, value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM ({_UNPIVOT_SQL}) u WHERE value IS NOT NULL GROUP BY column_name, value
"""


def one_hot_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 indicator per adult stay, categorical column and vocabulary level."""
    rows = adult_categoricals(Tables(spark, data_dir))
    return cat.one_hot_long(rows, "icustay_id", cat.category_vocabulary(rows))


ONE_HOT_CATEGORICALS_SQL = f"""
WITH s AS ({STATIC_STAY_FEATURES_SQL}),
u AS (SELECT icustay_id, column_name, value FROM (
  SELECT icustay_id, {", ".join(presets.CATEGORICALS)} FROM s
) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(presets.CATEGORICALS)}))),
v AS ({CATEGORY_VOCABULARY_SQL})
SELECT u.icustay_id, v.column_name || '_' || v.value AS feature,
  CASE WHEN u.value = v.value THEN 1 ELSE 0 END AS flag
FROM u JOIN v ON u.column_name = v.column_name
"""

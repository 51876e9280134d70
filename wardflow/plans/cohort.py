"""Cohort jobs: age at entry, adult stays, length of stay and recurrence labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.operators import stays as st
from wardflow.sources.tables import Tables

# DuckDB helpers used by the check SQL: whole seconds between two timestamps, truncated toward zero.
SECONDS_SQL = "trunc((epoch_us({b}) - epoch_us({a})) / 1000000.0)"


def _secs(a: str, b: str) -> str:
    return SECONDS_SQL.format(a=a, b=b)


def age_at_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in years at unit entry for every stay with a known entry time."""
    t = Tables(spark, data_dir)
    s = t.icustays.where(F.col("intime").isNotNull()).select("icustay_id", "subject_id", "intime")
    return st.with_age(s, t.patients).select("icustay_id", "subject_id", "age")


AGE_SQL = f"""CASE WHEN p.dob IS NULL THEN {presets.ELDERLY_AGE}
  WHEN floor({_secs('p.dob', 's.intime')} / 86400.0) / 365.0 < 0
    OR floor({_secs('p.dob', 's.intime')} / 86400.0) / 365.0 > {presets.MAX_PLAUSIBLE_AGE} THEN {presets.ELDERLY_AGE}
  ELSE floor({_secs('p.dob', 's.intime')} / 86400.0) / 365.0 END"""

AGE_AT_ENTRY_SQL = f"""
SELECT s.icustay_id, s.subject_id, {AGE_SQL} AS age
FROM icustays s LEFT JOIN patients p ON s.subject_id = p.subject_id
WHERE s.intime IS NOT NULL
"""


def adult_stays(t: Tables) -> DataFrame:
    s = st.closed_stays(t.icustays).select("icustay_id", "subject_id", "hadm_id", "intime", "outtime")
    return st.adult_cohort(st.with_age(s, t.patients))


def adult_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of adult patients (age at entry of at least 18 years)."""
    return adult_stays(Tables(spark, data_dir)).select("icustay_id", "subject_id", "hadm_id", "age")


ADULT_COHORT_SQL = f"""
SELECT * FROM (
  SELECT s.icustay_id, s.subject_id, s.hadm_id, {AGE_SQL} AS age
  FROM icustays s LEFT JOIN patients p ON s.subject_id = p.subject_id
  WHERE s.intime IS NOT NULL AND s.outtime IS NOT NULL
) WHERE age >= {presets.ADULT_AGE}
"""


def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log length of stay in days and a short-stay flag per stay."""
    s = st.closed_stays(Tables(spark, data_dir).icustays)
    return st.length_of_stay(s).select("icustay_id", "log_los", "is_short_los")


LENGTH_OF_STAY_SQL = f"""
SELECT icustay_id,
  CASE WHEN {_secs('intime', 'outtime')} / 86400.0 > 0 THEN ln({_secs('intime', 'outtime')} / 86400.0) END AS log_los,
  CASE WHEN {_secs('intime', 'outtime')} / 86400.0 < {presets.SHORT_STAY_DAYS} THEN 1 ELSE 0 END AS is_short_los
FROM icustays WHERE intime IS NOT NULL AND outtime IS NOT NULL
"""


LABEL_OUTPUT = ["icustay_id", "subject_id", "hadm_id", "time_to_readmission", *st.LABEL_COLUMNS]


def labelled_stays(t: Tables) -> DataFrame:
    s = st.closed_stays(t.icustays).select("icustay_id", "subject_id", "hadm_id", "intime", "outtime")
    return st.readmission_labels(s)


def readmission_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time to the patient's next unit stay and the seven recurrence labels for every stay."""
    return labelled_stays(Tables(spark, data_dir)).select(*LABEL_OUTPUT)


READMISSION_LABELS_SQL = f"""
WITH s AS (
  SELECT icustay_id, subject_id, hadm_id, intime, outtime,
    lead(intime) OVER w AS next_in, lead(hadm_id) OVER w AS next_hadm
  FROM icustays WHERE intime IS NOT NULL AND outtime IS NOT NULL
  WINDOW w AS (PARTITION BY subject_id ORDER BY intime, outtime, icustay_id)
), g AS (
  SELECT *, {_secs('outtime', 'next_in')} / 86400.0 AS ttr FROM s
), f AS (
  SELECT *, coalesce(CAST(floor(ttr) <= 1 AS INT), 0) AS r24hrs, coalesce(CAST(floor(ttr) <= 2 AS INT), 0) AS r48hrs,
    coalesce(CAST(floor(ttr) <= 3 AS INT), 0) AS r72hrs, coalesce(CAST(floor(ttr) <= 7 AS INT), 0) AS r7days,
    coalesce(CAST(floor(ttr) <= 30 AS INT), 0) AS r30days
  FROM g
)
SELECT icustay_id, subject_id, hadm_id, ttr AS time_to_readmission, r24hrs, r48hrs, r72hrs,
  CAST(r72hrs = 1 AND r24hrs = 0 AS INT) AS r24to72hrs, r7days, r30days,
  coalesce(CAST(r30days = 1 AND next_hadm = hadm_id AS INT), 0) AS bounceback
FROM f
"""

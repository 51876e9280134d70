"""Event summary jobs: lab and bedside readings summarised per stay and item.

One summary per kind of event holds the statistics and the latest value of every stay
and item.  It is computed in one pass, stored, and read by these jobs and by the feature
jobs until the event files change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.operators.measurements import (
    STAT_COLUMNS,
    drop_incomplete,
    events_in_stay,
    measurement_summary,
    once_per_key,
)
from wardflow.sources.tables import Tables


# ---------------------------------------------------------------- lab events

def usable_labs(labevents: DataFrame) -> DataFrame:
    """Lab results that can belong to a stay: with an admission and a numeric value, once per row_id."""
    labs = labevents.select("row_id", "hadm_id", "itemid", "charttime", "valuenum")
    return once_per_key(drop_incomplete(labs, ["hadm_id", "valuenum"]), "row_id", labevents.count())


def lab_readings_in_stay_frame(labevents: DataFrame, icustays: DataFrame) -> DataFrame:
    joined = events_in_stay(usable_labs(labevents), icustays.select("icustay_id", "hadm_id", "intime", "outtime"))
    return joined.select("row_id", "icustay_id", "hadm_id", "itemid", "charttime", "valuenum")


def lab_readings_in_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lab result attached to each unit stay of its admission whose interval holds its time."""
    t = Tables(spark, data_dir)
    return lab_readings_in_stay_frame(t.labevents, t.icustays)


LAB_READINGS_IN_STAY_SQL = """
WITH labs AS (
  SELECT DISTINCT row_id, hadm_id, itemid, charttime, valuenum FROM labevents
  WHERE hadm_id IS NOT NULL AND valuenum IS NOT NULL AND NOT isnan(valuenum)
)
SELECT l.row_id, s.icustay_id, l.hadm_id, l.itemid, l.charttime, l.valuenum
FROM labs l JOIN icustays s
  ON l.hadm_id = s.hadm_id AND l.charttime >= s.intime AND l.charttime <= s.outtime
"""


def lab_summary_frame(labevents: DataFrame, icustays: DataFrame) -> DataFrame:
    return measurement_summary(lab_readings_in_stay_frame(labevents, icustays), ["hadm_id", "icustay_id", "itemid"])


def lab_summary(t: Tables, rebuild: bool = False) -> DataFrame:
    """Stored: statistics and latest in-stay lab value per admission, stay and item."""
    return t.stored("lab_summary", ["labevents", "icustays"], lambda: lab_summary_frame(t.labevents, t.icustays), rebuild)


def lab_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, max, min, sample deviation and count of in-stay lab values per admission, stay and item."""
    return lab_summary(Tables(spark, data_dir)).select("hadm_id", "icustay_id", "itemid", *STAT_COLUMNS)


LAB_INTERVAL_STATS_SQL = f"""
SELECT hadm_id, icustay_id, itemid, avg(valuenum) AS mean_val, max(valuenum) AS max_val,
       min(valuenum) AS min_val, stddev_samp(valuenum) AS stddev_val, count(valuenum) AS count_val
FROM ({LAB_READINGS_IN_STAY_SQL}) r
GROUP BY hadm_id, icustay_id, itemid
"""


def lab_latest_in_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last in-stay lab value per stay and item, averaging readings tied at the last time."""
    return lab_summary(Tables(spark, data_dir)).select(
        "icustay_id", "itemid", "last_time", F.col("last_val").alias("lastmsrmt"), "n_tied")


LAB_LATEST_IN_STAY_SQL = f"""
WITH r AS ({LAB_READINGS_IN_STAY_SQL}),
m AS (SELECT icustay_id, itemid, max(charttime) AS last_time FROM r GROUP BY icustay_id, itemid)
SELECT m.icustay_id, m.itemid, m.last_time, avg(r.valuenum) AS lastmsrmt, count(*) AS n_tied
FROM m JOIN r ON r.icustay_id = m.icustay_id AND r.itemid = m.itemid AND r.charttime = m.last_time
GROUP BY m.icustay_id, m.itemid, m.last_time
"""


# ------------------------------------------------------------- chart events

def usable_charts(chartevents: DataFrame) -> DataFrame:
    """Bedside readings with a stay, an item and a numeric value, once per row_id."""
    charts = chartevents.select("row_id", "icustay_id", "itemid", "charttime", "valuenum")
    return once_per_key(drop_incomplete(charts, ["icustay_id", "itemid", "valuenum"]), "row_id", chartevents.count())


def chart_summary_frame(chartevents: DataFrame) -> DataFrame:
    return measurement_summary(usable_charts(chartevents), ["icustay_id", "itemid"])


def chart_summary(t: Tables, rebuild: bool = False) -> DataFrame:
    """Stored: statistics and latest value of the bedside readings per stay and item."""
    return t.stored("chart_summary", ["chartevents"], lambda: chart_summary_frame(t.chartevents), rebuild)


def chart_stats_of(summary: DataFrame) -> DataFrame:
    return summary.select("icustay_id", "itemid", *STAT_COLUMNS)


def chart_measurement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, max, min, sample deviation and count of bedside readings per stay and item."""
    return chart_stats_of(chart_summary(Tables(spark, data_dir)))


CHART_READINGS_SQL = """
SELECT DISTINCT row_id, icustay_id, itemid, charttime, valuenum FROM chartevents
WHERE icustay_id IS NOT NULL AND itemid IS NOT NULL AND valuenum IS NOT NULL AND NOT isnan(valuenum)
"""

CHART_MEASUREMENT_STATS_SQL = f"""
SELECT icustay_id, itemid, avg(valuenum) AS mean_val, max(valuenum) AS max_val, min(valuenum) AS min_val,
       stddev_samp(valuenum) AS stddev_val, count(valuenum) AS count_val
FROM ({CHART_READINGS_SQL}) c
GROUP BY icustay_id, itemid
"""


def vital_sign_readings_frame(chartevents: DataFrame, items: list[int] | None = None) -> DataFrame:
    items = presets.VITAL_SIGN_ITEMS if items is None else items
    charts = chartevents.where(F.col("itemid").isin(items))
    return usable_charts(charts)


def vital_sign_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bedside readings of the 29 preset vital-sign items that have a stay and a value."""
    return vital_sign_readings_frame(Tables(spark, data_dir).chartevents)


VITAL_SIGN_READINGS_SQL = f"""
SELECT row_id, icustay_id, itemid, charttime, valuenum FROM ({CHART_READINGS_SQL}) c
WHERE itemid IN ({", ".join(str(i) for i in presets.VITAL_SIGN_ITEMS)})
"""


def chart_latest_of(summary: DataFrame, items: list[int] | None = None) -> DataFrame:
    """Latest values of some items, by default the preset vital signs."""
    items = presets.VITAL_SIGN_ITEMS if items is None else items
    return summary.where(F.col("itemid").isin(items)).select(
        "icustay_id", "itemid", "last_time", F.col("last_val").alias("lastmsmt"), "n_tied")


def chart_latest_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last reading per stay and preset vital-sign item, averaging readings tied at that time."""
    return chart_latest_of(chart_summary(Tables(spark, data_dir)))


CHART_LATEST_MEASUREMENT_SQL = f"""
WITH r AS ({VITAL_SIGN_READINGS_SQL}),
m AS (SELECT icustay_id, itemid, max(charttime) AS last_time FROM r GROUP BY icustay_id, itemid)
SELECT m.icustay_id, m.itemid, m.last_time, avg(r.valuenum) AS lastmsmt, count(*) AS n_tied
FROM m JOIN r ON r.icustay_id = m.icustay_id AND r.itemid = m.itemid AND r.charttime = m.last_time
GROUP BY m.icustay_id, m.itemid, m.last_time
"""


def refresh_event_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored summaries that the feature jobs read, and list the rows of each view on them."""
    t = Tables(spark, data_dir)
    labs, charts = lab_summary(t, rebuild=True), chart_summary(t, rebuild=True)
    views = {"lab_interval_stats": labs, "lab_latest_in_stay": labs, "chart_measurement_stats": charts,
             "chart_latest_measurement": chart_latest_of(charts)}
    counts = [(name, view.count()) for name, view in views.items()]
    return spark.createDataFrame(counts, "summary string, n_rows long")

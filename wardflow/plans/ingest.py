"""Ingestion jobs: raw event tables read by name, cast to declared types, deduplicated and screened.

Each reading is written once, with a status and, when rejected, a reason, as
one table partitioned by status.  Accepted readings are what the feature jobs
use; the quarantine partition keeps everything else for inspection.  One pass
over the source writes both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.config import store_path
from wardflow.operators.measurements import once_per_key
from wardflow.sources.store import SnapshotTable
from wardflow.sources.tables import Tables

CHART_COLUMNS = ["row_id", "subject_id", "hadm_id", "icustay_id", "itemid", "charttime", "storetime", "valuenum"]
LAB_COLUMNS = ["row_id", "subject_id", "hadm_id", "itemid", "charttime", "valuenum"]


def screen(df: DataFrame, rules: list[tuple[str, F.Column]]) -> DataFrame:
    """Add ``reason`` (the first failed rule, null when accepted) and ``status``."""
    reason = None
    for name, ok in rules:
        reason = F.when(~ok, F.lit(name)) if reason is None else reason.when(~ok, F.lit(name))
    return df.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined"))


def _publish(spark: SparkSession, screened: DataFrame, name: str, cols: list[str]) -> DataFrame:
    table = SnapshotTable(spark, store_path(spark, "ingest", name))
    version = table.commit(screened, partition_by=["status"])
    return table.read(version).where(F.col("status") == "accepted").select(*cols)


def chart_screen(chartevents: DataFrame) -> DataFrame:
    charts = once_per_key(chartevents, "row_id", chartevents.count())
    return screen(charts, [
        ("missing_stay", F.col("icustay_id").isNotNull()),
        ("missing_item", F.col("itemid").isNotNull()),
        ("missing_time", F.col("charttime").isNotNull()),
        ("text_only", F.col("valuenum").isNotNull()),
    ])


def ingest_chart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted bedside readings, once per row_id; rejected ones go to quarantine with a reason."""
    return _publish(spark, chart_screen(Tables(spark, data_dir).chartevents), "chartevents", CHART_COLUMNS)


def lab_screen(labevents: DataFrame) -> DataFrame:
    labs = once_per_key(labevents, "row_id", labevents.count())
    return screen(labs, [
        ("outpatient", F.col("hadm_id").isNotNull()),
        ("missing_item", F.col("itemid").isNotNull()),
        ("missing_time", F.col("charttime").isNotNull()),
        ("text_only", F.col("valuenum").isNotNull()),
    ])


def ingest_lab_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lab results, once per row_id; outpatient and text-only results go to quarantine."""
    return _publish(spark, lab_screen(Tables(spark, data_dir).labevents), "labevents", LAB_COLUMNS)


def quarantine(spark: SparkSession, name: str) -> DataFrame:
    """The rejected rows of an ingested table, with their reasons."""
    return SnapshotTable(spark, store_path(spark, "ingest", name)).read().where(F.col("status") == "quarantined")


INGEST_CHART_EVENTS_SQL = """
SELECT DISTINCT row_id, subject_id, hadm_id, icustay_id, itemid, charttime, storetime, valuenum FROM chartevents
WHERE icustay_id IS NOT NULL AND itemid IS NOT NULL AND charttime IS NOT NULL AND valuenum IS NOT NULL
"""

INGEST_LAB_EVENTS_SQL = """
SELECT DISTINCT row_id, subject_id, hadm_id, itemid, charttime, valuenum FROM labevents
WHERE hadm_id IS NOT NULL AND itemid IS NOT NULL AND charttime IS NOT NULL AND valuenum IS NOT NULL
"""


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per event table, status and reason after screening: the data-quality view of ingestion.

    Computed from the raw tables with the same screens as the ingestion jobs,
    so it can run before them; accepted rows appear with a null reason.
    """
    t = Tables(spark, data_dir)
    parts = [
        chart_screen(t.chartevents).groupBy("status", "reason").agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
            "source", F.lit("chartevents")),
        lab_screen(t.labevents).groupBy("status", "reason").agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
            "source", F.lit("labevents")),
    ]
    return parts[0].unionByName(parts[1]).select("source", "status", "reason", "n_rows")


QUARANTINE_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT * FROM chartevents), l AS (SELECT DISTINCT * FROM labevents),
cs AS (SELECT CASE WHEN icustay_id IS NULL THEN 'missing_stay' WHEN itemid IS NULL THEN 'missing_item'
                   WHEN charttime IS NULL THEN 'missing_time' WHEN valuenum IS NULL OR isnan(valuenum) THEN 'text_only' END AS reason
       FROM c),
ls AS (SELECT CASE WHEN hadm_id IS NULL THEN 'outpatient' WHEN itemid IS NULL THEN 'missing_item'
                   WHEN charttime IS NULL THEN 'missing_time' WHEN valuenum IS NULL OR isnan(valuenum) THEN 'text_only' END AS reason
       FROM l)
SELECT 'chartevents' AS source, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'quarantined' END AS status, reason,
  count(*) AS n_rows FROM cs GROUP BY ALL
UNION ALL
SELECT 'labevents' AS source, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'quarantined' END AS status, reason,
  count(*) AS n_rows FROM ls GROUP BY ALL
"""

"""Regular time series from irregular bedside readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.functions.expressions import seconds_between
from wardflow.operators import concepts as cn
from wardflow.operators.joins import salted_join
from wardflow.operators.measurements import dealt_out
from wardflow.plans import events, features
from wardflow.sources.tables import Tables


def _hour(time: str):
    return F.floor(seconds_between("intime", time) / 3600).cast("int")


def stay_hours(stays: DataFrame) -> DataFrame:
    """Every hour of each stay.  A small file of stays makes many hours, so they are dealt out first."""
    n_hours = stays.agg(F.sum(_hour("outtime") + 1)).first()[0] or 0
    return dealt_out(stays, n_hours, "icustay_id").select(
        "icustay_id", F.explode(F.sequence(F.lit(0), _hour("outtime"))).alias("hour"))


def hourly_vital_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means of eleven cleaned vital signs for every unit stay, from entry to exit.

    Hours without a reading have a row of nulls.  Those rows and the readings meet in one
    aggregation, which combines partially before its shuffle.
    """
    t = Tables(spark, data_dir)
    stays = t.icustays.where("outtime >= intime").select("icustay_id", "intime", "outtime")

    readings = events.vital_sign_readings_frame(t.chartevents, features.CONCEPT_ITEM_IDS)
    inside = salted_join(readings, stays, ["icustay_id"]).where("charttime BETWEEN intime AND outtime")
    values = cn.convert_units(inside, cn.concept_table(spark), ["valuenum"]).select(
        "icustay_id", _hour("charttime").alias("hour"), "concept",
        cn.range_rule(F.col("concept"), F.col("valuenum")).alias("value"))

    return values.unionByName(stay_hours(stays), allowMissingColumns=True).groupBy("icustay_id", "hour").agg(
        *[F.avg(F.when(F.col("concept") == c, F.col("value"))).alias(c) for c in presets.CONCEPT_ITEMS])


_HOUR_SQL = "CAST(floor((epoch_us({}) - epoch_us(intime)) / 3600000000.0) AS INT)"
_RANGE_SQL = " ".join(f"WHEN '{c}' THEN v BETWEEN {lo} AND {hi}" for c, (lo, hi) in presets.CONCEPT_RANGES.items())
_MEANS_SQL = ", ".join(f"avg(v) FILTER (WHERE concept = '{c}') AS {c}" for c in presets.CONCEPT_ITEMS)

HOURLY_VITAL_SIGNS_SQL = f"""
WITH s AS (SELECT icustay_id, intime, outtime FROM icustays WHERE outtime >= intime),
g AS (SELECT icustay_id, unnest(range({_HOUR_SQL.format("outtime")} + 1)) AS hour FROM s),
r AS (
  SELECT s.icustay_id, {_HOUR_SQL.format("charttime")} AS hour, concept, valuenum * scale + off AS v
  FROM ({events.CHART_READINGS_SQL}) e JOIN s ON s.icustay_id = e.icustay_id AND charttime BETWEEN intime AND outtime
  JOIN ({features.CONCEPTS_SQL}) c ON c.itemid = e.itemid
), m AS (
  SELECT icustay_id, hour, {_MEANS_SQL} FROM r WHERE CASE concept {_RANGE_SQL} ELSE true END GROUP BY icustay_id, hour
)
SELECT CAST(g.hour AS INT) AS hour, g.icustay_id, m.* EXCLUDE (icustay_id, hour)
FROM g LEFT JOIN m ON m.icustay_id = g.icustay_id AND m.hour = g.hour
"""

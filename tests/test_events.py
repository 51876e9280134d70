"""Event summaries against SQL over the same tables."""

from __future__ import annotations

import datetime as dt

from compare import assert_same
from wardflow.operators import measurements
from wardflow.plans import events, series
from wardflow.sources.tables import SCHEMAS, Tables


def test_lab_readings_in_stay(spark, data_dir, duck):
    assert_same(events.lab_readings_in_stay(spark, data_dir), duck, events.LAB_READINGS_IN_STAY_SQL)


def test_lab_interval_stats(spark, data_dir, duck):
    assert_same(events.lab_interval_stats(spark, data_dir), duck, events.LAB_INTERVAL_STATS_SQL)


def test_lab_latest_in_stay(spark, data_dir, duck):
    assert_same(events.lab_latest_in_stay(spark, data_dir), duck, events.LAB_LATEST_IN_STAY_SQL)


def test_chart_measurement_stats(spark, data_dir, duck):
    assert_same(events.chart_measurement_stats(spark, data_dir), duck, events.CHART_MEASUREMENT_STATS_SQL)


def test_vital_sign_readings(spark, data_dir, duck):
    assert_same(events.vital_sign_readings(spark, data_dir), duck, events.VITAL_SIGN_READINGS_SQL)


def test_chart_latest_measurement(spark, data_dir, duck):
    assert_same(events.chart_latest_measurement(spark, data_dir), duck, events.CHART_LATEST_MEASUREMENT_SQL)


def test_large_tables_are_dealt_out_by_rows(spark, monkeypatch):
    """However well its rows pack, a table with more rows gets more tasks."""
    monkeypatch.setattr(measurements, "TASK_ROWS", 10)
    day = dt.datetime(2135, 1, 1)
    labs = spark.createDataFrame([(i % 35, 5, 6, 211, day, "1", 1.0, None, None) for i in range(40)], SCHEMAS["labevents"]).coalesce(1)
    charts = spark.createDataFrame([(i % 35, 5, 6, 7, 211, day, day, "1", 1.0, None, None) for i in range(40)], SCHEMAS["chartevents"]).coalesce(1)
    for found in (events.usable_labs(labs), events.usable_charts(charts)):
        assert found.rdd.getNumPartitions() == 4 and sorted(r.row_id for r in found.collect()) == list(range(35))


def test_hours_of_stays_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(measurements, "TASK_ROWS", 10)
    day = dt.datetime(2135, 1, 1)
    stays = spark.createDataFrame([(i, day, day + dt.timedelta(hours=9)) for i in range(8)],
                                  "icustay_id long, intime timestamp_ntz, outtime timestamp_ntz").coalesce(1)
    hours = series.stay_hours(stays)
    assert hours.rdd.getNumPartitions() == 8
    assert sorted(map(tuple, hours.collect())) == [(i, h) for i in range(8) for h in range(10)]


def test_refresh_event_summaries(spark, data_dir):
    rows = {r["summary"]: r["n_rows"] for r in events.refresh_event_summaries(spark, data_dir).collect()}
    assert set(rows) == {"lab_interval_stats", "lab_latest_in_stay", "chart_measurement_stats",
                         "chart_latest_measurement"}
    assert rows["chart_measurement_stats"] == events.chart_measurement_stats(spark, data_dir).count()


def test_summary_follows_its_files(spark, tmp_path):
    """A stored summary is read again until its files change, and never serves another folder."""
    day = dt.datetime(2135, 1, 1)

    def deliver(folder, value, mode="overwrite"):
        rows = [(1, 5, 6, 7, 211, day, day, "x", value, "bpm", None)]
        spark.createDataFrame(rows, SCHEMAS["chartevents"]).write.mode(mode).parquet(f"{tmp_path}/{folder}/chartevents.parquet")
        return Tables(spark, f"{tmp_path}/{folder}")

    first, second = deliver("a", 80.0), deliver("b", 90.0)
    stored = events.chart_summary(first)
    assert stored.first().mean_val == 80 and events.chart_summary(second).first().mean_val == 90
    assert events.chart_summary(first).inputFiles() == stored.inputFiles()
    assert events.chart_summary(first, rebuild=True).inputFiles() != stored.inputFiles()
    assert events.chart_summary(deliver("a", 70.0)).first().mean_val == 70

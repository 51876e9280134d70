"""Incremental merges, streams and ingestion: final results equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import uuid

import pytest

from compare import assert_same, rows_of_spark
from wardflow.plans import  ingest


def _same_frames(a, b, digits=6):
    cols = a.columns
    assert rows_of_spark(a, cols, digits) == rows_of_spark(b.select(*cols), cols, digits)


SCHEMA = "row_id bigint, icustay_id bigint, itemid bigint, charttime timestamp_ntz, storetime timestamp_ntz, valuenum double"


def _t(h):
    return dt.datetime(2135, 1, 1) + dt.timedelta(hours=h)


def test_ingest_chart_events(spark, data_dir, duck):
    assert_same(ingest.ingest_chart_events(spark, data_dir), duck, ingest.INGEST_CHART_EVENTS_SQL)
    rejected = ingest.quarantine(spark, "chartevents")
    assert rejected.where("reason IS NULL").count() == 0


def test_ingest_lab_events(spark, data_dir, duck):
    assert_same(ingest.ingest_lab_events(spark, data_dir), duck, ingest.INGEST_LAB_EVENTS_SQL)
    reasons = {r[0] for r in ingest.quarantine(spark, "labevents").select("reason").distinct().collect()}
    assert reasons <= {"outpatient", "missing_item", "missing_time", "text_only"}


def test_quarantine_summary(spark, data_dir, duck):
    assert_same(ingest.quarantine_summary(spark, data_dir), duck, ingest.QUARANTINE_SUMMARY_SQL)

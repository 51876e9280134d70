"""Exports and monitoring jobs against SQL, definitions and files."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from wardflow.operators.ordering import numbered_rows
from wardflow.plans import cohort, delivery, static
from wardflow.sources.tables import SCHEMAS


def test_numbered_rows(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 10).alias("a"), "id").repartition(9)
    got = [(r.row_no, r.a, r.id) for r in numbered_rows(rows, ["a", "id"]).orderBy("row_no").collect()]
    assert got == [(i + 1, a, b) for i, (a, b) in enumerate(sorted((k * 7 % 10, k) for k in range(1000)))]
    assert numbered_rows(rows.limit(0), ["a"]).count() == 0


def test_export_master_csv(spark, sf_dir):
    got = delivery.export_master_csv(spark, sf_dir)
    rows = sorted(got.collect(), key=lambda r: r.row_no)
    assert [r.row_no for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.subject_id, r.intime, r.outtime, r.icustay_id) for r in rows]
    assert keys == sorted(keys)
    stays = {r.icustay_id: r for r in static.static_stay_features(spark, sf_dir).collect()}
    labels = {r.icustay_id: r for r in cohort.readmission_labels(spark, sf_dir).collect()}
    assert stays.keys() == {r.icustay_id for r in rows}
    for r in rows:
        s, y = stays[r.icustay_id], labels[r.icustay_id]
        assert all(r[c] == (s[c] or None) for c in ("ethnicity", "marital_status", "intime", "age", "gender"))
        assert (r.time_to_readmission, r.r30days) == (y.time_to_readmission, y.r30days)
        codes = {f"PROCEDURE_{c}" for c in s.procedure_categories} | {f"ICD9_{c}" for c in s.icd9_codes}
        assert {k for k in r.features if k.startswith(("PROCEDURE_", "ICD9_"))} == codes
        assert None not in r.features.values()


def test_export_keeps_odd_text(spark, tmp_path):
    from wardflow.sources.files import read_csv_table, write_csv_table

    odd = [' a "b", c ', "line\nbreak\r\nand\rmore", "back\\slash", '"', ",", "é中", None, "x"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(odd)], "itemid long, label string")
    write_csv_table(frame, f"{tmp_path}/odd", order_by=["itemid"])
    back = read_csv_table(spark, f"{tmp_path}/odd", SCHEMAS["d_items"]).orderBy("itemid").collect()
    assert [r.label for r in back] == odd

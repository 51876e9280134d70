"""Sources, sinks and column helpers: round trips and small cases."""

from __future__ import annotations

import os
import tempfile

from compare import rows_of_spark
from wardflow.operators import columns as cl
from wardflow.sources.files import ordered_output, read_csv_table, write_csv_table
from wardflow.sources.store import SnapshotTable
from wardflow.sources.tables import SCHEMAS, read_table


def test_csv_round_trip(spark, data_dir):
    admissions = read_table(spark, data_dir, "admissions")
    path = os.path.join(tempfile.mkdtemp(prefix="wardflow-csv-"), "admissions")
    write_csv_table(admissions, path, order_by=["hadm_id"])
    back = read_csv_table(spark, path, SCHEMAS["admissions"])
    assert back.dtypes == admissions.dtypes
    cols = admissions.columns
    assert rows_of_spark(back, cols) == rows_of_spark(admissions, cols)
    trimmed = read_csv_table(spark, path, SCHEMAS["admissions"], drop=["religion", "hadm_id"], keep=["hadm_id"])
    assert "religion" not in trimmed.columns and "hadm_id" in trimmed.columns


def test_csv_reads_by_name(spark):
    # Columns in another order and an extra one: binding is by header name.
    path = os.path.join(tempfile.mkdtemp(prefix="wardflow-csv-"), "items.csv")
    with open(path, "w") as fh:
        fh.write("label,extra,itemid,linksto\n\"Heart Rate, bedside\",x,211,chartevents\n")
    df = read_csv_table(spark, path, SCHEMAS["d_items"])
    r = df.collect()[0]
    assert r.itemid == 211 and r.label == "Heart Rate, bedside" and r.category is None


def test_ordered_output(spark):
    df = spark.createDataFrame([(3,), (1,), (None,), (2,)], "k int")
    assert [r.k for r in ordered_output(df, ["k"]).collect()] == [1, 2, 3, None]


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, 0.5, None, None, "a")],
                               "icustay_id bigint, sofa_score double, PROCEDURE_X double, ICD9_1 double, gender string")
    picked = cl.select_by_pattern(df, prefixes=["PROCEDURE_", "ICD9_"], always=["icustay_id"])
    assert picked.columns == ["icustay_id", "PROCEDURE_X", "ICD9_1"]
    dropped = cl.select_by_pattern(df, regex=r"_score$", exclude=True)
    assert "sofa_score" not in dropped.columns and "gender" in dropped.columns
    filled = cl.fill_absent(df).collect()[0]
    assert filled.PROCEDURE_X == 0.0 and filled.ICD9_1 == 0.0 and filled.gender == "a"
    _, feats, labels = cl.split_roles(df, ["icustay_id"], ["gender"], exclude=["sofa_score"])
    assert feats == ["PROCEDURE_X", "ICD9_1"] and labels == ["gender"]
    assert cl.project_columns(df, drop=["gender"]).columns == ["icustay_id", "sofa_score", "PROCEDURE_X", "ICD9_1"]


def test_item_dictionary_keeps_duplicates(spark, data_dir):
    d = read_table(spark, data_dir, "d_items")
    stacked = cl.item_dictionary(cl.items_by_source(d, "chartevents"), cl.items_by_source(d, "labevents"), d)
    assert stacked.count() == 2 * d.count()


def test_snapshots_become_visible_when_complete(spark):
    root = tempfile.mkdtemp(prefix="wardflow-snap-")
    snaps = SnapshotTable(spark, root)
    assert snaps.read() is None
    v1 = snaps.commit(spark.createDataFrame([(1,)], "a int"))
    v2 = snaps.commit(spark.createDataFrame([(2,)], "a int"))
    # A half-written version (no success marker) is ignored.
    os.makedirs(os.path.join(root, "v00000003"))
    assert (v1, v2, snaps.latest_version()) == (1, 2, 2)
    assert [r.a for r in snaps.read().collect()] == [2]


def test_text_that_is_no_number_becomes_null(spark, tmp_path):
    from wardflow.sources.files import read_csv_table
    from wardflow.sources.tables import SCHEMAS

    (tmp_path / "lab.csv").write_text("row_id,valuenum\n1,<0.1\n2,7.5\nx,3\n")
    rows = read_csv_table(spark, str(tmp_path / "lab.csv"), SCHEMAS["labevents"]).collect()
    assert [(r.row_id, r.valuenum) for r in rows] == [(1, None), (2, 7.5), (None, 3.0)]

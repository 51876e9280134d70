"""Patient-level jobs, hourly series and the import of lab text files."""

from __future__ import annotations

from collections import Counter

from compare import assert_same
from wardflow.config import fresh_path
from wardflow.plans import patients, series
from wardflow.plans.lab_import import import_lab_results


def test_patient_overlap_report(spark, data_dir, duck):
    assert_same(patients.patient_overlap_report(spark, data_dir), duck, patients.PATIENT_OVERLAP_REPORT_SQL)


def test_subgroup_performance(spark, data_dir, duck):
    assert_same(patients.subgroup_performance(spark, data_dir), duck, patients.SUBGROUP_PERFORMANCE_SQL, digits=10)


def test_baseline_characteristics(spark, data_dir, duck):
    assert_same(patients.baseline_characteristics(spark, data_dir), duck, patients.BASELINE_CHARACTERISTICS_SQL)


def test_hourly_vital_signs(spark, data_dir, duck):
    assert_same(series.hourly_vital_signs(spark, data_dir), duck, series.HOURLY_VITAL_SIGNS_SQL)


def test_patient_grouped_folds(spark, data_dir):
    rows = patients.patient_grouped_folds(spark, data_dir).collect()
    assert len({r.icustay_id for r in rows}) == len(rows)
    fold, positive = {}, {}
    for r in rows:
        assert fold.setdefault(r.subject_id, r.fold) == r.fold
        positive[r.subject_id] = positive.get(r.subject_id, 0) or r.label
    for label in (0, 1):
        sizes = Counter(fold[p] for p in fold if positive[p] == label)
        assert max(sizes[f] for f in range(1, 6)) - min(sizes[f] for f in range(1, 6)) <= 1


def test_shared_patients_of_one_run(spark):
    rows = spark.createDataFrame(
        [(1, "o", "m", 1, 10, 0.1, 0), (1, "o", "m", 1, 11, 0.9, 1), (1, "o", "m", 2, 12, 0.5, 1), (1, "o", "m", 1, 99, 0.2, 0)],
        "run_id long, outcome string, model string, fold int, icustay_id long, probability double, label int")
    stays = spark.createDataFrame([(10, 7), (11, 7), (12, 7)], "icustay_id long, subject_id long")
    got = {r.fold: (r.n_shared, r.n_unshared, r.auc_shared) for r in patients.patient_overlap(rows, stays).collect()}
    assert got == {1: (2, 1, 1.0), 2: (1, 0, None)}


def test_import_lab_results(spark):
    # Made-up delivery with malformed results.
    texts = ["  7.4 ", "<0.1", "1,000", "NaN", "5d", "\n-.5e1\t", "", None, "HEMOLYZED", "8."]
    rows = [(i, 1, None, 5, "2131-01-02 03:04:05.000006", v, ' a,"b" ', "") for i, v in enumerate(texts)]
    path = fresh_path(spark, "test-labs")
    spark.createDataFrame(
        [*rows, rows[0]], "row_id int, subject_id int, hadm_id int, itemid int, charttime string, result string, "
        "valueuom string, flag string").write.csv(
        path, header=True, compression="gzip", quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False)
    got = import_lab_results(spark, path).collect()
    assert {r.row_id: r.result for r in got} == {0: 7.4, 5: -5.0, 6: None, 7: None, 9: 8.0} and len(got) == 5
    assert {(r.valueuom, r.flag, r.hadm_id, r.charttime.microsecond) for r in got} == {(' a,"b" ', None, None, 6)}

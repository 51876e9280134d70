"""Hand-sized boundary cases for the operators, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardflow.operators import codes as cd
from wardflow.operators import concepts as cn
from wardflow.operators import measurements as ms
from wardflow.operators import stays as st

T0 = dt.datetime(2135, 3, 1, 8, 0, 0)


def _stay(spark, hours):
    return spark.createDataFrame([(1, 10, 100, T0, T0 + dt.timedelta(hours=hours))],
                                 "icustay_id bigint, subject_id bigint, hadm_id bigint, intime timestamp_ntz, outtime timestamp_ntz")


def test_interval_join_stats_and_latest(spark):
    out = T0 + dt.timedelta(hours=48)
    sec = dt.timedelta(seconds=1)
    rows = [(1, 100, 5, T0 - sec, 99.0), (2, 100, 5, T0, 10.0), (3, 100, 5, T0 + dt.timedelta(hours=5), 20.0),
            (4, 100, 5, T0 + dt.timedelta(hours=6), None), (5, 100, 5, out, 30.0), (6, 100, 5, out, 50.0),
            (7, 100, 5, out + sec, 99.0)]
    labs = spark.createDataFrame(rows, "row_id bigint, hadm_id bigint, itemid bigint, charttime timestamp_ntz, valuenum double")
    joined = ms.events_in_stay(labs.where("valuenum IS NOT NULL"), _stay(spark, 48))
    s = ms.measurement_stats(joined, ["icustay_id", "itemid"]).collect()[0]
    assert (s.count_val, s.mean_val, s.min_val, s.max_val) == (4, 27.5, 10.0, 50.0)
    assert s.stddev_val == pytest.approx(17.078251, abs=1e-6)
    last = ms.latest_values(joined, ["icustay_id", "itemid"]).collect()[0]
    assert last.lastmsmt == 40.0 and last.n_tied == 2 and last.last_time == out


def _item_stats(spark, rows):
    return spark.createDataFrame(rows, "icustay_id bigint, itemid bigint, valuenum double")


def test_synonyms_fold_into_concepts(spark):
    readings = _item_stats(spark, [(1, 211, 60.0), (1, 211, 80.0), (1, 211, 100.0), (1, 220045, 120.0)])
    stats = ms.measurement_stats(readings, ["icustay_id", "itemid"])
    hr = [r for r in cn.merge_synonyms(stats, cn.concept_table(spark)).collect() if r.concept == "Heart_Rate"][0]
    assert (hr.mean_val, hr.max_val, hr.min_val, hr.count_val) == (100.0, 110.0, 90.0, 3)
    assert hr.stddev_val == pytest.approx(20.0)
    other = [r for r in cn.merge_synonyms(stats, cn.concept_table(spark)).collect() if r.concept == "SpO2"][0]
    assert other.mean_val is None and other.count_val == 0


def test_unit_conversion_and_ranges(spark):
    readings = _item_stats(spark, [(1, 676, 36.0), (1, 676, 37.0), (1, 676, 38.0)])
    stats = ms.measurement_stats(readings, ["icustay_id", "itemid"])
    folded = cn.merge_synonyms(stats, cn.concept_table(spark))
    temp = [r for r in folded.collect() if r.concept == "Temperature"][0]
    assert temp.mean_val == pytest.approx(98.6) and temp.stddev_val == pytest.approx(33.8)
    latest = spark.createDataFrame([], "icustay_id bigint, concept string, lastmsrmt double")
    feats = {r.feature: r.value for r in cn.concept_feature_rows(folded, latest).collect()}
    assert feats["Temperature_mean"] == pytest.approx(98.6) and feats["Temperature_stddev"] is None
    assert feats["Temperature_count"] == 3.0


def test_heart_rate_range_rule(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (300.0,), (301.0,)], "v double")
    got = [r[0] for r in df.select(cn.range_rule(F.lit("Heart_Rate"), F.col("v"))).collect()]
    assert got == [None, 0.0, 300.0, None]
    rr = [r[0] for r in df.select(cn.range_rule(F.lit("Respiratory_Rate"), F.col("v"))).collect()]
    assert rr == [-1.0, 0.0, 300.0, 301.0]


def test_age_boundaries(spark):
    intime = T0
    rows = [(1, intime - dt.timedelta(days=6569)), (2, intime - dt.timedelta(days=6570)),
            (3, intime.replace(year=intime.year - 300)), (4, None), (5, intime + dt.timedelta(days=3))]
    pats = spark.createDataFrame([(i, d) for i, d in rows], "subject_id bigint, dob timestamp_ntz")
    stays = spark.createDataFrame([(i, i, intime) for i, _ in rows], "icustay_id bigint, subject_id bigint, intime timestamp_ntz")
    ages = {r.icustay_id: r.age for r in st.with_age(stays, pats).collect()}
    assert ages[1] == pytest.approx(6569 / 365) and ages[2] == 18.0
    assert ages[3] == 91.4 and ages[4] == 91.4 and ages[5] == 91.4
    adults = {r.icustay_id for r in st.adult_cohort(st.with_age(stays, pats)).collect()}
    assert adults == {2, 3, 4, 5}


def test_length_of_stay(spark):
    got = {}
    for h in (24, 72, 0):
        r = st.length_of_stay(_stay(spark, h)).collect()[0]
        got[h] = (r.log_los, r.is_short_los)
    assert got[24] == (0.0, 1) and got[0] == (None, 1)
    assert got[72][0] == pytest.approx(1.098612, abs=1e-6) and got[72][1] == 0


def test_code_categories(spark):
    codes = spark.createDataFrame([(1, 1, "3891"), (1, 2, "3893"), (1, 3, "3893"), (1, 4, "9604"), (1, 5, "0389"),
                                   (1, 6, "389"), (2, 0, "1234"), (2, None, "4321")],
                                  "hadm_id bigint, seq_num int, icd9_code string")
    flags = {(r.hadm_id, r.icd9_code): r.flag for r in cd.code_flags(codes).collect()}
    assert flags[(2, "1234")] == 0 and flags[(2, "4321")] == 0 and flags[(1, "3891")] == 1
    counts = {(r.hadm_id, r.category): r.n_codes for r in cd.code_category_counts(cd.code_flags(codes)).collect()}
    assert counts == {(1, 389): 2, (1, 960): 1, (1, 38): 1}


@pytest.mark.parametrize("gap_hours,expected", [
    (-1, (1, 1, 1, 0, 1, 1, 1)),
    (47 + 59 / 60, (1, 1, 1, 0, 1, 1, 1)),
    (48, (0, 1, 1, 1, 1, 1, 1)),
    (72, (0, 0, 1, 1, 1, 1, 1)),
    (96, (0, 0, 0, 0, 1, 1, 1)),
    (8 * 24, (0, 0, 0, 0, 0, 1, 1)),
    (31 * 24, (0, 0, 0, 0, 0, 0, 0)),
])
def test_label_table(spark, gap_hours, expected):
    out1 = T0 + dt.timedelta(hours=10)
    nxt = out1 + dt.timedelta(hours=gap_hours)
    stays = spark.createDataFrame([(1, 10, 100, T0, out1), (2, 10, 100, nxt, nxt + dt.timedelta(hours=5))],
                                  "icustay_id bigint, subject_id bigint, hadm_id bigint, intime timestamp_ntz, outtime timestamp_ntz")
    rows = {r.icustay_id: r for r in st.readmission_labels(stays).collect()}
    got = tuple(rows[1][c] for c in st.LABEL_COLUMNS)
    assert got == expected
    assert tuple(rows[2][c] for c in st.LABEL_COLUMNS) == (0,) * 7 and rows[2].time_to_readmission is None


def test_bounceback_needs_same_admission(spark):
    out1 = T0 + dt.timedelta(hours=10)
    stays = spark.createDataFrame([(1, 10, 100, T0, out1), (2, 10, 200, out1 + dt.timedelta(days=2), out1 + dt.timedelta(days=3))],
                                  "icustay_id bigint, subject_id bigint, hadm_id bigint, intime timestamp_ntz, outtime timestamp_ntz")
    r = {x.icustay_id: x for x in st.readmission_labels(stays).collect()}[1]
    assert r.r30days == 1 and r.bounceback == 0


@pytest.mark.parametrize("salts", [1, 4, 16])
def test_interval_join_hot_admission_brute_force(spark, salts):
    """One admission holds most events; stays overlap and one has no exit time."""
    hour = dt.timedelta(hours=1)
    stays = [(1, 100, T0, T0 + 30 * hour), (2, 100, T0 + 20 * hour, T0 + 60 * hour), (3, 100, T0 + 70 * hour, None),
             (4, 200, T0, T0 + 5 * hour)]
    events = [(i, 100 if i % 10 else 200, 50 + i % 3, T0 + (i % 80) * hour, float(i)) for i in range(400)]
    got = ms.events_in_stay(
        spark.createDataFrame(events, "row_id bigint, hadm_id bigint, itemid bigint, charttime timestamp_ntz, valuenum double"),
        spark.createDataFrame(stays, "icustay_id bigint, hadm_id bigint, intime timestamp_ntz, outtime timestamp_ntz"),
        salts=salts)
    pairs = sorted((r.row_id, r.icustay_id) for r in got.select("row_id", "icustay_id").collect())
    want = sorted((e[0], s[0]) for e in events for s in stays
                  if s[1] == e[1] and s[3] is not None and s[2] <= e[3] <= s[3])
    assert pairs == want


def test_successor_across_days_and_subjects(spark):
    """A hot subject with many stays per day, ties in entry time and empty days between."""
    rows, sid = [], 0
    for subject, days, per_day in [(10, [0, 1, 5, 40], 7), (11, [0], 1), (12, [3, 3, 9], 2)]:
        for d in days:
            for j in range(per_day):
                sid += 1
                start = T0 + dt.timedelta(days=d, hours=(j * 5) % 17)
                rows.append((sid, subject, 100 + d, start, start + dt.timedelta(hours=1 + (sid % 4))))
    schema = "icustay_id bigint, subject_id bigint, hadm_id bigint, intime timestamp_ntz, outtime timestamp_ntz"
    got = {r.icustay_id: (r.time_to_readmission, r.bounceback)
           for r in st.readmission_labels(spark.createDataFrame(rows, schema)).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[3], r[4], r[0]))
    for a, b in zip(ordered, ordered[1:] + [None]):
        if b is None or b[1] != a[1]:
            assert got[a[0]] == (None, 0)
            continue
        gap = (b[3] - a[4]).total_seconds() / 86400.0
        assert got[a[0]][0] == pytest.approx(gap, abs=1e-9)
        assert got[a[0]][1] == int(gap // 1 <= 30 and b[2] == a[2])


def test_pooled_synonyms(spark):
    readings = _item_stats(spark, [(1, 211, 60.0), (1, 211, 80.0), (1, 211, 100.0), (1, 220045, 120.0),
                                   (1, 676, 36.0), (1, 223761, 100.0)])
    stats = ms.measurement_stats(readings, ["icustay_id", "itemid"])
    got = {r.concept: r for r in cn.merge_synonyms(stats, cn.concept_table(spark), pooled=True).collect()}
    hr = got["Heart_Rate"]
    assert (hr.mean_val, hr.max_val, hr.min_val, hr.count_val) == (90.0, 120.0, 60.0, 4)
    assert hr.stddev_val == pytest.approx(25.819889, abs=1e-6)
    temp = got["Temperature"]
    assert temp.mean_val == pytest.approx((96.8 + 100.0) / 2) and temp.count_val == 2


def test_median_short_stay_cutoff(spark):
    stays = spark.createDataFrame(
        [(i, 1, 1, T0, T0 + dt.timedelta(hours=h)) for i, h in enumerate([24, 48, 72])],
        "icustay_id bigint, subject_id bigint, hadm_id bigint, intime timestamp_ntz, outtime timestamp_ntz")
    flags = {r.icustay_id: r.is_short_los for r in st.length_of_stay(stays, "median").collect()}
    assert flags == {0: 1, 1: 0, 2: 0}


def test_hot_key_and_repartitioning_change_nothing(spark):
    from compare import rows_of_spark
    from wardflow.operators import metrics as mt

    # One stay holds a third of all readings; results must not depend on partitioning.
    rows = [(i, 1 if i % 3 == 0 else 2 + i % 50, 211, T0 + dt.timedelta(minutes=i % 97), float(i % 13))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "row_id bigint, icustay_id bigint, itemid bigint, charttime timestamp_ntz, valuenum double")
    keys = ["icustay_id", "itemid"]
    for op in (lambda d: ms.measurement_stats(d, keys), lambda d: ms.latest_values(d, keys)):
        a, b = op(df), op(df.repartition(7, "row_id"))
        assert rows_of_spark(a, a.columns) == rows_of_spark(b.select(*a.columns), a.columns)
    preds = spark.createDataFrame(
        [(1, i, "o", "m", 1, (i * 37 % 1000) / 1000.0, int(i % 7 == 0)) for i in range(2000)],
        "run_id bigint, icustay_id bigint, outcome string, model string, fold int, probability double, label int")
    for op in (lambda d: mt.roc_auc(d), lambda d: mt.threshold_sweep(d, 100)):
        a, b = op(preds), op(preds.repartition(5))
        assert rows_of_spark(a, a.columns) == rows_of_spark(b.select(*a.columns), a.columns)
    # The exact AUC equals the brute-force pair count.
    ps = [((i * 37 % 1000) / 1000.0, int(i % 7 == 0)) for i in range(2000)]
    pos = [p for p, y in ps if y == 1]
    neg = [p for p, y in ps if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert mt.roc_auc(preds).collect()[0].auc == pytest.approx(wins / (len(pos) * len(neg)))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how):
    """A hot key, a key without a per-key row, null keys and repeated rows."""
    from wardflow.operators.joins import salted_join

    rows = [(1 if i % 3 else 2, i % 7, float(i)) for i in range(300)] + [(None, 1, 5.0), (3, 1, 1.0), (3, 1, 1.0)]
    per_key = [(1, 10.0), (2, 20.0), (None, 99.0)]
    left = spark.createDataFrame(rows, "k int, f int, v double")
    right = spark.createDataFrame(per_key, "k int, w double")
    def order(t):
        return tuple((x is None, 0 if x is None else x) for x in t)

    got = sorted((tuple(r) for r in salted_join(left, right, ["k"], how, salts=5).select("k", "f", "v", "w").collect()),
                 key=order)
    want = sorted((tuple(r) for r in left.join(right, ["k"], how).select("k", "f", "v", "w").collect()), key=order)
    assert got == want and len(got) == (303 if how == "left" else 300)

"""Evaluation jobs against SQL, and the operators on a hand-worked example."""

from __future__ import annotations

import pytest

from compare import assert_same
from wardflow.functions.tdist import t_quantile
from wardflow.operators import calibration as cal
from wardflow.operators import metrics as mt
from wardflow.plans import evaluation as ev

SQL_CASES = [
    ("confusion_at_threshold", ev.CONFUSION_AT_THRESHOLD_SQL),
    ("threshold_sweep", ev.THRESHOLD_SWEEP_SQL),
    ("threshold_sweep_inclusive", ev.THRESHOLD_SWEEP_INCLUSIVE_SQL),
    ("roc_points", ev.ROC_POINTS_SQL),
    ("roc_auc", ev.ROC_AUC_SQL),
    ("auc_summary", ev.AUC_SUMMARY_SQL),
    ("best_f1_threshold", ev.BEST_F1_THRESHOLD_SQL),
    ("fold_report", ev.FOLD_REPORT_SQL),
    ("quantile_cutpoints", ev.QUANTILE_CUTPOINTS_SQL),
    ("calibration_deciles", ev.CALIBRATION_DECILES_SQL),
    ("calibration_quartiles", ev.CALIBRATION_QUARTILES_SQL),
    ("calibration_at_cutpoints", ev.CALIBRATION_AT_CUTPOINTS_SQL),
    ("brier_decomposition", ev.BRIER_DECOMPOSITION_SQL),
    ("pooled_calibration_deciles", ev.POOLED_CALIBRATION_DECILES_SQL),
    ("class_weights", ev.CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_against_sql(spark, data_dir, duck, name, sql):
    assert_same(getattr(ev, name)(spark, data_dir), duck, sql)


def test_calibration_intervals(spark, data_dir, duck):
    got = ev.calibration_intervals(spark, data_dir)
    assert_same(got, duck, ev.CALIBRATION_INTERVAL_PARTS_SQL,
                cols=["run_id", "outcome", "model", "fold", "bin", "n", "predicted", "observed", "sd"])
    for r in got.where("n >= 2 AND sd > 0").limit(50).collect():
        t = t_quantile(0.975, r.n - 1)
        assert r.lower == pytest.approx(r.predicted - t * r.sd / r.n ** 0.5, rel=1e-9)


def test_approx_cutpoints_rank_error(spark, data_dir):
    preds = ev.predictions(spark, data_dir)
    cuts = ev.approx_calibration_cutpoints(spark, data_dir).collect()
    groups = {}
    for r in preds.select("run_id", "outcome", "model", "probability").collect():
        groups.setdefault((r.run_id, r.outcome, r.model), []).append(r.probability)
    by_group = {}
    for r in cuts:
        by_group.setdefault((r.run_id, r.outcome, r.model), {})[r.j] = r.cut
    assert set(by_group) == set(groups)
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        c = by_group[g]
        assert c[0] == vals[0] and c[10] == vals[-1]
        assert all(c[j] <= c[j + 1] for j in range(10))
        for j in range(1, 10):
            exact = j * (n - 1) / 10 + 1
            ranks = [i + 1 for i, v in enumerate(vals) if v == c[j]]
            assert ranks and min(abs(rk - exact) for rk in ranks) <= max(0.001 * n, 1)


# Hand-worked example: ten scores with four positives.
SCORES = [0.05, 0.1, 0.2, 0.35, 0.35, 0.5, 0.65, 0.8, 0.85, 0.95]
LABELS = [0, 0, 0, 1, 0, 0, 1, 1, 0, 1]


@pytest.fixture
def example(spark):
    rows = [(1, i, "30days", "m", 1, s, y) for i, (s, y) in enumerate(zip(SCORES, LABELS))]
    return spark.createDataFrame(
        rows, "run_id bigint, icustay_id bigint, outcome string, model string, fold int, probability double, label int")


def test_example_auc(example):
    r = mt.roc_auc(example).collect()[0]
    assert r.auc == pytest.approx(0.8125) and r.n_pos == 4 and r.n_neg == 6


def test_example_sweeps(example):
    s = sorted(mt.threshold_sweep(example, 100).collect(), key=lambda r: r.i)
    assert (s[0].tp, s[0].fp) == (4, 5) and (s[-1].tp, s[-1].fp) == (0, 0)
    b = mt.best_threshold(mt.threshold_sweep(example, 100)).collect()[0]
    assert b.f1 == pytest.approx(0.75) and b.threshold == pytest.approx(0.504545, abs=1e-6)
    inc = mt.threshold_sweep(example, 101, inclusive=True)
    s = sorted(inc.collect(), key=lambda r: r.i)
    assert (s[0].tp, s[0].fp) == (4, 6) and (s[-1].tp, s[-1].fp) == (1, 0)
    assert sum(1 for r in s if abs(r.f1 - 0.75) < 1e-12) == 16
    b = mt.best_threshold(inc).collect()[0]
    assert b.threshold == pytest.approx(0.509, abs=1e-9)


def test_example_quartiles_and_calibration(example):
    q = sorted(cal.quantile_cutpoints(example, 4).collect(), key=lambda r: r.j)
    assert [round(r.cut, 6) for r in q] == [0.05, 0.2375, 0.425, 0.7625, 0.95]
    c = sorted(cal.calibration_table(example, 4).collect(), key=lambda r: r.bin)
    assert [r.n for r in c] == [3, 2, 2, 3]
    assert [round(r.predicted, 6) for r in c] == [11.666667, 35.0, 57.5, 86.666667]
    assert [round(r.observed, 6) for r in c] == [0.0, 50.0, 50.0, 66.666667]


def test_example_interval(example):
    first3 = example.where("probability < 0.3")
    c = [r for r in cal.calibration_table(first3, 1, intervals=True).collect()][0]
    assert c.sd == pytest.approx(7.637626, abs=1e-6)
    assert c.lower == pytest.approx(-7.306249, abs=1e-6) and c.upper == pytest.approx(30.639582, abs=1e-6)


def test_example_brier(example):
    rows = {r.fold: r for r in cal.brier_decomposition(example).collect()}
    for f in ("1", "total"):
        r = rows[f]
        assert (round(r.rel, 6), round(r.res, 6), round(r.unc, 6)) == (0.123375, 0.19, 0.24)
        assert r.score == pytest.approx(0.173375) and r.mse == pytest.approx(0.1735)


def test_t_quantiles():
    known = {1: 12.706205, 2: 4.302653, 3: 3.182446, 5: 2.570582, 10: 2.228139, 30: 2.042272, 100: 1.983972}
    for df, t in known.items():
        assert t_quantile(0.975, df) == pytest.approx(t, abs=1e-6)


def test_class_weight_example(spark):
    rows = [(1, "o", 1, 0)] * 5 + [(1, "o", 1, 1)] * 2 + [(1, "o", 2, 0)]
    df = spark.createDataFrame(rows, "run_id bigint, outcome string, fold int, label int")
    got = {r.fold: r for r in mt.class_weights(df).collect()}
    assert got[2].pos_weight == 2.0 and got[2].negatives == 5 and got[2].positives == 2
    assert got[1].pos_weight is None


def test_exact_quantiles_brute_force(spark):
    """Ties, one- and two-row groups, scores at the ends and outside [0, 1], against sorted lists."""
    import random

    rng = random.Random(7)
    groups = {
        "ties": [0.3] * 5 + [0.7] * 3 + [0.5],
        "one": [0.42],
        "two": [0.0, 1.0],
        "outside": [-0.5, 1.5, 0.2, 0.2, 2.0],
        "dense": [round(rng.random(), 3) for _ in range(500)] + [0.5] * 200,
    }
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals] + [("one", None)]
    df = spark.createDataFrame(rows, "g string, probability double")
    probs = [j / 10 for j in range(11)] + [0.25, 0.75, 0.333]
    got = {(r.g, r.j): r.cut for r in cal.exact_quantiles(df, probs, by=["g"], score="probability").collect()}
    for g, vals in groups.items():
        xs = sorted(vals)
        for j, p in enumerate(probs):
            pos = (len(xs) - 1) * p
            lo = int(pos // 1)
            hi = min(lo + 1, len(xs) - 1)
            want = xs[lo] + (pos - lo) * (xs[hi] - xs[lo])
            assert got[(g, j)] == pytest.approx(want, abs=1e-12), (g, p)
    assert len(got) == len(groups) * len(probs)


@pytest.mark.parametrize("inclusive", [False, True])
def test_thresholds_passed_brute_force(spark, inclusive):
    """Scores on, between and at the ends of the grid, and a grid of one repeated value."""
    from pyspark.sql import functions as F

    points = 100
    groups = {"spread": (0.013, 0.987), "flat": (0.4, 0.4), "tiny": (0.1, 0.1 + 1e-12)}
    rows = []
    for g, (lo, hi) in groups.items():
        grid = [hi if i == points - 1 else lo + (i * (hi - lo)) / (points - 1) for i in range(points)]
        scores = grid + [lo + (hi - lo) * f for f in (0.0, 0.5, 0.333333, 1.0)] + [(a + b) / 2 for a, b in zip(grid, grid[1:])]
        rows += [(g, s_, grid) for s_ in scores]
    df = spark.createDataFrame(rows, "g string, s double, t array<double>")
    got = [r.k for r in df.select(mt.thresholds_passed(F.col("s"), F.col("t"), points, inclusive).alias("k")).collect()]
    want = [sum(1 for t in grid if (t <= s_ if inclusive else t < s_)) for _, s_, grid in rows]
    assert got == want

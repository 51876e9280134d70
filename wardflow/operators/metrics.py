"""Discrimination metrics over prediction tables: confusion counts, threshold sweeps and exact AUC.

Every operator takes any table of scores and 0/1 labels plus grouping columns,
so metrics for all runs, outcomes, models and folds come from one job.  Sweeps
are a histogram and a prefix sum rather than one pass per threshold: each row
is counted once against its group's threshold grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.expressions import f1_score, safe_ratio
from wardflow.operators.joins import salted_join

GROUP = ["run_id", "outcome", "model", "fold"]
PREDICTION_KEY = ["run_id", "icustay_id", "outcome", "model"]


def prediction_rows(predictions: DataFrame, key: Sequence[str] = PREDICTION_KEY) -> DataFrame:
    """Predictions with resent copies removed (rows equal in the key are copies)."""
    return predictions.dropDuplicates(list(key))


def confusion_counts(
    df: DataFrame, predicted: str, label: str = "label", by: Sequence[str] = GROUP
) -> DataFrame:
    """True and false positives and negatives per group."""
    p, y = F.col(predicted) == 1, F.col(label) == 1
    return df.groupBy(*by).agg(
        F.count_if(p & y).alias("tp"),
        F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & ~y).alias("tn"),
        F.count_if(~p & y).alias("fn"),
    )


def classification_metrics(counts: DataFrame) -> DataFrame:
    """Precision, recall, specificity and F1 from counts; a zero denominator gives 0."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    out = counts.withColumns({
        "precision": safe_ratio(tp, tp + fp),
        "recall": safe_ratio(tp, tp + fn),
        "specificity": safe_ratio(tn, tn + fp),
    })
    return out.withColumn("f1", f1_score(F.col("precision"), F.col("recall")))


def confusion_at_threshold(
    df: DataFrame, threshold: float = 0.5, score: str = "probability", label: str = "label",
    by: Sequence[str] = GROUP,
) -> DataFrame:
    pred = df.withColumn("_pred", (F.col(score) > F.lit(threshold)).cast("int"))
    return classification_metrics(confusion_counts(pred, "_pred", label, by))


def threshold_grid(df: DataFrame, points: int, score: str = "probability", by: Sequence[str] = GROUP) -> DataFrame:
    """Per group, ``points`` evenly spaced thresholds from the lowest to the highest score.

    ``t_i = lo + i (hi - lo) / (points - 1)``, with the last pinned to ``hi``.
    """
    last = points - 1
    ts = F.transform(
        F.sequence(F.lit(0), F.lit(last)),
        lambda i: F.when(i == F.lit(last), F.col("_hi")).otherwise(
            F.col("_lo") + (i * (F.col("_hi") - F.col("_lo"))) / F.lit(float(last))),
    )
    return df.groupBy(*by).agg(F.min(score).alias("_lo"), F.max(score).alias("_hi")).select(
        *by, ts.alias("_thresholds"))


def thresholds_passed(s: Column, thresholds: Column, points: int, inclusive: bool = False) -> Column:
    """How many of the ascending, evenly spaced ``thresholds`` lie below ``s`` (at or below with ``inclusive``).

    The spacing gives a guess ``g`` in constant time; the grid's own values
    at ``g - 2 .. g + 1`` are then compared, which makes the count exact
    whenever the guess is off by at most two (rounding moves it by one at
    most).  A grid of one repeated value is all passed or none.
    """
    def passes(t: Column) -> Column:
        return t <= s if inclusive else t < s

    lo = F.element_at(thresholds, 1)
    hi = F.element_at(thresholds, points)
    step = (hi - lo) / F.lit(float(points - 1))
    guess = F.least(F.greatest(F.floor(F.try_divide(s - lo, step)) + 1, F.lit(0)), F.lit(points)).cast("int")
    base = F.greatest(guess - 2, F.lit(0))

    def at(j: Column) -> Column:
        return F.element_at(thresholds, F.least(F.greatest(j, F.lit(0)), F.lit(points - 1)) + 1)

    near = [guess + d for d in (-2, -1, 0, 1)]
    hits = [F.when((j >= base) & (j < points) & passes(at(j)), 1).otherwise(0) for j in near]
    counted = base
    for h in hits:
        counted = counted + h
    flat = F.when(passes(lo), F.lit(points)).otherwise(F.lit(0))
    return F.when(hi > lo, counted).otherwise(flat).cast("int")


def threshold_sweep(
    df: DataFrame,
    points: int = 100,
    inclusive: bool = False,
    score: str = "probability",
    label: str = "label",
    by: Sequence[str] = GROUP,
) -> DataFrame:
    """Confusion counts and metrics at each grid threshold of every group.

    A row is positive at threshold ``t`` when ``score > t`` (or ``>=`` with
    ``inclusive``).  Each row counts how many of its group's thresholds it
    passes; as thresholds ascend, those are the first ``k``.  A histogram of
    ``k`` per group (at most ``points + 1`` rows) then gives every threshold's
    counts by a suffix sum.
    """
    by = list(by)
    # Both uses below read the same columns, so Spark computes the input once and reuses its exchange.
    df = df.select(*by, score, label)
    grid = threshold_grid(df, points, score, by)
    rows = salted_join(df.select(*by, score, label), grid, by)
    k = thresholds_passed(F.col(score), F.col("_thresholds"), points, inclusive)
    rows = rows.select(*by, label, k.alias("_k"))
    hist = rows.groupBy(*by, "_k").agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))
    per_group = hist.groupBy(*by).agg(
        F.collect_list(F.struct("_k", "_pos", "_neg")).alias("_hist"),
        F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    g = grid.join(per_group, by, "inner").select(*by, "_hist", "_P", "_N", F.posexplode("_thresholds").alias("i", "threshold"))

    def above(field):
        return F.aggregate(F.filter("_hist", lambda h: h["_k"] > F.col("i")), F.lit(0).cast("long"),
                           lambda acc, h: acc + h[field])

    counts = g.select(
        *by, F.col("i").cast("int").alias("i"), "threshold",
        above("_pos").alias("tp"), above("_neg").alias("fp"), "_P", "_N",
    ).select(*by, "i", "threshold", "tp", "fp",
             (F.col("_N") - F.col("fp")).alias("tn"), (F.col("_P") - F.col("tp")).alias("fn"))
    return classification_metrics(counts)


def roc_points(sweep: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """False and true positive rate per sweep threshold."""
    return sweep.select(*by, "i", "threshold", (F.lit(1.0) - F.col("specificity")).alias("fpr"),
                        F.col("recall").alias("tpr"))


def best_threshold(sweep: DataFrame, metric: str = "f1", by: Sequence[str] = GROUP, ties: str = "first") -> DataFrame:
    """The sweep row with the highest ``metric`` per group; the lowest ``i`` wins ties (``ties='last'``: highest).

    An aggregation with ``max_by`` rather than a rank window.
    """
    order_i = -F.col("i") if ties == "first" else F.col("i")
    cols = [c for c in sweep.columns if c not in by]
    best = sweep.groupBy(*by).agg(F.max_by(F.struct(*cols), F.struct(F.col(metric), order_i)).alias("_b"))
    return best.select(*by, *[F.col(f"_b.{c}").alias(c) for c in cols])


RUNNING_BUCKETS = 1 << 16


def running_totals(
    hist: DataFrame, by: Sequence[str], order: str, cols: Sequence[str], buckets: int = RUNNING_BUCKETS,
    low: float = 0.0, high: float = 1.0,
) -> DataFrame:
    """Add ``<c>_below`` (sum of ``c`` over rows with a smaller ``order`` in the group) and ``<c>_all``.

    ``hist`` holds one row per group and distinct ``order`` value.  The running
    sum is built in two levels so no group is ordered in one task: values fall
    into ``buckets`` equal ranges of [low, high] (outside values go to the end
    buckets), bucket totals give offsets (at most ``buckets`` rows per group),
    and only the distinct values of one (group, bucket) are ordered together.
    """
    by = list(by)
    scaled = (F.col(order) - F.lit(low)) / F.lit(high - low) * F.lit(buckets)
    bucket = F.least(F.greatest(F.floor(scaled), F.lit(0)), F.lit(buckets - 1)).cast("int")
    hist = hist.withColumn("_b", bucket)
    totals = hist.groupBy(*by, "_b").agg(*[F.sum(c).alias(f"_bt_{c}") for c in cols])
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by, "_b",
        *[F.coalesce(F.sum(f"_bt_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in cols],
        *[F.sum(f"_bt_{c}").over(whole).alias(f"{c}_all") for c in cols])
    inside = Window.partitionBy(*by, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = hist.join(offsets, [*by, "_b"], "inner").withColumns({
        f"{c}_below": F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in cols})
    return out.drop("_b", *[f"_off_{c}" for c in cols])


def roc_auc(
    df: DataFrame, score: str = "probability", label: str = "label", by: Sequence[str] = GROUP,
    buckets: int = RUNNING_BUCKETS,
) -> DataFrame:
    """Exact area under the ROC curve per group; tied scores count one half.

    Rows collapse to a histogram per distinct score; the negatives below each
    score give the Mann-Whitney count, from a two-level running sum
    (``running_totals``).  Null when a group lacks either class.  Higher
    scores always mean positive.
    """
    by = list(by)
    hist = df.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))
    hist = running_totals(hist, by, score, ["_neg"], buckets)
    agg = hist.groupBy(*by).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.lit(0.5) * F.col("_neg"))).alias("_wins"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return agg.select(*by, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.alias("auc"))


def auc_summary(fold_auc: DataFrame, by: Sequence[str] = ("run_id", "outcome", "model")) -> DataFrame:
    """Mean, minimum and maximum fold AUC, over folds with a defined AUC."""
    return fold_auc.groupBy(*by).agg(
        F.avg("auc").alias("mean_auc"), F.min("auc").alias("min_auc"), F.max("auc").alias("max_auc"),
        F.count("auc").alias("n_folds"))


def class_weights(
    df: DataFrame, label: str = "label", by: Sequence[str] = ("run_id", "outcome"), fold: str = "fold"
) -> DataFrame:
    """Positive-class weight per held-out fold: round-half-even(training negatives / positives).

    Training rows of a fold are the rows of the other folds of the same group;
    per-fold counts and group totals replace one pass per fold.
    """
    by = list(by)
    per = df.groupBy(*by, fold).agg(
        F.count_if(F.col(label) != 1).alias("_neg"), F.count_if(F.col(label) == 1).alias("_pos"))
    w = Window.partitionBy(*by)
    per = per.withColumns({
        "negatives": (F.sum("_neg").over(w) - F.col("_neg")).cast("long"),
        "positives": (F.sum("_pos").over(w) - F.col("_pos")).cast("long"),
    })
    weight = F.when(F.col("positives") > 0, F.bround(F.col("negatives") / F.col("positives"), 0))
    return per.select(*by, fold, "negatives", "positives", weight.cast("double").alias("pos_weight"))

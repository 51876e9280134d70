"""Calibration: quantile cut points, binned predicted and observed rates, intervals and the Brier split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.tdist import t_quantile_column
from wardflow.operators.joins import salted_join
from wardflow.operators.metrics import GROUP, running_totals


def exact_quantiles(
    df: DataFrame, probs: Sequence[float], score: str = "probability", by: Sequence[str] = GROUP,
    low: float = 0.0, high: float = 1.0,
) -> DataFrame:
    """Exact quantiles per group: one row per group and position ``j`` of ``probs``, with ``cut``.

    Quantiles interpolate linearly between order statistics: with the group's
    ``n`` sorted values, ``pos = (n - 1) p``, the cut is ``x[floor(pos)]`` plus
    the fraction of ``pos`` times the step to the next value (0-based).  Rows
    collapse to counts per distinct score, a two-level running count gives
    each distinct score its range of ranks, and each score row emits only the
    wanted ranks it covers (two per quantile), so no group is held or sorted
    whole in one task and the result needs no per-value state.  ``low`` and
    ``high`` give the usual range of the scores, which spreads the work; values
    outside it are still counted exactly.
    """
    by = list(by)
    hist = df.where(F.col(score).isNotNull()).groupBy(*by, score).agg(F.count(F.lit(1)).alias("_c"))
    hist = running_totals(hist, by, score, ["_c"], low=low, high=high)
    last = F.col("_c_all") - F.lit(1)
    wanted = []
    for j, p in enumerate(probs):
        pos = last.cast("double") * F.lit(float(p))
        lo = F.floor(pos).cast("long")
        frac = pos - lo.cast("double")
        for side, rank in ((0, lo), (1, F.least(lo + 1, last))):
            wanted.append(F.struct(F.lit(j).alias("j"), F.lit(side).alias("side"), rank.alias("rank"),
                                   frac.alias("frac")))
    covered = F.filter(F.array(*wanted), lambda t: (t["rank"] >= F.col("_c_below"))
                       & (t["rank"] < F.col("_c_below") + F.col("_c")))
    hits = hist.select(*by, score, F.explode(covered).alias("_t"))
    pairs = hits.groupBy(*by, F.col("_t.j").alias("j")).agg(
        F.min(F.when(F.col("_t.side") == 0, F.col(score))).alias("_lo"),
        F.min(F.when(F.col("_t.side") == 1, F.col(score))).alias("_hi"),
        F.first("_t.frac").alias("_f"))
    cut = F.col("_lo") + F.col("_f") * (F.col("_hi") - F.col("_lo"))
    return pairs.select(*by, F.col("j").cast("int").alias("j"), cut.alias("cut"))


def quantile_cutpoints(
    df: DataFrame, bins: int | Sequence[int], score: str = "probability", by: Sequence[str] = GROUP
) -> DataFrame:
    """``b + 1`` cut points per group at ``j / b``, ends included, for each bin count ``b`` in ``bins``.

    Several bin counts share one pass of ``exact_quantiles``.
    """
    counts = [bins] if isinstance(bins, int) else list(bins)
    wanted = [(b, j) for b in counts for j in range(b + 1)]
    cuts = exact_quantiles(df, [j / b for b, j in wanted], score, by)
    pos = F.col("j") + 1
    return cuts.select(
        *by, F.element_at(F.array(*[F.lit(b) for b, _ in wanted]), pos).alias("bins"),
        F.element_at(F.array(*[F.lit(j) for _, j in wanted]), pos).cast("int").alias("j"), "cut")


def cut_arrays(df: DataFrame, bins: int, score: str = "probability", by: Sequence[str] = GROUP) -> DataFrame:
    """The ``bins + 1`` exact cut points of each group as one array ``_cuts`` in order."""
    by = list(by)
    cuts = exact_quantiles(df, [j / bins for j in range(bins + 1)], score, by)
    ordered = F.array_sort(F.collect_list(F.struct("j", "cut")))
    return cuts.groupBy(*by).agg(F.transform(ordered, lambda e: e["cut"]).alias("_cuts"))


def approx_cutpoints(
    df: DataFrame, bins: int = 10, score: str = "probability", by: Sequence[str] = ("run_id", "outcome", "model"),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate cut points in bounded memory per group; the ends are the exact minimum and maximum.

    ``percentile_approx`` keeps a fixed-size summary, so a group of any size
    costs the same; the rank error is at most ``n / accuracy``.
    """
    ps = F.array(*[F.lit(j / bins) for j in range(1, bins)])
    agg = df.groupBy(*by).agg(
        F.min(score).alias("_lo"), F.max(score).alias("_hi"),
        F.array_sort(F.percentile_approx(F.col(score), ps, accuracy)).alias("_mid"))
    cuts = F.concat(F.array(F.col("_lo")), F.col("_mid"), F.array(F.col("_hi")))
    return agg.select(*by, F.posexplode(cuts).alias("j", "cut")).withColumn("j", F.col("j").cast("int"))


def assign_bins(df: DataFrame, cuts: DataFrame, cut_by: Sequence[str], score: str = "probability") -> DataFrame:
    """Bin = 1 + number of interior cuts at or below the score; the outer cuts are ignored.

    Bins are ``[low, high)`` with open outer ends, repeated cuts leave empty
    bins, and tied scores always share a bin.
    """
    joined = salted_join(df, cuts, list(cut_by))
    interior = F.slice("_cuts", 2, F.size("_cuts") - 2)
    s = F.col(score)
    return joined.withColumn("bin", (F.lit(1) + F.size(F.filter(interior, lambda c: c <= s))).cast("int")).drop("_cuts")


def _bin_grid(df: DataFrame, by: Sequence[str], bins: int) -> DataFrame:
    return df.select(*by).distinct().select(*by, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))


def calibration_table(
    df: DataFrame,
    bins: int = 10,
    score: str = "probability",
    label: str = "label",
    by: Sequence[str] = GROUP,
    cut_by: Sequence[str] | None = None,
    intervals: bool = False,
    level: float = 0.95,
) -> DataFrame:
    """Per group and bin: size, 100 x mean score and 100 x event rate, every bin present.

    Cut points are the quantiles of ``cut_by`` groups (default: the groups
    themselves).  With ``intervals`` the table adds the sample deviation of
    100 x score and a t interval for its mean, null below two rows.
    """
    by = list(by)
    cut_by = by if cut_by is None else list(cut_by)
    binned = assign_bins(df, cut_arrays(df, bins, score, cut_by), cut_by, score)
    aggs = [F.count(F.lit(1)).alias("n"),
            (F.avg(score) * 100).alias("predicted"),
            (F.avg(F.col(label).cast("double")) * 100).alias("observed")]
    if intervals:
        aggs.append(F.stddev_samp(F.col(score) * 100).alias("sd"))
    per_bin = binned.groupBy(*by, "bin").agg(*aggs)
    out = _bin_grid(df, by, bins).join(per_bin, [*by, "bin"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    if intervals:
        t = t_quantile_column(0.5 + level / 2, F.col("n") - 1)
        half = F.when(F.col("n") >= 2, t * F.col("sd") / F.sqrt(F.col("n").cast("double")))
        out = out.withColumns({
            "sd": F.when(F.col("n") >= 2, F.col("sd")),
            "lower": F.col("predicted") - half,
            "upper": F.col("predicted") + half,
        })
    return out


def equal_width_bin(score: str = "probability", bins: int = 10):
    """Right-closed equal-width bins over [0, 1]: (0, 1/b] is bin 1 (holding 0 too), ..., ((b-1)/b, 1]."""
    edges = F.array(*[F.lit(j / bins) for j in range(1, bins)])
    s = F.col(score)
    return (F.lit(1) + F.size(F.filter(edges, lambda e: s > e))).cast("int")


def brier_decomposition(
    df: DataFrame,
    bins: int = 10,
    score: str = "probability",
    label: str = "label",
    by: Sequence[str] = ("run_id", "outcome", "model"),
    fold: str = "fold",
    total: str = "total",
) -> DataFrame:
    """Reliability, resolution, uncertainty and their sum per fold and over all folds, with the direct score.

    One pass builds per (group, fold, bin) sums; the pooled rows are sums of
    those, so the rows are read once.
    """
    by = list(by)
    y = F.col(label).cast("double")
    p = F.col(score)
    per_bin = df.withColumn("_bin", equal_width_bin(score, bins)).groupBy(*by, fold, "_bin").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(p).alias("_sp"), F.sum(y).alias("_sy"),
        F.sum((p - y) * (p - y)).alias("_se"))
    per_bin = per_bin.withColumn(fold, F.col(fold).cast("string"))
    pooled = per_bin.groupBy(*by, "_bin").agg(*[F.sum(c).alias(c) for c in ("_n", "_sp", "_sy", "_se")]).withColumn(
        fold, F.lit(total))
    allb = per_bin.unionByName(pooled)
    w = Window.partitionBy(*by, fold)
    allb = allb.withColumns({
        "_tot_n": F.sum("_n").over(w), "_tot_y": F.sum("_sy").over(w), "_tot_se": F.sum("_se").over(w)})
    pk = F.col("_sp") / F.col("_n")
    ok = F.col("_sy") / F.col("_n")
    o = F.col("_tot_y") / F.col("_tot_n")
    parts = allb.groupBy(*by, fold).agg(
        F.sum(F.col("_n") * (pk - ok) * (pk - ok)).alias("_rel"),
        F.sum(F.col("_n") * (ok - o) * (ok - o)).alias("_res"),
        F.max("_tot_n").alias("_tot_n"), F.max("_tot_y").alias("_tot_y"), F.max("_tot_se").alias("_tot_se"))
    o = F.col("_tot_y") / F.col("_tot_n")
    out = parts.select(
        *by, fold,
        (F.col("_rel") / F.col("_tot_n")).alias("rel"),
        (F.col("_res") / F.col("_tot_n")).alias("res"),
        (o * (F.lit(1.0) - o)).alias("unc"),
        (F.col("_tot_se") / F.col("_tot_n")).alias("mse"))
    return out.select(*by, fold, "rel", "res", "unc", (F.col("rel") - F.col("res") + F.col("unc")).alias("score"), "mse")

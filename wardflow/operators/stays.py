"""Stay-level operators: age at entry, the adult cohort, length of stay and recurrence labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.functions.expressions import age_at_entry, days_between


def closed_stays(icustays: DataFrame) -> DataFrame:
    """Stays whose entry and exit times are both known."""
    return icustays.where(F.col("intime").isNotNull() & F.col("outtime").isNotNull())


def with_age(stays: DataFrame, patients: DataFrame) -> DataFrame:
    """Left-join each stay to its patient and add ``age`` at entry.

    The patient table holds one row per subject, so the join keeps one row
    per stay; a stay without a patient row gets the missing-birth-date age.
    """
    p = patients.select(F.col("subject_id").alias("_p_subject"), "dob")
    joined = stays.join(p, stays["subject_id"] == p["_p_subject"], "left").drop("_p_subject")
    return joined.withColumn("age", age_at_entry("dob", "intime"))


def adult_cohort(stays_with_age: DataFrame, min_age: float = presets.ADULT_AGE) -> DataFrame:
    """Keep stays with ``age >= min_age``."""
    return stays_with_age.where(F.col("age") >= F.lit(min_age))


# Usual range of stay lengths in days; it only spreads the median job's work.
MEDIAN_RANGE_DAYS = 60.0


def length_of_stay(stays: DataFrame, short_days: float | str = presets.SHORT_STAY_DAYS) -> DataFrame:
    """Recompute the stay length in days; add its natural log and a short-stay flag.

    The log is null for zero or negative lengths.  ``short_days`` is the
    cut-off in days (strictly shorter is short), or ``'median'`` to use the
    median stay length of these stays, found by one exact quantile job whose
    only result on the driver is that number.
    """
    days = days_between("intime", "outtime")
    if short_days == "median":
        from wardflow.operators.calibration import exact_quantiles

        lengths = stays.select(F.lit(1).alias("_g"), days.alias("_days"))
        median = exact_quantiles(lengths, [0.5], "_days", by=["_g"], low=0.0, high=MEDIAN_RANGE_DAYS)
        short_days = float(median.select("cut").collect()[0][0])
    return stays.withColumns({
        "log_los": F.when(days > 0, F.log(days)).cast("double"),
        "is_short_los": (days < F.lit(short_days)).cast("int"),
    })


def readmission_labels(
    stays: DataFrame,
    horizons: dict[str, int] | None = None,
    subject: str = "subject_id",
    exact: bool = False,
) -> DataFrame:
    """Time to the subject's next stay and nested recurrence flags.

    Stays are ordered per subject by entry, exit and id.  The gap is the next
    entry minus this exit in days (negative for overlapping stays, null on the
    last stay).  A horizon of ``n`` days is set when ``floor(gap) <= n``, so the
    one-day label covers gaps under 48 hours; ``exact=True`` compares the gap
    itself instead.  ``r24to72hrs`` is the 72-hour flag without the 24-hour one,
    and ``bounceback`` the 30-day flag when the next stay is in the same
    admission.  All flags are 0 on the last stay.

    The successor is found in two levels so no subject's stays are sorted in
    one task: stays are ordered within (subject, entry day), which gives every
    stay but the day's last its successor and marks each day's first stay;
    the day's last stay takes the first stay of the subject's next day with
    stays.  The larger of the two sorted groups is a subject's stays on one
    day or a subject's days with a stay, both bounded however many stays one
    subject holds.
    """
    horizons = presets.HORIZONS if horizons is None else horizons
    key = ["intime", "outtime", "icustay_id"]
    day = F.floor(F.unix_timestamp("intime") / F.lit(86400)).cast("long")
    dated = stays.withColumn("_day", day)
    within = Window.partitionBy(subject, "_day").orderBy(*key)
    step = F.struct(F.col("intime").alias("i"), F.col("hadm_id").alias("h"))
    dated = dated.withColumns({"_succ": F.lead(step).over(within), "_first": F.lag(step).over(within).isNull()})
    over_days = Window.partitionBy(subject).orderBy("_day")
    heads = dated.where("_first").select(subject, "_day", F.lead(step).over(over_days).alias("_next_day"))
    nxt = dated.join(heads, [subject, "_day"], "left")
    succ = F.coalesce(F.col("_succ"), F.col("_next_day"))
    nxt = nxt.withColumns({"_next_in": succ["i"], "_next_hadm": succ["h"]}).drop(
        "_day", "_succ", "_first", "_next_day")
    gap = days_between("outtime", "_next_in")
    nxt = nxt.withColumn("time_to_readmission", gap)
    measure = F.col("time_to_readmission") if exact else F.floor(F.col("time_to_readmission"))
    flags = {
        name: F.coalesce((measure <= F.lit(n)).cast("int"), F.lit(0)) for name, n in horizons.items()
    }
    nxt = nxt.withColumns(flags)
    extra = {}
    if "r72hrs" in horizons and "r24hrs" in horizons:
        extra["r24to72hrs"] = ((F.col("r72hrs") == 1) & (F.col("r24hrs") == 0)).cast("int")
    if "r30days" in horizons:
        extra["bounceback"] = F.coalesce(
            ((F.col("r30days") == 1) & (F.col("_next_hadm") == F.col("hadm_id"))).cast("int"), F.lit(0)
        )
    return nxt.withColumns(extra).drop("_next_in", "_next_hadm")


LABEL_COLUMNS = ["r24hrs", "r48hrs", "r72hrs", "r24to72hrs", "r7days", "r30days", "bounceback"]

"""The master table: one labelled feature row per adult unit stay.

The row carries the ids and times, the eight categoricals, age, log length of
stay and the short-stay flag, the time to the next stay and the seven
recurrence labels, and every numeric feature in one ``features`` map:

* lab statistics and last values (``<itemid>_<stat>``), pruned by sparsity;
* the 58 vital-sign features (``<Concept>_<stat>``), range-cleaned;
* severity scores and probabilities (``<system>_score``, ``<system>_prob``);
* procedure category flags (``PROCEDURE_<category>``);
* distinct coded procedures per code category (``ICD9_<category>``).

Feature blocks stay long until this point and are gathered per stay with one
aggregation, so the table's width never appears in a plan.  A family whose
absence means zero (procedures, codes, scores) simply has no entry; the
design-matrix step fills those with 0 and imputes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.operators import codes as cd
from wardflow.operators import severity as sv
from wardflow.operators import stays as st
from wardflow.plans import features as ft
from wardflow.plans.static import static_stay_features_frame
from wardflow.sources.tables import Tables

MASTER_COLUMNS = [
    "icustay_id", "hadm_id", "subject_id", "intime", "outtime", *presets.CATEGORICALS, "age",
    "log_los", "is_short_los", "time_to_readmission", *st.LABEL_COLUMNS, "features",
]


def severity_long(t: Tables, learn_from: DataFrame | None = None) -> DataFrame:
    scores = t.severity_scores
    seen = scores if learn_from is None else scores.join(learn_from, "icustay_id", "left_semi")
    cols = [c for c in sv.severity_features(seen).columns if c != "icustay_id"]
    wide = sv.severity_features(scores, prune=False)
    return wide.select("icustay_id", *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        ["icustay_id"], cols, "feature", "value")


def procedure_long(t: Tables) -> DataFrame:
    proc = t.procedureevents.select("icustay_id", "ordercategoryname")
    vocab = cd.vocabulary(proc, "ordercategoryname")
    flags = cd.category_flags(t.icustays, proc, "icustay_id", "ordercategoryname", vocab)
    return flags.select("icustay_id", F.concat(F.lit("PROCEDURE_"), "category").alias("feature"),
                        F.col("flag").cast("double").alias("value"))


def code_long(t: Tables) -> DataFrame:
    counts = cd.code_category_counts(cd.code_flags(t.procedures_icd))
    stays = t.icustays.select("icustay_id", "hadm_id")
    return stays.join(counts, "hadm_id", "inner").select(
        "icustay_id", F.concat(F.lit("ICD9_"), F.col("category").cast("string")).alias("feature"),
        F.col("n_codes").cast("double").alias("value"))


def master_table_frame(spark: SparkSession, t: Tables, learn_from: DataFrame | None = None) -> DataFrame:
    """One row per adult stay; the stays in ``learn_from`` (all by default) decide which features are too sparse."""
    static = static_stay_features_frame(t).drop("procedure_categories", "icd9_codes")
    closed = st.closed_stays(t.icustays).select("icustay_id", "subject_id", "hadm_id", "intime", "outtime")
    los = st.length_of_stay(closed).select("icustay_id", "log_los", "is_short_los")
    labels = st.readmission_labels(closed).select("icustay_id", "time_to_readmission", *st.LABEL_COLUMNS)
    blocks = (
        ft.event_features_frame(spark, t, learn_from=learn_from)
        .unionByName(severity_long(t, learn_from))
        .unionByName(procedure_long(t))
        .unionByName(code_long(t))
    )
    feats = blocks.groupBy("icustay_id").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "value"))).alias("features"))
    out = static.join(los, "icustay_id", "left").join(labels, "icustay_id", "left").join(feats, "icustay_id", "left")
    empty = F.create_map().cast("map<string,double>")
    return out.withColumn("features", F.coalesce(F.col("features"), empty)).select(*MASTER_COLUMNS)


#: Tables behind the master table.
SOURCES = ["patients", "admissions", "icustays", "chartevents", "labevents", "procedureevents", "procedures_icd", "severity_scores"]


def master_rows(spark: SparkSession, data_dir: str, rebuild: bool = False) -> DataFrame:
    """The stored master table of a data folder, built when its tables have changed."""
    t = Tables(spark, data_dir)
    return t.stored("master_table", SOURCES, lambda: master_table_frame(spark, t), rebuild)


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store one labelled feature row per adult unit stay."""
    return master_rows(spark, data_dir, rebuild=True)


def feature_coverage_frame(master: DataFrame) -> DataFrame:
    """Per feature of the master table: adult stays carrying a non-null value and their share of all stays."""
    n = master.count()
    present = master.select("icustay_id", F.explode("features").alias("feature", "value")).where(
        F.col("value").isNotNull()).groupBy("feature").agg(F.count_distinct("icustay_id").alias("n_stays"))
    share = F.col("n_stays") / F.lit(float(n)) if n else F.lit(None).cast("double")
    return present.select("feature", "n_stays", share.alias("share"))


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of adult stays with a value for each master-table feature, the input to feature screening."""
    return feature_coverage_frame(master_rows(spark, data_dir))

"""The master table for analysts who work in other tools: sorted CSV with a codebook."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow import presets
from wardflow.config import fresh_path
from wardflow.operators import stays as st
from wardflow.operators.naming import name_item_features, parse_feature_names
from wardflow.operators.ordering import numbered_rows
from wardflow.plans.features import event_features_frame
from wardflow.plans.static import severity_features_frame, static_stay_features_frame
from wardflow.sources.files import read_csv_table, write_csv_table
from wardflow.sources.tables import Tables

log = logging.getLogger(__name__)

ORDER = ["subject_id", "intime", "outtime", "icustay_id"]
_LONG, _TEXT, _TIME, _NUMBER, _FLAG = "bigint", "string", "timestamp_ntz", "double", "int"
FILE_COLUMNS = {
    "row_no": _LONG, "icustay_id": _LONG, "hadm_id": _LONG, "subject_id": _LONG, "intime": _TIME, "outtime": _TIME,
    **dict.fromkeys(presets.CATEGORICALS, _TEXT), "age": _NUMBER, "features": _TEXT, "time_to_readmission": _NUMBER,
    **dict.fromkeys(st.LABEL_COLUMNS, _FLAG),
}


def stay_features(spark: SparkSession, t: Tables) -> DataFrame:
    """Long (icustay_id, feature, value) rows of every stay, with each procedure code on its own and no nulls."""
    closed = st.closed_stays(t.icustays)
    static = static_stay_features_frame(t)

    def numbers(wide: DataFrame) -> DataFrame:
        names = [c for c in wide.columns if c != "icustay_id"]
        return wide.select("icustay_id", *(F.col(c).cast("double").alias(c) for c in names)).unpivot(
            ["icustay_id"], names, "feature", "value")

    def flags(column: str, prefix: str) -> DataFrame:
        return static.select("icustay_id", F.explode(column).alias("name")).select(
            "icustay_id", F.concat(F.lit(prefix), "name").alias("feature"), F.lit(1.0).alias("value"))

    parts = [numbers(st.length_of_stay(closed).select("icustay_id", "log_los", "is_short_los")),
             numbers(severity_features_frame(t.severity_scores)), event_features_frame(spark, t),
             flags("procedure_categories", "PROCEDURE_"), flags("icd9_codes", "ICD9_")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where("value is not null")


def stays_with_features(spark: SparkSession, t: Tables) -> DataFrame:
    """Adult stays with static columns, labels and a map of all features that have a value."""
    labels = st.readmission_labels(st.closed_stays(t.icustays)).select("icustay_id", "time_to_readmission", *st.LABEL_COLUMNS)
    features = stay_features(spark, t).groupBy("icustay_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("feature", "value")))).alias("features"))
    stays = static_stay_features_frame(t).drop("procedure_categories", "icd9_codes")
    return stays.join(features, "icustay_id", "left").join(labels, "icustay_id", "left").withColumn(
        "features", F.coalesce("features", F.create_map().cast("map<string,double>")))


def codebook(features: DataFrame, t: Tables) -> DataFrame:
    """Readable name and family of each feature; codes take their own title, items their label."""
    names = features.select("feature").distinct()
    titles = t.d_icd_procedures.select(F.concat(F.lit("ICD9_"), "icd9_code").alias("feature"), "long_title")
    return (parse_feature_names(names).select("feature", "family").join(name_item_features(names, t.d_items), "feature")
            .join(titles, "feature", "left")
            .select("feature", F.coalesce("long_title", "display").alias("name"),
                    F.when(F.col("feature").startswith("ICD9_"), "code").otherwise(F.col("family")).alias("family")))


def export_master_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all adult stays as CSV, sorted by patient and time, with a codebook beside it; returns what the files hold.

    Features are one JSON object a row, since their names may differ in case alone.  The folder is
    logged, and ``inputFiles()`` of the result lists its files.
    """
    t = Tables(spark, data_dir)
    path = fresh_path(spark, "exports", "master_csv")
    numbered = numbered_rows(stays_with_features(spark, t), ORDER)
    text = {"features": F.to_json("features")}
    write_csv_table(numbered.withColumns(text).select(*FILE_COLUMNS), f"{path}/stays", order_by=["row_no"])
    known = numbered.select(F.explode(F.map_keys("features")).alias("feature"))
    write_csv_table(codebook(known, t), f"{path}/codebook", order_by=["feature"])
    log.info("Master table written to %s", path)
    schema = T.StructType.fromDDL(", ".join(f"{c} {kind}" for c, kind in FILE_COLUMNS.items()))
    back = read_csv_table(spark, f"{path}/stays", schema)
    texts = {c: F.nullif(F.col(c), F.lit("")) for c in presets.CATEGORICALS}
    return back.withColumns(texts | {"features": F.from_json("features", "map<string,double>")})

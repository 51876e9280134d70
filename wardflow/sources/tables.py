"""Declared schemas of the episode tables and a reader that binds them by name.

Parquet files carry their own types, but a table exported by another tool can
arrive with floats for ids or text for times.  ``read_table`` selects every
declared column by name and casts it, so downstream operators can rely on the
schema; Catalyst still prunes unused columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.sources.store import current_table

_B, _S, _I, _D, _TS = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(("subject_id", _B), ("gender", _S), ("dob", _TS), ("dod", _TS), ("expire_flag", _I)),
    "admissions": _schema(
        ("hadm_id", _B), ("subject_id", _B), ("admittime", _TS), ("dischtime", _TS),
        ("admission_type", _S), ("insurance", _S), ("language", _S), ("religion", _S),
        ("marital_status", _S), ("ethnicity", _S), ("hospital_expire_flag", _I),
    ),
    "icustays": _schema(
        ("icustay_id", _B), ("subject_id", _B), ("hadm_id", _B), ("first_careunit", _S),
        ("last_careunit", _S), ("dbsource", _S), ("intime", _TS), ("outtime", _TS), ("los", _D),
    ),
    "chartevents": _schema(
        ("row_id", _B), ("subject_id", _B), ("hadm_id", _B), ("icustay_id", _B), ("itemid", _B),
        ("charttime", _TS), ("storetime", _TS), ("value", _S), ("valuenum", _D), ("valueuom", _S),
        ("error", _I),
    ),
    "labevents": _schema(
        ("row_id", _B), ("subject_id", _B), ("hadm_id", _B), ("itemid", _B), ("charttime", _TS),
        ("value", _S), ("valuenum", _D), ("valueuom", _S), ("flag", _S),
    ),
    "procedureevents": _schema(
        ("row_id", _B), ("subject_id", _B), ("hadm_id", _B), ("icustay_id", _B), ("starttime", _TS),
        ("endtime", _TS), ("itemid", _B), ("ordercategoryname", _S), ("statusdescription", _S),
    ),
    "procedures_icd": _schema(
        ("row_id", _B), ("subject_id", _B), ("hadm_id", _B), ("seq_num", _I), ("icd9_code", _S),
    ),
    "severity_scores": _schema(
        ("icustay_id", _B), ("subject_id", _B), ("hadm_id", _B), ("score_system", _S), ("score", _I),
        ("score_probability", _D), ("temp_score", _I), ("cardiovascular", _I),
        ("icustay_age_group", _S), ("preiculos_hours", _D),
    ),
    "model_predictions": _schema(
        ("run_id", _B), ("icustay_id", _B), ("outcome", _S), ("model", _S), ("fold", _I),
        ("probability", _D), ("label", _I),
    ),
    "feature_importances": _schema(
        ("run_id", _B), ("outcome", _S), ("model", _S), ("fold", _I), ("feature", _S), ("importance", _D),
    ),
    "d_items": _schema(("itemid", _B), ("label", _S), ("linksto", _S), ("category", _S), ("unitname", _S)),
    "d_icd_procedures": _schema(("icd9_code", _S), ("short_title", _S), ("long_title", _S)),
}


def conform(df: DataFrame, schema: T.StructType, allow_missing: bool = False) -> DataFrame:
    """Select the declared columns by name and cast them to their declared types.

    Float ids become integers, text times become timestamps and NaN doubles
    become null, so that missing values have a single representation.  Text that is
    no value of a column's type becomes null as well.  With
    ``allow_missing`` a declared column absent from the input becomes a typed
    null column instead of an error.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present and allow_missing:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(field.name)
        if isinstance(df.schema[field.name].dataType, T.StringType):
            c = c.try_cast(field.dataType)
        if isinstance(field.dataType, T.TimestampNTZType):
            c = c.cast(T.TimestampNTZType())
        elif isinstance(field.dataType, T.DoubleType):
            c = F.nanvl(c.cast(T.DoubleType()), F.lit(None).cast(T.DoubleType()))
        else:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` bound to its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).icustays``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def stored(self, name: str, tables: Sequence[str], build: Callable[[], DataFrame], rebuild: bool = False) -> DataFrame:
        """What ``build`` makes of some of these tables, kept until their files change."""
        return current_table(self.spark, name, [table_path(self.data_dir, t) for t in tables], build, rebuild)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

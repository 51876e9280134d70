"""Import of laboratory results delivered as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.measurements import once_per_key
from wardflow.plans.ingest import screen
from wardflow.sources.files import read_csv_table
from wardflow.sources.store import replace_table

DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def import_lab_results(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of lab results with a header, plain or compressed, into a typed table.

    Each ``row_id`` is imported once.  ``result`` may be empty or a decimal number, with white space
    around it; a row with anything else goes to the table ``imports/labs``, partition ``status=quarantined``,
    with its original text and a reason.  Quoted text may hold commas, quotes and line breaks and is
    kept as it is; empty text becomes null.
    """
    raw = read_csv_table(spark, path)
    number = F.btrim("result", F.lit(" \t\r\n\x0b\x0c"))
    typed = once_per_key(raw.select(
        *[F.col(c).try_cast("bigint").alias(c) for c in ("row_id", "subject_id", "hadm_id", "itemid")],
        F.col("charttime").try_cast("timestamp_ntz").alias("charttime"),
        F.when(number.rlike(DECIMAL_NUMBER), number.try_cast("double")).alias("result"),
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in ("valueuom", "flag")],
        F.col("result").alias("original")))
    empty = F.coalesce(F.btrim("original", F.lit(" \t\r\n\x0b\x0c")) == "", F.lit(True))
    screened = screen(typed, [("not_a_number", F.col("result").isNotNull() | empty)])
    stored = replace_table(spark, screened, "imports/labs", partition_by=["status"])
    return stored.where("status = 'accepted'").select(
        "row_id", "subject_id", "hadm_id", "itemid", "charttime", "result", "valueuom", "flag")

"""Intermediate tables: written once to the shared store, and broadcast only when small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.config import fresh_path


def stored(frame: DataFrame) -> DataFrame:
    """The rows of ``frame`` from a Parquet table in a new folder below ``scratch`` in the session's store.

    A lost executor costs a reread, not a recomputation.  The folders belong to one run each
    and may be deleted once its results have been written.
    """
    spark = frame.sparkSession
    path = fresh_path(spark, "scratch")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def light(frame: DataFrame, rows: int) -> DataFrame:
    """``frame``, marked for broadcast if it has at most ``rows`` rows; else joins with it shuffle."""
    return F.broadcast(frame) if frame.limit(rows + 1).count() <= rows else frame

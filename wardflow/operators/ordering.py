"""Row numbers over a whole table without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.config import fresh_path


def numbered_rows(rows: DataFrame, keys: Sequence[str], name: str = "row_no") -> DataFrame:
    """Number the rows from 1 in ascending order of ``keys``, nulls last.

    The rows are sorted over many partitions and written with their place in their own; the sizes
    of the partitions before it give a row's number.
    """
    spark = rows.sparkSession
    order = [F.col(k).asc_nulls_last() for k in keys]
    path = fresh_path(spark, "scratch", "numbered")
    # A partition's number is in the upper 31 bits of this id, a row's place in the lower 33.
    rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).withColumns(
        {"_part": F.shiftright("_at", 33), "_place": F.col("_at").bitwiseAND((1 << 33) - 1)})
    before, starts = 0, []
    for r in placed.groupBy("_part").count().orderBy("_part").collect():
        starts.append((r["_part"], before))
        before += r["count"]
    offsets = F.broadcast(spark.createDataFrame(starts, "_part long, _before long"))
    return placed.join(offsets, "_part").withColumn(name, F.col("_before") + F.col("_place") + 1).drop(
        "_at", "_part", "_place", "_before")

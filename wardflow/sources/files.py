"""File and database sources and sinks: CSV tables, JDBC queries and sorted exports.

Readers bind columns by header name and cast them to a declared schema, so a
file with extra or reordered columns still loads correctly (a CSV schema
given to Spark directly would bind by position).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.sources.tables import conform

# Times are written with microseconds so a CSV round trip keeps them exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    drop: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read plain or compressed CSV with a header; select and cast declared columns by name.

    Quoted text may hold commas, quotes, line breaks and outer spaces, and is kept as it is.

    ``drop`` removes listed columns except those in ``keep`` (for example the
    label of a feature file).  Declared columns missing from the file are null.
    """
    raw = spark.read.csv(path, header=True, escape='"', multiLine=True, inferSchema=False)
    df = conform(raw, schema, allow_missing=True) if schema is not None else raw
    gone = [c for c in drop if c not in set(keep) and c in df.columns]
    return df.drop(*gone)


def write_csv_table(
    df: DataFrame, path: str, order_by: Sequence[str] = (), single_file: bool = False, mode: str = "errorifexists"
) -> None:
    """Write a table as CSV with a header, optionally sorted at the sink.

    An existing ``path`` is an error unless the caller passes another ``mode``.
    ``single_file`` is for small reports only: it gathers the rows into one task.
    """
    out = ordered_output(df, order_by) if order_by else df
    if single_file:
        out = out.coalesce(1)
    (out.write.mode(mode).option("timestampNTZFormat", TIMESTAMP_FORMAT).option("timestampFormat", TIMESTAMP_FORMAT)
     .csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))


def ordered_output(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ``keys`` for a sink that needs ordered rows (a range-partitioned global sort)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 1,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Load a database table or ``(query) alias`` in parallel ranges of a numeric column.

    With ``partition_column`` the read is split into ``partitions`` range
    queries, so a large summary view does not arrive through one connection.
    """
    props = dict(properties or {})
    if partition_column is not None:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                             numPartitions=partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    df = df.toDF(*[c.lower() for c in df.columns])
    return conform(df, schema) if schema is not None else df

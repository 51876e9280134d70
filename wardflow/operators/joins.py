"""Joins of many rows to a few rows per key, split so that no key is joined by one task.

A key with few distinct values (a score system, a fold, an outcome and fold) or
one holding a large share of the rows would otherwise put all of its rows into
one join task, and an aggregation above the join would inherit that partition
instead of taking a map-side partial step.  Each key is split ``salts`` ways:
a row goes to one way by a hash of its own values, and the per-key side is
copied to every way, so the result is exactly that of the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

JOIN_SALTS = 16


def row_salt(df: DataFrame, salts: int = JOIN_SALTS) -> Column:
    """A way in ``[0, salts)`` from a hash of the row's plain (non-nested) values.

    The hash depends only on the row, so a recomputed task routes every row
    to the same way.
    """
    cols = [F.col(f.name) for f in df.schema.fields if isinstance(f.dataType, AtomicType)]
    if not cols:
        raise ValueError("a salted join needs at least one plain column on the many-rows side")
    return F.pmod(F.xxhash64(*cols), F.lit(salts)).cast("int")


def every_salt(salts: int = JOIN_SALTS) -> Column:
    """All ways ``0 .. salts - 1``, to explode the per-key side with."""
    return F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))


def salted_join(
    rows: DataFrame, per_key: DataFrame, on: Sequence[str], how: str = "inner", salts: int = JOIN_SALTS
) -> DataFrame:
    """``rows.join(per_key, on, how)`` with every key split ``salts`` ways (``how``: inner or left)."""
    on = list(on)
    r = rows.withColumn("_salt", row_salt(rows, salts))
    k = per_key.withColumn("_salt", every_salt(salts))
    return r.join(k, [*on, "_salt"], how).drop("_salt")

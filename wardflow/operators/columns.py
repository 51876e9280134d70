"""Column-level helpers: projection, pattern selection, zero filling, role splits and item dictionaries."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Keep only ``keep`` (all when None) minus ``drop``; the scan then reads only these columns."""
    cols = list(keep) if keep is not None else list(df.columns)
    return df.select(*[c for c in cols if c not in set(drop)])


def select_by_pattern(
    df: DataFrame,
    prefixes: Sequence[str] = (),
    contains: Sequence[str] = (),
    regex: str | None = None,
    exclude: bool = False,
    always: Sequence[str] = (),
) -> DataFrame:
    """Pick (or with ``exclude`` remove) column families by prefix, substring or regular expression.

    Columns in ``always`` are kept either way (ids, labels).
    """
    rx = re.compile(regex) if regex else None

    def hit(c: str) -> bool:
        return (any(c.startswith(p) for p in prefixes) or any(s in c for s in contains)
                or bool(rx and rx.search(c)))

    chosen = [c for c in df.columns if c in set(always) or (hit(c) != exclude)]
    return df.select(*chosen)


def fill_absent(
    df: DataFrame, prefixes: Sequence[str] = ("PROCEDURE", "ICD9"), contains: Sequence[str] = ("score",),
    value: float = 0.0,
) -> DataFrame:
    """Nulls mean zero for columns of families whose absence means none (procedures, codes, scores)."""
    cols = [c for c in df.columns if any(c.startswith(p) for p in prefixes) or any(s in c for s in contains)]
    return df.fillna(value, subset=cols) if cols else df


def split_roles(
    df: DataFrame, id_cols: Sequence[str], label_cols: Sequence[str], exclude: Sequence[str] = ()
) -> tuple[DataFrame, list[str], list[str]]:
    """Separate ids, features and labels: returns the frame and the feature and label column lists.

    Label columns and derived targets listed in ``exclude`` never become features.
    """
    reserved = set(id_cols) | set(label_cols) | set(exclude)
    features = [c for c in df.columns if c not in reserved]
    return df.select(*id_cols, *features, *label_cols), features, list(label_cols)


def item_dictionary(*dictionaries: DataFrame) -> DataFrame:
    """Stack item dictionaries (for example bedside and lab items), keeping duplicates."""
    out = dictionaries[0].select("itemid", "label")
    for d in dictionaries[1:]:
        out = out.unionByName(d.select("itemid", "label"))
    return out


def items_by_source(d_items: DataFrame, source: str) -> DataFrame:
    """The dictionary rows of one source table (``linksto``)."""
    return d_items.where(F.col("linksto") == source)

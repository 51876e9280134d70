"""Encoding of master-table rows that is learnt from some stays and applied to any others.

An encoder holds all that the numbers of a design matrix depend on besides the stay itself:
the features' names and means, and the levels of the categoricals with their shares.  It can be
stored next to a model, so that later stays are encoded exactly as the training stays were.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.functions.expressions import seeded_uniform
from wardflow.operators import models as md
from wardflow.operators.folds import DEFAULT_SEED

#: Numeric columns of the master table beside its feature map.
STAY_NUMBERS = ("age", "log_los", "is_short_los")


def _table(values: list[tuple[str, int]]) -> Column:
    return F.from_json(F.lit(json.dumps([{"value": v, "upto": n} for v, n in values])),
                       "array<struct<value string, upto bigint>>")


def _indicators(value: Column, table: Column) -> Column:
    return F.transform(table, lambda e: F.coalesce((e["value"] == value).cast("double"), F.lit(0.0)))


@dataclass(frozen=True)
class Encoder:
    """``means`` follow the stay numbers and ``names``; ``levels`` has each categorical's values in order,
    each with the number of training stays that have this value or an earlier one."""

    names: list[str]
    means: list[float | None]
    levels: dict[str, list[tuple[str, int]]]
    seed: int = DEFAULT_SEED

    @property
    def columns(self) -> list[str]:
        """Names of the encoded numbers, in order."""
        return [*STAY_NUMBERS, *self.names, *(f"{c}_{value}" for c, values in self.levels.items() for value, _ in values)]

    def encode(self, master: DataFrame) -> DataFrame:
        """Add ``x``: the numbers with gaps filled by means, then one 0/1 indicator per categorical and level.

        A missing category is drawn by the training shares, with a draw that depends on the stay's id alone.
        A value that no training stay has gives only zeros.  A number that no training stay has is null.
        """
        rows, _ = md.encode(master, self.names, {}, extra=STAY_NUMBERS)
        means = F.from_json(F.lit(json.dumps(self.means)), "array<double>")
        filled = F.transform("x", lambda v, i: F.when(F.get(means, i).isNotNull(), F.coalesce(v, F.get(means, i))))
        chosen = {f"_{name}": F.coalesce(F.col(name), self._draw(name)) for name in self.levels}
        flags = [_indicators(F.col(f"_{name}"), _table(values)) for name, values in self.levels.items()]
        return rows.withColumns(chosen | {"x": filled}).withColumn("x", F.concat("x", *flags)).drop(*chosen)

    def _draw(self, name: str) -> Column:
        """A level of a categorical, by the training shares."""
        values = self.levels[name]
        at = seeded_uniform(self.seed, "icustay_id", F.lit(name)) * F.lit(values[-1][1])
        return F.get(F.filter(_table(values), lambda e: e["upto"] > at), F.lit(0))["value"]

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "encoder string").coalesce(1).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoder:
        return cls(**json.loads(spark.read.text(path).first()[0]))


def fit_encoder(master: DataFrame, names: Sequence[str] | None = None,
                categoricals: Sequence[str] = presets.CATEGORICALS, seed: int = DEFAULT_SEED) -> Encoder:
    """Learn an encoder from the rows of ``master``; ``names`` are the features it holds by default."""
    names = md.feature_names(master) if names is None else list(names)
    rows, columns = md.encode(master, names, {}, extra=STAY_NUMBERS)
    found = rows.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.avg("value").alias("mean")).collect()
    means = {r["at"]: r["mean"] for r in found}
    pairs = F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in categoricals))
    counts = master.select(F.inline(pairs)).where("value is not null").groupBy("name", "value").agg(
        F.count(F.lit(1)).alias("n")).orderBy("name", "value").collect()
    levels = {}
    for c in categoricals:
        mine = [r for r in counts if r["name"] == c]
        if mine:
            levels[c] = list(zip([r["value"] for r in mine], accumulate(r["n"] for r in mine)))
    return Encoder(names, [means.get(i) for i in range(len(columns))], levels, seed)

"""Nearest vectors by cosine, from a forest of sorted hash prefixes.

Each tree gives a vector a string of symbols: the axis of a random rotation to which it lies
closest, for one rotation after another.  Similar vectors share long prefixes.  A tree is the
sorted array of its strings, so the vectors that share a prefix with a query lie side by side.
A query descends every tree to its longest match, then all trees ascend together, one symbol
at a time, until enough vectors have been met.  Those are compared with the query exactly.

Vectors are dealt into blocks of bounded size and queries into groups.  One task builds the
forest of a block and searches it for one group, and every query visits every block, so the
work grows with queries times blocks.  Larger ``block_values`` mean fewer blocks, for executors
with more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Trees of a forest, and symbols of a string.
TREES = 48
SYMBOLS = 4
#: Matches over all trees at which the ascent stops.
CANDIDATES = 8_000
#: Vector components of a block: 131,072 vectors of 64 components.
BLOCK_VALUES = 1 << 23
#: Queries that one task answers, about.
GROUP_QUERIES = 50_000

# A rotation is cut to this many axes, each with two directions.
_AXES = 64
# Room for rounding when the best candidates are picked in single precision.
_SLACK = 1e-5


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in single precision."""
    return (vectors / np.sqrt(np.square(vectors).sum(axis=1))[:, None]).astype(np.float32)


class Forest:
    """The vectors of a block with their sorted hash strings."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int):
        self.ids, self.vectors, self.units = ids, vectors, _unit(vectors)
        draw = np.random.default_rng(vectors.shape[1])
        wide = vectors.shape[1]
        self.rotations = [[np.linalg.qr(draw.standard_normal((wide, min(wide, _AXES))))[0].astype(np.float32)
                           for _ in range(SYMBOLS)] for _ in range(trees)]
        self.order, self.strings = [], []
        for tree in range(trees):
            strings = self._strings(tree, self.units)
            order = np.argsort(strings, kind="stable").astype(np.int32)
            self.order.append(order)
            self.strings.append(strings[order])

    def _strings(self, tree: int, units: np.ndarray) -> np.ndarray:
        """The symbols of each vector in a tree, seven bits each."""
        out = np.zeros(len(units), np.int64)
        for rotation in self.rotations[tree]:
            turned = units @ rotation
            axis = np.abs(turned).argmax(axis=1)
            out = out << 7 | axis << 1 | (turned[np.arange(len(units)), axis] > 0)
        return out

    def _matches(self, units: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query, the part of the sorted array that shares the query's final prefix."""
        low = np.zeros((len(self.order), len(units)), np.int64)
        high = np.full_like(low, len(self.ids))
        strings = [self._strings(tree, units) for tree in range(len(self.order))]
        climbing = np.arange(len(units))
        for cut in range(0, 7 * SYMBOLS, 7):
            for tree, asked in enumerate(strings):
                prefix = asked[climbing] >> cut
                low[tree, climbing] = np.searchsorted(self.strings[tree], prefix << cut)
                high[tree, climbing] = np.searchsorted(self.strings[tree], (prefix + 1) << cut)
            climbing = climbing[(high - low)[:, climbing].sum(axis=0) < wanted]
        low[:, climbing], high[:, climbing] = 0, len(self.ids)
        return low, high

    def search(self, ids: np.ndarray, vectors: np.ndarray, k: int, wanted: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, the ids and cosines of the ``k`` nearest vectors met, nearest first."""
        units = _unit(vectors)
        low, high = self._matches(units, wanted)
        for q, own in enumerate(ids):
            met = np.zeros(len(self.ids), bool)
            if high[0, q] - low[0, q] == len(self.ids):
                met[:] = True
            else:
                for tree, order in enumerate(self.order):
                    met[order[low[tree, q] : high[tree, q]]] = True
            met &= self.ids != own
            rows = np.flatnonzero(met)
            rough = self.units[rows] @ units[q]
            if len(rows) > k:
                rows = rows[rough >= np.partition(rough, -k)[-k] - _SLACK]
            near, query = self.vectors[rows], vectors[q]
            cosine = (near * query).sum(axis=1) / np.sqrt(np.square(near).sum(axis=1) * np.square(query).sum())
            best = np.lexsort((self.ids[rows], -cosine))[:k]
            yield self.ids[rows[best]], cosine[best]


def _first_copies(ids: np.ndarray, vectors: np.ndarray, copies: int) -> np.ndarray:
    """Rows to index, of rows sorted by id: one per id, and of equal vectors the first ``copies``."""
    rows = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    whole = np.ascontiguousarray(vectors[rows] + 0.0).view(np.dtype((np.void, vectors.shape[1] * vectors.itemsize))).ravel()
    same = np.unique(whole, return_inverse=True)[1].ravel()
    order = np.argsort(same, kind="stable")
    begins = np.flatnonzero(np.r_[True, np.diff(same[order]) > 0])
    number = np.arange(len(order)) - np.repeat(begins, np.diff(np.r_[begins, len(order)]))
    return rows[np.sort(order[number < copies])]


def _even(vectors: np.ndarray) -> np.ndarray:
    """Vectors in double precision, scaled by powers of two so that squares neither overflow nor vanish."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


def _stretches(batches) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Consecutive rows of one task, vector length and role: their key, ids and vectors."""
    for batch in batches:
        keys = np.stack([batch.column(c).cast(pa.int64()).to_numpy() for c in ("task", "size", "asked")], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                part = batch.slice(a, b - a)
                vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(b - a, -1)
                yield tuple(keys[a].tolist()), part.column("id").to_numpy(), vectors


def nearest(vectors: DataFrame, asked: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
            trees: int = TREES, candidates: int = CANDIDATES, block_values: int = BLOCK_VALUES) -> DataFrame:
    """The ``k`` nearest other vectors of each row for which ``asked`` holds.

    Returns query_id, rank (from 1), vec_id and score, the cosine of the original vectors in double
    precision; ties go to the smaller id.  The search is approximate: blocks of up to a few thousand
    vectors are compared in full, larger ones by the forest.  Rows without an id and vectors that are
    null, empty or zero, or hold a null or non-finite component, take no part.  Only vectors of equal
    length are compared.  Rows that share an id count as one, the least vector of each length.
    """
    column = F.col(vector_column)
    sound = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (vectors.where(F.col(id_column).isNotNull() & sound & F.exists(column, lambda x: x != 0))
            .select(F.col(id_column).cast("long").alias("id"), column.alias("vector"),
                    F.coalesce(asked, F.lit(False)).alias("asked"), F.size(column).alias("size")))
    values, n_asked = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count_if("asked")).first()
    blocks, groups = (max(1, -(-n // most)) for n, most in ((values, block_values), (n_asked, GROUP_QUERIES)))
    # A task's number is that of its block times the number of groups, plus that of its group.
    dealt = F.xxhash64("id")
    indexed = rows.withColumn("asked", F.lit(False)).withColumn(
        "task", F.explode(F.sequence(F.pmod(dealt, F.lit(blocks)) * groups, F.pmod(dealt, F.lit(blocks)) * groups + groups - 1)))
    queries = rows.where("asked").withColumn("task", F.explode(F.sequence(
        F.pmod(dealt, F.lit(groups)), F.pmod(dealt, F.lit(groups)) + (blocks - 1) * groups, F.lit(groups).cast("long"))))

    def search(batches):
        built, forest, waiting, last = None, None, [], None
        for (task, size, query), ids, found in _stretches(batches):
            if not query:
                if built != (task, size):
                    built, forest, waiting = (task, size), None, []
                waiting.append((ids, found))
                continue
            if built != (task, size):
                continue
            if forest is None:
                ids_in, all_in = (np.concatenate(x) for x in zip(*waiting))
                kept = _first_copies(ids_in, all_in, k + 1)
                forest, waiting, last = Forest(ids_in[kept], _even(all_in[kept]), trees), [], None
            new = np.r_[ids[0] != last, ids[1:] != ids[:-1]]
            ids, found, last = ids[new], found[new], ids[-1]
            results = list(forest.search(ids, _even(found), k, candidates))
            if results:
                near, cosine = (np.concatenate(x) for x in zip(*results))
                yield pa.RecordBatch.from_arrays(
                    [np.repeat(ids, [len(r[0]) for r in results]), near, cosine], ["query_id", "vec_id", "score"])

    found = (indexed.unionByName(queries).repartition(blocks * groups, "task")
             .sortWithinPartitions("task", "size", "asked", "id", "vector")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

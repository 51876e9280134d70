"""Vectorised words and word-window hashes over Arrow text columns.

Tasks hold text as one UTF-8 byte array per slice of rows, so splitting and
hashing cost a few numpy passes over the bytes instead of Python objects per
word.  A word is a maximal run of bytes other than space and tab to carriage
return; words never cross rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Text bytes handled at once; a longer single text is handled alone.
SLICE_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection), so that their low and high bits are both usable."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes in ``column``, at least one row each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and the offset of each row in them; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    body = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return body, at - at[0]


def split(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row (and the end) the number of its first word."""
    solid = ~_SPACE[data]
    begin, end = solid.copy(), solid.copy()
    if len(data):
        begin[1:] &= ~solid[:-1]
        end[:-1] &= ~solid[1:]
        filled = rows[1:] > rows[:-1]
        begin[rows[:-1][filled]] = solid[rows[:-1][filled]]
        end[rows[1:][filled] - 1] = solid[rows[1:][filled] - 1]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, rows)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE) -> np.ndarray:
    """A 64-bit hash of each word; ``values`` gives every possible element of ``data`` a random number."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    length = ends - starts
    at = np.cumsum(length) - length
    powers = np.multiply.accumulate(np.full(int(length.max()), _BASE))
    inside = np.arange(int(length.sum())) - np.repeat(at, length)
    body = data[inside + np.repeat(starts, length)]
    return mix(np.add.reduceat(values[body] * powers[inside], at) + length.astype(np.uint64))


def window_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every window of ``width`` words inside one row, its first word, and its row."""
    n = np.maximum(np.diff(first) - width + 1, 0)
    row = np.repeat(np.arange(len(n)), n)
    start = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[:-1], n)
    return roll(words, width)[start], start, row


def roll(words: np.ndarray, width: int) -> np.ndarray:
    """Polynomial hash of each run of ``width`` consecutive values, wherever rows begin."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    rolled = words[:n].copy()
    for k in range(1, width):
        rolled *= _BASE
        rolled += words[k : k + n]
    return mix(rolled)


class HashSet:
    """A fixed set of 64-bit hashes with a fast vectorised lookup."""

    def __init__(self, hashes: np.ndarray, bits: int = 20):
        self.keys = np.unique(hashes)
        self.shift = np.uint64(64 - bits)
        self.cell = np.zeros(1 << bits, bool)
        self.cell[self.keys >> self.shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold a member, and the member's number in ``keys``."""
        at = np.flatnonzero(self.cell[hashes >> self.shift])
        member = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        real = self.keys[member] == hashes[at] if len(self.keys) else np.zeros(len(at), bool)
        return at[real], member[real]


def by_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes made distinct between rows, so that one sort groups by row and hash."""
    return mix(hashes + (row.astype(np.uint64) + np.uint64(1)) * _STEP)


def whole(column: pa.Array) -> np.ndarray:
    """An id column without nulls as 64-bit integers."""
    return column.cast(pa.int64()).to_numpy(zero_copy_only=False)


def with_results(docs: DataFrame, text_column: str, keep: Iterable[str] | None, results: list[StructField],
                 compute: Callable[[], Callable[[pa.Array], list[pa.Array]]], limit: int = SLICE_BYTES) -> DataFrame:
    """Columns of ``docs`` with the columns that a function computes from the texts of a slice of rows.

    ``keep`` names the columns carried over, all by default; ``compute`` makes the function, once a task.
    A column of ``docs`` that has the name of a result is replaced.
    """
    names = [f.name for f in results]
    kept = [f for f in docs.schema if f.name not in names and (keep is None or f.name in set(keep))]

    def emit(batches):
        function = compute()
        for batch in slices(batches, "_text", limit):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), *function(batch.column("_text"))], [*(f.name for f in kept), *names])

    base = docs.select(*(F.col(f"`{f.name}`") for f in kept), F.col(text_column).alias("_text"))
    return base.mapInArrow(emit, StructType([*kept, *results]))

"""Stretches of text that repeat the same words over and over.

A run is a stretch with a period: each word equals the one ``period`` words later.  A run
that holds its period at least four times also holds, for any group of up to twice that
many words, a second copy exactly one period after the first.  So word groups of 1, 2, 4, ...
words are indexed, and every group is paired with its next occurrence in the same document.
The distance of a pair is its lag.  Groups of k words serve the lags from k / 2 + 1 to k,
where the next occurrence inside a run is always one period away.

Pairs are visited by lag and place.  For each lag, the furthest word covered so far tells
whether a pair extends the current stretch or opens a new one, so a long run costs one
step a word and never a comparison of all its copies with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wardflow.llm import words

#: Fewest words of a run.
LEAST_WORDS = 6
#: Fewest times that a run holds its period.
LEAST_TIMES = 4

RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])


def _next_occurrences(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places that hold equal keys with none between them; ``at`` ascends."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    return at[order[:-1][same]], at[order[1:][same]]


def _stretches(place: np.ndarray, lag: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join pairs of equal lag that touch; gives first word, length and period of each stretch."""
    order = np.lexsort((place, lag))
    place, lag = place[order], lag[order]
    covered = place + size
    new = np.flatnonzero(np.r_[True, (lag[1:] != lag[:-1]) | (place[1:] > covered[:-1])])
    last = np.r_[new[1:], len(place)] - 1
    return place[new], covered[last] + lag[new] - place[new], lag[new]


def _runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run, in order of first word, then period."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = first[1:][row]
    groups = words.by_row(hashes, row)
    at, size, found = np.arange(len(hashes)), 1, []
    while len(at):
        left, right = _next_occurrences(groups[at], at)
        lag = right - left
        near = (2 * lag > size) & (lag <= size)
        if near.any():
            found.append(_stretches(left[near], lag[near], size))
        # A group can recur only if both its halves do.
        recurs = np.zeros(len(hashes) + 1, bool)
        recurs[left] = recurs[right] = True
        at = at[recurs[at] & (at + 2 * size <= end[at])]
        at = at[recurs[at + size]]
        joined = words.mix(groups[at] * np.uint64(3) + words.mix(groups[at + size]))
        groups = groups.copy()
        groups[at] = joined
        size *= 2
    start, length, period = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
    real = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
    start, length, period = start[real], length[real], period[real]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _kept_text(data: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by one space."""
    number = np.flatnonzero(kept)
    row = np.searchsorted(first, number, side="right") - 1
    followed = np.r_[row[1:] == row[:-1], False][: len(number)]
    # The white space after a word becomes the space before the next one.
    body, step = data.copy(), np.zeros(len(data) + 2, np.int8)
    body[ends[number[followed]]] = 0x20
    step[starts[number]] += 1
    step[ends[number] + followed] -= 1
    inside = np.cumsum(step[: len(data)], dtype=np.int8).astype(bool)
    offsets = np.r_[0, np.cumsum(inside)][rows].astype(np.int64)
    text = pa.LargeStringArray.from_buffers(len(rows) - 1, pa.py_buffer(offsets), pa.py_buffer(body[inside]))
    return text.cast(pa.string())


def _collapse(texts: pa.Array) -> list[pa.Array]:
    data, rows = words.utf8(texts)
    starts, ends, first = words.split(data, rows)
    start, length, period = _runs(words.word_hashes(data, starts, ends), first)
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    row = np.searchsorted(first, start, side="right") - 1
    runs = pa.StructArray.from_arrays([start - first[row], length, period], fields=[
        pa.field(name, pa.int64(), False) for name in RUN.names])
    offsets = np.searchsorted(row, np.arange(len(rows))).astype(np.int32)
    return [pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(offsets), runs),
            _kept_text(data, rows, starts, ends, first, np.cumsum(change[:-1]) == 0)]


def collapse_runs(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Find the runs of every text and keep only the first period of each.

    Adds n_words; runs, an array of (start, length, period) in words, by start, then period; and
    collapsed, the words left, joined by one space.  A run has the smallest period that fits, is at
    least six words and four periods long, and can't be extended.  A word goes if any run holds it
    after that run's first period.  Null text counts as empty and has no runs.  ``keep`` names the
    columns to carry over, all by default; columns named like a result are replaced.  Equal words are
    recognised by 64-bit hashes.
    """
    results = [T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN, False)),
               T.StructField("collapsed", T.StringType())]
    return words.with_results(docs, text_column, keep, results, lambda: _collapse)

"""Licence notices in documents, measured by patience alignment.

Word triples shared with a notice are chained in the order of the notice; each chain is one
copy of it.  Copy and notice are aligned by patience: words that occur once in both are anchors, the longest sequence of
anchors in the same order is kept, and the gaps between them are aligned in the same way.
The share of the notice's words that find a partner is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm import words
from wardflow.llm.license_texts import NOTICES, full_texts

#: Least share of a notice's words that a document must hold in order.
COVERAGE = 0.8
#: Words of the runs that lead to a notice.
LEAD = 3
#: What a chain loses, in words, for each word put in or left out between two of its runs.
SHIFT = 0.1

# Letters and digits in lower case; other ASCII characters part words.  Bytes beyond ASCII stay.
_FOLD = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 0x20 for b in range(128)] + [*range(128, 256)], np.uint8)


def _words(text: pa.Array):
    data, rows = words.utf8(text)
    data = _FOLD[data]
    starts, ends, first = words.split(data, rows)
    return words.word_hashes(data, starts, ends), first


def _exact(text: str) -> list[tuple[int, int]]:
    """First and end word of the parts of a notice that stand in braces."""
    parts = re.split(r"[{}]", text)
    ends = np.cumsum(np.diff(_words(pa.array(parts, pa.string()))[1])).tolist()
    return [(ends[k - 1], ends[k]) for k in range(1, len(parts) - 1, 2)]


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Patience alignment of two word sequences: places of equal words, ascending in both."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        where = {w: k for k, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = [(k, where[w]) for k, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in where]
        chain = _longest_rising(anchors)
        if not chain:
            continue
        pairs += chain
        edges = [(a0 - 1, b0 - 1), *chain, (a1, b1)]
        gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:])]
    return sorted(pairs)


def _longest_rising(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second places rise; each anchor remembers the one before it."""
    tops: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for k, (_, place) in enumerate(anchors):
        pile = bisect_left(tops, place)
        before.append(last[pile - 1] if pile else -1)
        tops[pile : pile + 1], last[pile : pile + 1] = [place], [k]
    chain, k = [], last[-1] if last else -1
    while k >= 0:
        chain.append(anchors[k])
        k = before[k]
    return chain[::-1]


def _copies(runs: list[tuple[int, int, int]], length: int, least: float) -> list[tuple[int, int, int, int]]:
    """Copies of a notice of ``length`` words, from runs (place in text, place in notice, words) ordered by place.

    Runs are chained while they go on in the notice; where it begins again, another chain begins.
    Returns the begin in text and notice and the end in text and notice of each chain that holds ``least`` words.
    """
    # A chain holds no word of the notice twice, so runs that repeat a few words of it lead nowhere.
    covered = end = 0
    for own, n in sorted((own, n) for _, own, n in runs):
        covered += max(0, own + n - max(own, end))
        end = max(end, own + n)
    if covered < least:
        return []
    places, owns, sizes = np.array(runs, np.int64).T
    score = np.zeros(len(runs))
    before: list[int] = []
    low = 0
    for k, (place, own, n) in enumerate(runs):
        while place - runs[low][0] > 2 * length:
            low += 1
        best, last = float(n), -1
        if low < k:
            there, begun, size = places[low:k], owns[low:k], sizes[low:k]
            new = n - np.maximum(0, np.maximum(begun + size - own, there + size - place))
            total = score[low:k] + new - SHIFT * np.abs(place - own - there + begun)
            total[(begun >= own) | (new <= 0)] = -1
            # The nearest of equally good ones.
            j = k - 1 - int(total[::-1].argmax())
            if total[j - low] > best:
                best, last = float(total[j - low]), j
        score[k] = best
        before.append(last)
    used, found = [False] * len(runs), []
    for end in sorted(range(len(runs)), key=lambda k: -score[k]):
        if used[end]:
            continue
        k = end
        while k >= 0 and not used[k]:
            used[k], first, k = True, k, before[k]
        if score[end] - (score[k] if k >= 0 else 0) >= least:
            found.append((*runs[first][:2], runs[end][0] + runs[end][2], runs[end][1] + runs[end][2]))
    return found


class Notices:
    """Licence notices as word hashes, with an index of their word triples."""

    def __init__(self, notices: list[tuple[str, str]]):
        hashes, first = _words(pa.array([text for _, text in notices], pa.string()))
        self.names = [name for name, _ in notices]
        self.words = [hashes[a:b].tolist() for a, b in zip(first, first[1:])]
        self.exact = [_exact(text) for _, text in notices]
        lead, start, owner = words.window_hashes(hashes, first, LEAD)
        # The first place of each triple in each notice, ordered by triple.
        order = np.lexsort((start, owner, lead))
        lead, start, owner = lead[order], start[order], owner[order]
        new = np.r_[True, (lead[1:] != lead[:-1]) | (owner[1:] != owner[:-1])][: len(lead)]
        lead, self.owner, self.place = lead[new], owner[new], (start - first[owner])[new]
        self.leads = words.HashSet(lead)
        self.begin = np.r_[np.searchsorted(lead, self.leads.keys), len(lead)]

    def _runs(self, hashes: np.ndarray, first: np.ndarray):
        """Runs of words that texts share with notices: (row, notice) and its runs, ordered by place."""
        lead, start, row = words.window_hashes(hashes, first, LEAD)
        at, key = self.leads.find(lead)
        n = self.begin[key + 1] - self.begin[key]
        entry = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.begin[key], n)
        row, place, notice, own = np.repeat(row[at], n), np.repeat(start[at], n), self.owner[entry], self.place[entry]
        order = np.lexsort((place, place - own, notice, row))
        row, place, notice, own = row[order], place[order], notice[order], own[order]
        new = np.ones(len(row), bool)
        new[1:] = (np.diff(row) != 0) | (np.diff(notice) != 0) | (np.diff(place - own) != 0) | (np.diff(place) > LEAD)
        begin = np.flatnonzero(new)
        end = np.r_[begin[1:], len(row)][: len(begin)] - 1
        groups: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for r, k, p, q, size in zip(*(x.tolist() for x in (row[begin], notice[begin], place[begin], own[begin], place[end] - place[begin] + LEAD))):
            groups.setdefault((r, k), []).append((p, q, size))
        return [(key, sorted(runs)) for key, runs in groups.items()]

    def _is_exact(self, own: list[int], notice: int, pairs: list[tuple[int, int]]) -> bool:
        """Whether the parts of a notice that tell it from others stand in a text word for word."""
        target = self.words[notice]
        return all(any(x <= q < y and p >= q - x and own[p - q + x : p - q + y] == target[x:y] for p, q in pairs)
                   for x, y in self.exact[notice])

    def find(self, text: pa.Array, coverage: float = COVERAGE):
        """Notices in texts: row, licence, first word, end word and coverage; the best one where several overlap."""
        hashes, first = _words(text)
        found = []
        for (r, notice), runs in self._runs(hashes, first):
            target = self.words[notice]
            if first[r + 1] - first[r] < coverage * len(target):
                continue
            # Each lost word parts runs and can take two neighbours with it, which leaves 3 * coverage - 2 of the
            # notice in runs; a quarter of that leaves room for words put in.
            for a, own_a, b, own_b in _copies(runs, len(target), (3 * coverage - 2) * len(target) / 4):
                # Room for edited words before the first and after the last run.
                a, b = max(first[r], a - 2 * own_a), min(first[r + 1], b + 2 * (len(target) - own_b))
                if b - a < coverage * len(target):
                    continue
                own = hashes[a:b].tolist()
                if not all(target[x] in own for x, _ in self.exact[notice]):
                    continue
                pairs = align(own, target)
                if len(pairs) >= coverage * len(target) and self._is_exact(own, notice, pairs):
                    found.append((r, -len(pairs), -len(pairs) / len(target), int(a + pairs[0][0] - first[r]), int(a + pairs[-1][0] + 1 - first[r]), notice))
        clear: list[tuple[int, str, int, int, float]] = []
        taken: dict[int, list[tuple[int, int]]] = {}
        for r, _, share, a, b, notice in sorted(found):
            own = taken.setdefault(r, [])
            k = bisect_left(own, (b,)) - 1
            if k < 0 or own[k][1] <= a:
                insort(own, (a, b))
                clear.append((r, self.names[notice], a, b, -share))
        return clear


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, id_column: str = "doc_id",
                  text_column: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """Licence notices in documents: the id column as it is, license, first_word, end_word and coverage.

    Words are runs of letters and digits, counted from 0, end exclusive; case and punctuation do not
    matter.  Documents without a notice, null and empty texts give no row.  ``notices`` holds pairs
    of name and text; each text needs at least three words, and those in braces must be met exactly.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Notices(notices or [*NOTICES, *full_texts()]))

    def emit(batches):
        for batch in words.slices(batches, "text"):
            if hits := shared.value.find(batch.column("text"), coverage):
                row, name, first, end, share = zip(*hits)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(row)), pa.array(name), pa.array(first, pa.int64()), pa.array(end, pa.int64()), pa.array(share)],
                    ["id", "license", "first_word", "end_word", "coverage"])

    base = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = base.schema["id"].dataType.simpleString()
    return base.mapInArrow(emit, f"id {kind}, license string, first_word long, end_word long, coverage double").withColumnRenamed("id", id_column)

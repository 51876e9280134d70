"""Benchmark passages in documents, found by q-gram counting and verified by alignment.

Benchmark texts are cut into overlapping pieces, so close that every quote of some length
holds a whole one.  A place that matches a piece of m characters with at most k edits keeps at
least m - q + 1 - k * q of its q-grams; a replaced word of w letters costs only w + q - 1.
These lie on diagonals (position in the document minus position in the piece) no more apart
than the edits.  Shared q-grams are therefore counted in overlapping bands of diagonals; bands that
reach the bound are aligned with the piece inside their band.

The benchmark is held by every task, in blocks of bounded size; a larger benchmark takes
more passes over the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm import words

#: Characters of a q-gram and of a piece, and from one piece to the next.
GRAM, PIECE, STRIDE = 10, 60, 10
#: Edits that may lie anywhere in a piece, and edits in all, which leave room for a replaced word.
SCATTERED, EDITS = 4, 10
#: Benchmark texts with fewer characters are too short to prove a leak.
SHORTEST = 25
#: Empty symbols between the texts of a slice: so many that no band and no match reaches two texts.
APART = PIECE + 2 * EDITS + 1
#: Shared q-grams counted, and places aligned, at once.
MOST = 1 << 21
#: Benchmark characters in one pass over the documents.
BLOCK_CHARACTERS = 1_500_000


def symbols(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One byte for each character of lower-cased texts, white space runs as one blank.

    Returns the symbols, their code point position in the text, and the offset of each row.
    A character is represented by its last byte, so equal texts always have equal symbols.
    """
    data, rows = words.utf8(pc.utf8_lower(text))
    last = np.flatnonzero(np.r_[(data[1:] & 0xC0) != 0x80, True]) if len(data) else np.zeros(0, np.int64)
    symbol, offsets = data[last], np.searchsorted(last, rows)
    place = np.arange(len(symbol)) - np.repeat(offsets[:-1], np.diff(offsets))
    blank = words._SPACE[symbol]
    kept = ~(blank & np.r_[False, blank[:-1]] & (place > 0))
    symbol = np.maximum(np.where(blank, 0x20, symbol).astype(np.uint8)[kept], 1)
    return symbol, place[kept], np.r_[0, np.cumsum(kept)][offsets]


def grams(symbol: np.ndarray) -> np.ndarray:
    """A hash of the q-gram that starts at each symbol, read as two overlapping 64-bit numbers."""
    if len(symbol) < GRAM:
        return np.zeros(0, np.uint64)
    data, n = np.ascontiguousarray(symbol), len(symbol) - GRAM + 1
    first = np.ndarray((n,), "<u8", data, 0, (1,))
    second = np.ndarray((n,), "<u8", data, GRAM - 8, (1,))
    return (first * words._STEP ^ second) * words._BASE


@dataclass
class Pieces:
    """Pieces of benchmark texts and an index of their q-grams."""

    item: np.ndarray
    body: np.ndarray  # one padded row of symbols for each piece
    length: np.ndarray
    grams: words.HashSet
    begin: np.ndarray  # for each distinct q-gram, its first entry below (and the end)
    piece: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, items: list[int], texts: list[str | None]) -> Pieces:
        symbol, _, rows = symbols(pa.array(texts, pa.string()))
        owner, parts = [], []
        for k, item in enumerate(items):
            text = symbol[rows[k] : rows[k + 1]]
            if len(text) and text[0] == 0x20:
                text = text[1:]
            if len(text) and text[-1] == 0x20:
                text = text[:-1]
            if len(text) >= SHORTEST:
                for start in [*range(0, len(text) - PIECE, STRIDE), max(0, len(text) - PIECE)]:
                    owner.append(item)
                    parts.append(text[start : start + PIECE])
        found = [grams(p) for p in parts]
        flat = np.concatenate(found) if found else np.zeros(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        known = words.HashSet(flat, 22)
        body = np.zeros((len(parts), PIECE), np.uint8)
        for row, part in zip(body, parts):
            row[: len(part)] = part
        return cls(np.array(owner, np.int64), body, np.array([len(p) for p in parts], np.int64), known,
                   np.r_[np.searchsorted(flat[order], known.keys), len(flat)],
                   np.repeat(np.arange(len(parts)), [len(f) for f in found])[order],
                   np.concatenate([np.arange(len(f)) for f in found])[order] if found else order)

    @property
    def least(self) -> np.ndarray:
        """Shared q-grams that scattered edits, in proportion to a piece's length, leave at least."""
        return self.length - GRAM + 1 - self.length * SCATTERED // PIECE * GRAM

    @property
    def edits(self) -> np.ndarray:
        """Edits allowed in each piece; texts shorter than a piece must be met more closely."""
        return np.where(self.length < PIECE, self.length * SCATTERED // PIECE, EDITS)


def _align(pieces: Pieces, piece: np.ndarray, text: np.ndarray, low: np.ndarray, width: int):
    """Least edits of each piece against the text inside ``width`` diagonals from ``low``, and the match's last place.

    A match may begin anywhere in the band.
    """
    across = np.arange(width)
    at = low[:, None] + across
    costs = np.zeros((len(piece), width), np.int64)
    best, end = np.full(len(piece), 1 << 30), np.zeros(len(piece), np.int64)
    for k in range(PIECE):
        live = k < pieces.length[piece]
        place = at + k
        other = text[np.clip(place, 0, len(text) - 1)] != pieces.body[piece, k][:, None]
        other |= (place < 0) | (place >= len(text))
        step = np.minimum(costs + other, np.c_[costs[:, 1:] + 1, np.full(len(piece), 1 << 20)])
        step = np.minimum.accumulate(step - across, axis=1) + across
        costs = np.where(live[:, None], step, costs)
        done = k == pieces.length[piece] - 1
        if done.any():
            best[done], column = costs[done].min(axis=1), costs[done].argmin(axis=1)
            end[done] = low[done] + column + k
    return best, end


def _bands(pieces: Pieces, at: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Piece and band of diagonals wherever enough q-grams are shared, as one number; ``at`` ascends.

    Shared q-grams are counted in windows with about ``MOST`` of them, which overlap by the length of a match.
    """
    n = pieces.begin[gram + 1] - pieces.begin[gram]
    total = np.cumsum(n)
    cuts = np.unique(np.r_[0, np.searchsorted(total, np.arange(MOST, total[-1] if len(total) else 0, MOST)), len(at)])
    found = [np.zeros(0, np.int64)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        b = np.searchsorted(at, at[b - 1] + PIECE + 2 * EDITS, side="right")
        m = n[a:b]
        entry = np.arange(int(m.sum())) - np.repeat(np.cumsum(m) - m, m) + np.repeat(pieces.begin[gram[a:b]], m)
        diagonal = np.repeat(at[a:b], m) - pieces.place[entry] + PIECE
        # In a row of equal characters, each q-gram equals the one before and votes again only in a new band.
        fresh = np.r_[True, (gram[a + 1 : b] != gram[a : b - 1]) | (at[a + 1 : b] != at[a : b - 1] + 1)][: b - a]
        kept = np.repeat(fresh, m) | (diagonal % EDITS == 0)
        entry, diagonal = entry[kept], diagonal[kept]
        piece = pieces.piece[entry]
        # Bands are 2 * EDITS wide and begin every EDITS diagonals: any EDITS + 1 diagonals lie in one of them.
        band = np.r_[diagonal // EDITS, diagonal // EDITS - 1]
        # A match needs q-grams from different places of the piece; one that a text repeats counts once.
        votes = np.sort(np.r_[piece, piece].astype(np.int64) << 40 | np.maximum(band, 0) << 6 | np.tile(pieces.place[entry], 2))
        votes = votes[np.r_[True, votes[1:] != votes[:-1]][: len(votes)]] >> 6
        first = np.flatnonzero(np.r_[True, votes[1:] != votes[:-1]][: len(votes)])
        keys, counts = votes[first], np.diff(np.r_[first, len(votes)])
        found.append(keys[counts >= pieces.least[keys >> 34]])
    return np.unique(np.concatenate(found))


def _matches(pieces: Pieces, text: pa.Array):
    """Verified places: row, benchmark item, first and last code point, and edits; merged where pieces overlap."""
    dense, place, offsets = symbols(text)
    first = offsets[:-1] + APART * np.arange(len(offsets) - 1)
    symbol = np.zeros(len(dense) + APART * len(first), np.uint8)
    symbol[np.arange(len(dense)) + APART * np.repeat(np.arange(len(first)), np.diff(offsets))] = dense
    at, gram = pieces.grams.find(grams(symbol))
    keys = _bands(pieces, at, gram)
    piece, low = keys >> 34, (keys & (1 << 34) - 1) * EDITS - PIECE
    parts = [_align(pieces, piece[k : k + MOST], symbol, low[k : k + MOST], 2 * EDITS + 1) for k in range(0, len(piece), MOST)]
    edits, end = (np.concatenate(x) for x in zip(*parts)) if parts else (piece, piece)
    good = edits <= pieces.edits[piece]
    piece, edits, end = piece[good], edits[good], end[good]
    start = np.maximum(end - pieces.length[piece] + 1, 0)
    row = np.searchsorted(first, (start + end) // 2, side="right") - 1
    start, end = (x - APART * row for x in (np.maximum(start, first[row]), end))
    end = np.minimum(end, offsets[row + 1] - 1)
    merged: list[list[int]] = []
    for r, item, a, b, e in sorted(zip(row.tolist(), pieces.item[piece].tolist(), start.tolist(), end.tolist(), edits.tolist())):
        if merged and merged[-1][:2] == [r, item] and a <= merged[-1][3] + 1:
            merged[-1][3:] = max(b, merged[-1][3]), max(e, merged[-1][4])
        else:
            merged.append([r, item, a, b, e])
    return [(r, item, int(place[a]), int(place[b]) + 1, e) for r, item, a, b, e in merged]


def find_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Places in documents that hold a passage of ``benchmark`` (item_id, text), up to small edits.

    Returns the id column as it is, item_id, start and end (code points, end exclusive) and the most
    edits in one piece; documents without a match give no row.  Case and the amount of white space
    do not matter.  A quote of 69 characters is always found, also with up to four edits or one replaced
    word of ten letters; its ends may be off by the edits allowed.  Null texts, null item ids and benchmark texts under 25 characters match nothing.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARACTERS
    base = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    kind = base.schema["id"].dataType.simpleString()
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().orderBy("item_id", "text").collect()
        shared = spark.sparkContext.broadcast(Pieces.of([r.item_id for r in own], [r.text for r in own]))

        def emit(batches, shared=shared):
            for batch in words.slices(batches, "text"):
                if len(shared.value.item) and (hits := _matches(shared.value, batch.column("text"))):
                    row, *rest = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(row)), *(pa.array(x, pa.int64()) for x in rest)],
                        ["id", "item_id", "start", "end", "edits"])

        part = base.mapInArrow(emit, f"id {kind}, item_id long, start long, end long, edits long")
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("id", id_column)

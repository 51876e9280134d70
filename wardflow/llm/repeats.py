"""Removal of word passages that an earlier document already holds.

Every window of ``width`` consecutive words gets a rolling hash.  A window whose
hash also occurs in a document with a smaller id is repeated, and the words that
repeated windows cover, taken together as maximal intervals, are removed.

Most windows of a corpus occur once, so they are not shuffled.  Each window has
an anchor: the least hash among the short word groups inside it.  Equal windows
have equal anchors, and neighbouring windows mostly share theirs, so few distinct
anchors stand for all windows.  Spark counts the documents of every anchor; only
windows whose anchor occurs in two documents go on to the exact count.  The
anchors travel to the tasks as a bit table of fixed size: when it fills up, more
windows are shuffled and the result stays the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm import words

#: Words of the groups from which a window's anchor is taken.
GROUP = 4
#: Size of the anchor table: 2 ** 26 bits are 8 MB in each Python worker.
TABLE_BITS = 26
#: Marks rows whose window is compared with those of other slices.
_COMPARED = -(1 << 63)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    step, out = 1, values
    while 2 * step <= width:
        out = np.minimum(out[:-step], out[step:])
        step *= 2
    rest = width - step
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def _windows(batch: pa.RecordBatch, width: int):
    """Window hashes, anchors, first words and rows of a slice of documents."""
    data, rows = words.utf8(batch.column("text"))
    starts, ends, first = words.split(data, rows)
    hashes = words.word_hashes(data, starts, ends)
    found, start, row = words.window_hashes(hashes, first, width)
    group = min(GROUP, width)
    anchors = _least(words.roll(hashes, group), width - group + 1)[start] if len(start) else found
    return found, anchors, start, row


def _firsts(keys: np.ndarray, ids: np.ndarray):
    """Distinct keys with their least and greatest id."""
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[at], np.minimum.reduceat(ids, at), np.maximum.reduceat(ids, at)


def _shared_anchors(docs: DataFrame, width: int) -> DataFrame:
    """Anchors that occur in documents with two different ids."""

    def emit(batches):
        for batch in words.slices(batches, "text"):
            _, anchors, _, row = _windows(batch, width)
            if len(row):
                keys, low, high = _firsts(anchors, words.whole(batch.column("id"))[row])
                yield pa.RecordBatch.from_arrays([keys.view(np.int64), low, high], ["anchor", "low", "high"])

    return (docs.mapInArrow(emit, "anchor long, low long, high long")
            .groupBy("anchor").agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .where("low < high").select("anchor"))


def _bit_table(anchors: DataFrame, bits: int) -> np.ndarray:
    """A table of 2 ** bits bits, set where an anchor's leading bits point."""
    at = F.expr(f"shiftrightunsigned(anchor, {64 - bits})")
    cells = (anchors.select(at.alias("at"))
             .groupBy(F.expr("shiftright(at, 6)").alias("cell"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits")).toArrow())
    table = np.zeros(1 << (bits - 6), np.int64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return table.view(np.uint8)


def _repeated(docs: DataFrame, width: int, bits: int) -> DataFrame:
    """Per document id, the hashes of its windows that occur in a document with a smaller id."""
    table = docs.sparkSession.sparkContext.broadcast(_bit_table(_shared_anchors(docs, width), bits))

    def emit(batches):
        for batch in words.slices(batches, "text"):
            found, anchors, _, row = _windows(batch, width)
            at = (anchors >> np.uint64(64 - bits)).astype(np.int64)
            kept = (table.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
            found, ids = found[kept], words.whole(batch.column("id"))[row[kept]]
            if not len(found):
                continue
            order = np.lexsort((ids, found))
            found, ids = found[order], ids[order]
            new = np.r_[True, found[1:] != found[:-1]]
            once = new | np.r_[True, ids[1:] != ids[:-1]]
            # Within a slice, all but the least id of a window are known to repeat: they need no
            # comparison, so a very common window sends one row a slice to its group.
            alone = np.where(new, _COMPARED, ids)[once]
            yield pa.RecordBatch.from_arrays(
                [found.view(np.int64)[once], ids[once], alone], ["hash", "id", "alone"])

    least = F.min("id").over(Window.partitionBy("hash", "alone"))
    return (docs.mapInArrow(emit, "hash long, id long, alone long")
            .withColumn("least", least)
            .where((F.col("id") > F.col("least")) | (F.col("alone") > F.lit(_COMPARED)))
            .groupBy("id").agg(F.collect_list("hash").alias("hashes")))


def _without(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Take the words under a document's repeated windows out of its text."""
    data, rows = words.utf8(batch.column("text"))
    starts, ends, first = words.split(data, rows)
    hit = np.zeros(len(starts) + 1, np.int64)
    hashes = batch.column("hashes")
    counts = np.diff(hashes.offsets.to_numpy()) * hashes.is_valid().to_numpy(zero_copy_only=False)
    if counts.any():
        found, start, row = words.window_hashes(words.word_hashes(data, starts, ends), first, width)
        asked = words.by_row(hashes.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(counts)), counts))
        some = (counts > 0)[row]
        begin = start[some][np.isin(words.by_row(found[some], row[some]), asked)]
        np.add.at(hit, begin, 1)
        np.add.at(hit, begin + width, -1)
    kept = np.flatnonzero(np.cumsum(hit[:-1]) == 0)
    per_row = np.diff(np.searchsorted(kept, first))
    length = (ends - starts)[kept]
    last = np.cumsum(per_row)[per_row > 0] - 1
    room = length + 1
    room[last] -= 1
    at = np.cumsum(room) - room
    out = np.full(int(room.sum()), 0x20, np.uint8)
    inside = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    out[inside + np.repeat(at, length)] = data[inside + np.repeat(starts[kept], length)]
    ends_at = np.r_[0, np.cumsum(room)][np.r_[0, np.cumsum(per_row)]].astype(np.int64)
    text = pa.LargeStringArray.from_buffers(len(per_row), pa.py_buffer(ends_at), pa.py_buffer(out)).cast(pa.string())
    n = np.diff(first)
    return pa.RecordBatch.from_arrays(
        [batch.column("id"), n, n - per_row, text], ["id", "n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   width: int = 13, table_bits: int = TABLE_BITS) -> DataFrame:
    """Per document: id, n_words, n_removed and the text left, its words joined by one space.

    Null text counts as empty.  Documents without an id lose nothing and cause no removal;
    rows that share an id never remove each other's words, but each loses what a smaller id
    holds.  Other columns of ``docs`` are ignored.
    """
    base = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    repeated = _repeated(base.where("id is not null and text is not null"), width, table_bits)

    def packed(batches):
        pack = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            text = [pack.compress(x.as_buffer()) if x.is_valid else None for x in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(text, pa.binary())], ["id", "packed"])

    def removed(batches):
        unpack = zstandard.ZstdDecompressor()
        for batch in words.slices(batches, "packed", words.SLICE_BYTES // 4):
            text = [unpack.decompress(x.as_buffer()) if x.is_valid else b"" for x in batch.column("packed")]
            yield _without(pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(text, pa.binary()), batch.column("hashes")], ["id", "text", "hashes"]), width)

    return (base.mapInArrow(packed, "id long, packed binary")
            .join(repeated, "id", "left")
            .mapInArrow(removed, "id long, n_words long, n_removed long, text string")
            .withColumnRenamed("id", id_column))

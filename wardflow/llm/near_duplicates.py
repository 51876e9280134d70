"""Classes of near-duplicate documents by BagMinHash signatures.

A document is the multiset of its five-word shingles.  BagMinHash gives every
shingle one Poisson process per block of its weight axis ([0,1), [1,2), [2,4), ...);
a point belongs to a random signature slot and to a random weight level, and
counts if the document holds the shingle more often than that level.  The first
point of each slot agrees between two documents with a probability equal to their
weighted Jaccard similarity.

Equal multisets are folded into one representative first.  Signatures are cut
into bands, and every document is paired with the least id of each of its bands.
Pairs that look alike at all form groups, within which every link must lie.  Pairs
near the threshold are verified on the full multisets, which settles most groups with
one comparison a member.  Groups still in several classes are compared in full, in
blocks of bounded size, and only links that join two classes leave a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm import words
from wardflow.llm.scratch import light, stored

SHINGLE = 5
THRESHOLD = 0.8
#: Two documents at the threshold share none of 30 bands of 5 slots with probability 7e-6.
BANDS, ROWS = 30, 5
#: Share of agreeing slots from which a pair is verified: six deviations below the threshold.
NEAR = 0.6
#: Share from which a pair belongs to one group.  If a and b are linked and a is near their band's least
#: id, b cannot be further from it than this.
ALIKE = 0.35
#: Documents of a group that one task compares with as many others.
BLOCK = 500
#: Ids up to this number (8 MB) are broadcast to find their texts without shuffling all texts.
BROADCAST_IDS = 1_000_000


def shingles(text: pa.Array, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of lower-cased texts: hash, row and number of occurrences.

    A text with fewer words than a shingle counts as one shingle; one without words has none.
    """
    data, rows = words.utf8(pc.utf8_lower(text))
    starts, ends, first = words.split(data, rows)
    hashes = words.word_hashes(data, starts, ends)
    found, _, row = words.window_hashes(hashes, first, width)
    count = np.diff(first)
    short = np.flatnonzero((count > 0) & (count < width))
    if len(short):
        whole = [words.roll(hashes[first[r] : first[r + 1]], int(count[r]))[0] for r in short]
        found, row = np.r_[found, np.array(whole, np.uint64)], np.r_[row, short]
    if not len(found):
        return found, row, row
    keys = words.by_row(found, row)
    order = np.argsort(keys)
    at = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
    return found[order[at]], row[order[at]], np.diff(np.r_[at, len(keys)])


def signatures(shingle: np.ndarray, row: np.ndarray, weight: np.ndarray, rows: int, slots: int) -> np.ndarray:
    """BagMinHash signatures: per row and slot, the time of the first point that counts (inf without shingles)."""
    least = np.full(rows * slots, np.inf)
    blocks = 1 + np.ceil(np.log2(weight)).astype(np.int64)
    source = np.repeat(np.arange(len(shingle)), blocks)
    block = np.arange(len(source)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    low = np.where(block, 1 << np.maximum(block - 1, 0), 0)
    length = np.maximum(low, 1)
    key = words.mix(shingle[source] + block.astype(np.uint64))
    row, weight, time, draw = row[source], weight[source], np.zeros(len(source)), np.uint64(0)
    while len(key):
        draw += np.uint64(0x632BE59BD9B4E019) if draw < np.uint64(1 << 63) else np.uint64(1)
        point = words.mix(key ^ draw)
        time = time - np.log1p(-(point >> np.uint64(11)).astype(np.float64) * 2.0**-53) / length
        place = words.mix(point)
        slot = ((place >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(np.int64)
        level = low + ((place & np.uint64(0xFFFFFFFF)).astype(np.int64) * length >> 32)
        counts = level < weight
        np.minimum.at(least, (row * slots + slot)[counts], time[counts])
        on = time < least.reshape(rows, slots).max(axis=1)[row]
        key, row, weight, time, low, length = (x[on] for x in (key, row, weight, time, low, length))
    return least.reshape(rows, slots)


def _binary(rows: np.ndarray) -> pa.Array:
    """A two-dimensional byte array as one binary value per row."""
    at = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(rows))])


def _prints(docs: DataFrame) -> DataFrame:
    """Per document with words: a digest of its multiset, its band hashes and one byte per signature slot."""

    def emit(batches):
        for batch in words.slices(batches, "text"):
            shingle, row, weight = shingles(batch.column("text"))
            n = batch.num_rows
            left, right = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
            np.add.at(left, row, words.mix(shingle) * weight.astype(np.uint64))
            np.add.at(right, row, words.mix(~shingle) * weight.astype(np.uint64))
            full = np.flatnonzero(np.bincount(row, minlength=n))
            if not len(full):
                continue
            values = signatures(shingle, row, weight, n, BANDS * ROWS)[full].view(np.uint64)
            bands = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(full), 1), np.uint64)
            for k in range(ROWS):
                bands = words.mix(bands + values[:, k::ROWS])
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(full)), left[full].view(np.int64), right[full].view(np.int64),
                pa.ListArray.from_arrays(np.arange(len(full) + 1, dtype=np.int32) * BANDS, bands.ravel().view(np.int64)),
                _binary((words.mix(values) & np.uint64(255)).astype(np.uint8)),
            ], ["id", "left", "right", "bands", "sketch"])

    return docs.mapInArrow(emit, "id long, left long, right long, bands array<long>, sketch binary")


def _alike(pairs: DataFrame, prints: DataFrame) -> DataFrame:
    """Pairs that are alike, with the share of slots in which their signatures agree."""

    def keep(batches):
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                        for c in ("sketch_a", "sketch_b"))
                share = (a == b).mean(axis=1)
                found = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), share], ["a", "b", "share"])
                yield found.filter(pa.array(share >= ALIKE))

    sketch = prints.select("id", "sketch")
    return (pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
            .mapInArrow(keep, "a long, b long, share double"))


def _bags(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The multisets of the documents in ``ids``, as sorted 32-bit hashes; a second occurrence has its own hash."""

    def bags(batches):
        for batch in words.slices(batches, "text"):
            shingle, row, weight = shingles(batch.column("text"))
            nth = np.arange(int(weight.sum())) - np.repeat(np.cumsum(weight) - weight, weight)
            row = np.repeat(row, weight)
            value = words.mix(np.repeat(shingle, weight) + nth.astype(np.uint64)) >> np.uint64(32)
            ordered = np.sort((row.astype(np.uint64) << np.uint64(32)) | value)
            at = np.searchsorted(ordered >> np.uint64(32), np.arange(batch.num_rows + 1)).astype(np.int32) * 4
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.BinaryArray.from_buffers(
                pa.binary(), batch.num_rows, [None, pa.py_buffer(at), pa.py_buffer(ordered.astype(np.uint32))])], ["id", "bag"])

    return (docs.join(light(ids, BROADCAST_IDS), "id", "left_semi").mapInArrow(bags, "id long, bag binary"))


def _overlap(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two sorted bags."""
    a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    at = np.minimum(np.searchsorted(a, b), len(a) - 1)
    shared = int((a[at] == b).sum())
    return shared / (len(a) + len(b) - shared)


def _links(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose multisets reach the threshold."""

    def keep(batches):
        for batch in batches:
            hit = [_overlap(a, b) >= threshold for a, b in
                   zip(batch.column("bag_a").to_pylist(), batch.column("bag_b").to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(hit, pa.bool_()))

    return (pairs.select("a", "b").join(bags.toDF("a", "bag_a"), "a").join(bags.toDF("b", "bag_b"), "b")
            .mapInArrow(keep, "a long, b long"))


def _joining(table: pa.Table, threshold: float) -> pa.Table:
    """Links that join two classes among the documents of two blocks: a forest, at most one a document."""
    column = {c: table.column(c).to_numpy() for c in ("id", "root", "block", "p", "q")}
    bags = [np.frombuffer(bag, np.uint32) for bag in table.column("bag").to_pylist()]
    size = np.array([len(bag) for bag in bags])
    owner = np.repeat(np.arange(len(bags)), size)
    _, value, count = np.unique(np.concatenate(bags), return_inverse=True, return_counts=True)
    common = np.cumsum(count > 1) - 1
    owner, value = owner[count[value] > 1], common[value[count[value] > 1]]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    left, right = (np.flatnonzero(column["block"] == column[side]) for side in ("p", "q"))
    shared = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(value.max(initial=-1)) + 1, 4096):
        part = slice(*np.searchsorted(value, [low, low + 4096]))
        held = np.zeros((len(bags), 4096), np.float32)
        held[owner[part], value[part] - low] = 1
        shared += held[left] @ held[right].T
    every = size[left][:, None] + size[right] - shared
    near = (shared >= threshold * every) & (column["root"][left][:, None] != column["root"][right])
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    for a, b in zip(*(side[k].tolist() for side, k in zip((left, right), np.nonzero(near)))):
        x, y = root(int(column["root"][a])), root(int(column["root"][b]))
        if x != y:
            parent[max(x, y)] = min(x, y)
            links.append((int(column["id"][a]), int(column["id"][b])))
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_in_groups(groups: DataFrame, roots: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Links between classes of one group (id, root), where the pairs verified so far leave several classes."""
    members = groups.toDF("id", "group").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    open_groups = (members.groupBy("group").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n"))
                   .where("low < high").select("group", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    return (members.join(open_groups, "group").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("group", "id", "root", "block", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"))
            .join(bags, "id").groupBy("group", "p", "q")
            .applyInArrow(lambda table: _joining(table, threshold), "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """Connected components of the pairs (a, b): every id with the least id it is linked to, directly or not.

    Every id points to its least neighbour, pointers are doubled until they end at a root, and the
    links are carried over to the roots.  What still links two roots is solved in the same way.
    """
    both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x"))
    roots = stored(both.groupBy(F.col("x.a").alias("id")).agg(F.min("x.b").alias("least")).select("id", F.least("id", "least").alias("root")))
    moved = 1
    while moved:
        doubled = stored(roots.join(roots.toDF("root", "up"), "root").select("id", "up", (F.col("up") < F.col("root")).alias("moved")))
        moved = doubled.where("moved").limit(1).count()
        roots = doubled.select("id", F.col("up").alias("root"))
    apart = stored(links.join(roots.toDF("a", "root_a"), "a").join(roots.toDF("b", "root_b"), "b").where("root_a <> root_b")
                   .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct())
    if not apart.limit(1).count():
        return roots
    return roots.join(components(apart).toDF("root", "up"), "root", "left").select("id", F.coalesce("up", "root").alias("root"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    threshold: float = THRESHOLD) -> DataFrame:
    """Every document id with its ``class_id``, the least id among its near duplicates.

    Documents are linked when the weighted Jaccard similarity of their lower-cased five-word
    shingles is at least ``threshold``; classes are the connected components.  Texts of one to
    four words count as one shingle.  A document without words or without an id is a class of
    its own (class_id equals its id).  Rows that share an id share its class.
    """
    ids = docs.select(F.col(id_column).cast("long").alias("id"))
    base = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .where("id is not null and text is not null"))
    prints = stored(_prints(base))
    groups = prints.groupBy("left", "right").agg(F.min("id").alias("first"))
    copies = (prints.select("id", "left", "right").join(groups, ["left", "right"])
              .groupBy("id").agg(F.min("first").alias("first")))
    firsts = prints.join(groups.select(F.col("first").alias("id")), "id", "left_semi")

    members = firsts.select("id", F.explode("bands").alias("band"))
    heads = members.groupBy("band").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    pairs = members.join(heads.select("band", "head"), "band").where("id > head")
    pairs = stored(_alike(pairs.select(F.col("id").alias("a"), F.col("head").alias("b")).distinct(), prints))
    bags = stored(_bags(base, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()))
    links = stored(_links(pairs.where(F.col("share") >= NEAR), bags, threshold))
    more = stored(_links_in_groups(components(pairs), components(links), bags, threshold))
    roots = components(links.unionByName(more))

    classes = (copies.join(roots.toDF("first", "root"), "first", "left")
               .select("id", F.coalesce("root", "first").alias("class_id")))
    return (ids.join(classes, "id", "left")
            .select(F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id")))

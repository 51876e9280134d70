"""Nearest vectors, periodic runs and importance resampling against brute force, on rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.llm import jobs, nearest, periodic_runs, resampling

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FEATURE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


# --- nearest vectors -------------------------------------------------------

def vector_frame(spark, rows):
    """Vectors with columns whose names the search uses itself."""
    return spark.createDataFrame([(i, v, 1, "x", 0.5) for i, v in rows],
                                 "vec_id long, embedding array<double>, task int, size string, score double")


def brute_nearest(rows, k, step):
    """Five nearest by definition; rows are sound and ids distinct."""
    out = {}
    for i, v in rows:
        if i % step == 0:
            scores = [(-float(np.dot(v, w) / np.sqrt(np.dot(v, v) * np.dot(w, w))), j) for j, w in rows if j != i and len(w) == len(v)]
            out[i] = sorted((round(s, 12), j) for s, j in scores)[:k]
    return out


def found_nearest(frame):
    got = {}
    for r in frame.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((round(-r.score, 12), r.vec_id))
        assert r["rank"] == len(got[r.query_id])
    return got


@pytest.mark.parametrize("block_values", [nearest.BLOCK_VALUES, 2_000])
def test_small_blocks_are_searched_in_full(spark, block_values):
    draw = np.random.default_rng(1)
    rows = [(i, draw.standard_normal(8).tolist()) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(40)]             # many copies of one vector: ties by id
    rows += [(700, [1.0, 2.0]), (705, [2.0, 1.0])]                 # another length
    bad = [(800, None), (805, []), (810, [0.0] * 8), (815, [1.0] * 7 + [None]), (820, [float("nan")] * 8),
           (825, [float("inf")] + [1.0] * 7), (None, [1.0] * 8)]
    frame = vector_frame(spark, rows + bad + rows[:30])
    got = found_nearest(nearest.nearest(frame, F.col("vec_id") % 5 == 0, block_values=block_values))
    assert got == {i: near for i, near in brute_nearest(rows, 5, 5).items() if near}
    assert got[700] == [(-0.8, 705)]


def test_huge_and_tiny_components(spark):
    rows = [(0, [1e300, 0.0]), (1, [1e-300, 1e-300]), (2, [0.0, 3.0])]
    got = found_nearest(nearest.nearest(vector_frame(spark, rows), F.col("vec_id") == 0))
    assert got == {0: [(round(-math.sqrt(0.5), 12), 1), (0.0, 2)]}


def test_no_vectors(spark):
    assert nearest.nearest(vector_frame(spark, []), F.col("vec_id") == 0).count() == 0


def test_forest_recall_on_unstructured_vectors():
    """Vectors without any clusters are the hardest case; at least nine in ten neighbours are found."""
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((40_000, 64))
    ids = np.arange(len(vectors))
    forest = nearest.Forest(ids, vectors, nearest.TREES)
    queries, units = ids[::800], vectors / np.linalg.norm(vectors, axis=1)[:, None]
    low, high = forest._matches(units[queries].astype(np.float32), nearest.CANDIDATES)
    assert ((high - low)[0] < len(ids)).all()
    hits = 0
    for q, (near, _) in zip(queries, forest.search(queries, vectors[queries], 5, nearest.CANDIDATES)):
        score = units @ units[q]
        score[q] = -2
        hits += len(set(near) & set(np.argsort(-score)[:5]))
    assert hits >= 0.9 * 5 * len(queries)


def test_close_vectors_need_few_comparisons():
    """With true neighbours, the ascent stops at long prefixes."""
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((400, 64))
    vectors = np.repeat(centres, 100, axis=0) + 0.02 * draw.standard_normal((40_000, 64))
    forest = nearest.Forest(np.arange(len(vectors)), vectors, nearest.TREES)
    low, high = forest._matches(nearest._unit(vectors[:50]), 1_000)
    assert (high - low).max() <= 200


# --- periodic runs ---------------------------------------------------------

def brute_runs(found):
    """All runs by definition: every period, every maximal stretch."""
    runs = []
    for period in range(1, len(found) // 4 + 1):
        i = 0
        while i + period < len(found):
            j = i
            while j + period < len(found) and found[j] == found[j + period]:
                j += 1
            length, stretch = j - i + period, found[i : j + period]
            if length >= max(6, 4 * period) and not any(
                    all(a == b for a, b in zip(stretch, stretch[p:])) for p in range(1, period)):
                runs.append((i, length, period))
            i = j + 1
    runs.sort(key=lambda r: (r[0], r[2]))
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return runs, " ".join(w for k, w in enumerate(found) if k not in dropped)


def periodic_texts():
    draw = random.Random(4)
    texts = [None, "", " \n ", "a", "a a a a a", "b b b b b b", "\tc  c\nc c c c ", "eé 中 " * 5]
    for k in range(600):
        found, letters = [], "ab" if k % 3 else "abcdef"
        for _ in range(draw.randint(1, 12)):
            unit = draw.choices(letters, k=draw.randint(1, 9))
            found += (unit * draw.randint(1, 7))[: draw.randint(1, 60)]
        texts.append(draw.choice([" ", "\n", "  "]).join(found))
    return texts


def test_runs_match_brute_force(spark):
    texts = periodic_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    digests = {r.doc_id: r for r in jobs.repeated_stretches(docs).collect()}
    for i, text in enumerate(texts):
        found = WORD.findall(text or "")
        runs, kept = brute_runs(found)
        assert (got[i].n_words, [tuple(r) for r in got[i].runs], got[i].collapsed) == (len(found), runs, kept), text
        top = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(digests[i]) == (i, len(runs), *top, 1000 * top[1] // top[2] if runs else None,
                                     hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())


def test_very_long_run_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c " * 200_000), (1, None)], "doc_id long, text string")
    got = periodic_runs.collapse_runs(docs, keep=["doc_id"]).orderBy(F.desc("n_words")).collect()
    assert [tuple(r) for r in got[0].runs] == [(0, 600_000, 3)] and got[0].collapsed == "a b c" and got[1].runs == []
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


# --- importance resampling -------------------------------------------------

def features(text):
    found = FEATURE_WORD.findall((text or "").translate(LOWER))
    grams = [" ".join(found[i : i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]
    return len(found), [zlib.crc32(g.encode()) % 10_000 for g in grams]


def expected_draw(texts, target, percent):
    parts = {i: features(t) for i, t in texts}
    every, wanted = Counter(), Counter()
    for _, buckets in parts.values():
        every.update(buckets)
    for text in target:
        wanted.update(features(text)[1])
    total, aimed = every.total() + 10_000, wanted.total() + 10_000
    rows = []
    for i, (n, buckets) in parts.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * total / ((every[b] + 1) * aimed))) for b in buckets)
        u = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append((i, n, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(u)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[: percent * len(able) // 100])}
    return {r[0]: (r[0], *r[2:], rank.get(r[0])) for r in rows}


def resampling_texts():
    draw = random.Random(5)
    words = ["Alpha", "beta", "GAMMA", "delta2", "Étude", "中文", "x"]
    texts = [None, "", "!!!", "one", "one two", "A\x00b", *(" -"[k % 2].join(draw.choices(words, k=draw.randint(1, 60))) for k in range(300))]
    return list(enumerate([*texts, "alpha beta " * 40_000, *["same text of just under twenty words"] * 3]))


def test_resampling_matches_brute_force(spark):
    texts, target = resampling_texts(), ["alpha beta gamma", None, "delta2 delta2", "Étude x"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, weight string").repartition(7)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: tuple(r) for r in resampling.resample(docs, aim, percent=30).collect()}
    assert got == expected_draw(texts, target, 30)


def test_resampling_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (1, "a " * 30), (1, "a " * 30)], "doc_id long, text string")
    got = resampling.resample(docs, docs.limit(0), percent=100).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in got) == [(0, 0), (1, 1), (1, 2)]
    assert resampling.resample(docs.limit(0), docs).count() == 0

"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

A slice of documents is tokenised together.  Its distinct words form one array of
symbols, and an index maps every mergeable pair to all positions where it occurs.
The lowest active merge rank is applied to all its positions at once; only the
pairs beside them change, and these join the position lists of their own ranks.
Merges of a word therefore happen in the same order as if it were encoded alone.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField

from wardflow.llm import words

#: Text bytes tokenised together.
SLICE_BYTES = 1 << 23

# Code points that newer Unicode versions made letters or digits: the vocabulary's published tokenizer follows
# Unicode 16 and splits texts there.  First and last of each range.
_NEWER = """558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168
1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
# Capitals of Unicode 16 and 17, which Python may not know yet, and their small letters.
_CAPITALS = {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB,
             0xA7DC: 0x19B} | {c: c + 32 for c in range(0x10D50, 0x10D66)} | {c: c + 27 for c in range(0x16EA0, 0x16EB9)}


def _newer_letters() -> str:
    """The inside of a character class with all of these code points."""
    ends = [[chr(int(c, 16)) for c in part.split("-")] for part in _NEWER.split()]
    return "".join("-".join(part) for part in ends)


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordBpe:
    """A lower-casing BPE vocabulary with word-end marks, as stored in a tokenizer JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix or spec.get("decoder"):
            raise ValueError("expected a BPE vocabulary with word ends and no decoder")
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        pattern = next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")
        self.word = regex.compile(pattern)
        newer = _newer_letters()
        self.rare = regex.compile(f"[{newer}{''.join(map(chr, _CAPITALS))}]")
        exact = pattern.replace(r"\p{L}", rf"[\p{{L}}--[{newer}]]").replace(r"\p{N}", rf"[\p{{N}}--[{newer}]]")
        self.rare_word = regex.compile(exact, regex.V1)
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.names = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for name, i in [*vocab.items(), *self.special.items()]:
            self.names[i] = name
        letters = _byte_letters()
        self.inner = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        self.final = np.array([vocab[letters[b] + suffix] for b in range(256)], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.first = np.array([vocab[a] for a, _ in merges], np.int64)
        self.second = np.array([vocab[b] for _, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        keys = self.first << 32 | self.second
        self.by_pair = np.argsort(keys, kind="stable")
        self.pairs = keys[self.by_pair]

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, -1 if the pair never merges."""
        keys = a << 32 | b
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.by_pair[at], -1)

    def encode_words(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the offset of each word (and the end)."""
        if not found:
            return np.zeros(0, np.int64), np.zeros(1, np.int64)
        raw = [w.encode() for w in found]
        body = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)))
        symbol = self.inner[body]
        symbol[ends - 1] = self.final[body[ends - 1]]
        n = len(symbol)
        right, left = np.arange(1, n + 1), np.arange(-1, n - 1)
        right[ends - 1] = -1
        left[np.r_[0, ends[:-1]]] = -1
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            """Enter positions under the rank of the pair that starts there."""
            rank = self._ranks(symbol[at], symbol[right[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            for r, part in zip(rank[np.r_[0, cuts]].tolist(), np.split(at, cuts)):
                if r not in index:
                    heapq.heappush(active, r)
                index[r].append(part)

        add(np.flatnonzero(right >= 0))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            a, b = self.first[rank], self.second[rank]
            at = at[(symbol[at] == a) & (right[at] >= 0)]
            at = at[symbol[right[at]] == b]
            if a == b and len(at) > 1:
                # In a run of equal symbols, every second pair overlaps the one merged before it.
                new_run = np.r_[True, right[at[:-1]] != at[1:]]
                begin = np.flatnonzero(new_run)
                at = at[(np.arange(len(at)) - begin[np.cumsum(new_run) - 1]) % 2 == 0]
            if not len(at):
                continue
            gone = right[at]
            symbol[at], symbol[gone] = self.merged[rank], -1
            right[at] = right[gone]
            follows = right[at] >= 0
            left[right[at[follows]]] = at[follows]
            before = left[at]
            add(np.unique(np.concatenate([before[before >= 0], at[follows]])))
        alive = symbol >= 0
        return symbol[alive], np.r_[0, np.cumsum(alive)[ends - 1]]

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offset of each text (and the end)."""
        codes: dict[str, int] = {}
        special: dict[int, int] = {}
        found: list[int] = []
        counts = [0]
        for text in texts:
            for part in self.marks.split(text) if text and self.marks and any(m in text for m in self.special) else [text or ""]:
                if part in self.special:
                    special[len(found)] = self.special[part]
                    found.append(0)
                    continue
                # Lower case goes character by character: a word-final capital sigma has no form of its own.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                word = self.word
                if not part.isascii() and self.rare.search(part):
                    part, word = part.translate(_CAPITALS), self.rare_word
                found += [codes.setdefault(w, len(codes)) for w in word.findall(part)]
            counts.append(len(found))
        ids, at = self.encode_words(list(codes))
        if special:
            spare = np.array(list(special.values()), np.int64)
            ids, at = np.r_[ids, spare], np.r_[at, len(ids) + 1 + np.arange(len(spare))]
        word = np.array(found, np.int64)
        word[list(special)] = len(codes) + np.arange(len(special))
        length = np.diff(at)[word]
        ends = np.r_[0, np.cumsum(length)]
        inside = np.arange(int(ends[-1])) - np.repeat(ends[:-1], length)
        return ids[inside + np.repeat(at[word], length)], ends[np.array(counts)]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids: their names, word-end marks included, joined by one space."""
        return " ".join(map(self.names.__getitem__, ids))


def default_vocabulary() -> str:
    """Path of the word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _shared(docs: DataFrame, vocabulary: str | None):
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def tokenize(docs: DataFrame, vocabulary: str | None = None, text_column: str = "text",
             keep: Iterable[str] | None = None, decoded: bool = True) -> DataFrame:
    """Encode every text, and decode its ids again.

    Adds ``ids`` (binary: little-endian unsigned 32-bit token ids, the layout that training loaders map
    into memory) and, unless switched off, ``decoded`` to the columns in ``keep`` (all by default).
    Null text counts as empty and has no ids.  ``vocabulary`` is the path of a tokenizer JSON file on the
    driver.  Letters and digits are those of Unicode 16.
    """
    definition = _shared(docs, vocabulary)

    def compute():
        bpe = WordBpe(definition.value)

        def tokens(text: pa.Array) -> list[pa.Array]:
            ids, at = bpe.encode(text.to_pylist())
            packed = pa.BinaryArray.from_buffers(
                pa.binary(), len(text), [None, pa.py_buffer((at * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            back = (bpe.decode(ids[a:b].tolist()) for a, b in zip(at, at[1:]))
            return [packed, pa.array(back, pa.string())] if decoded else [packed]

        return tokens

    results = [StructField("ids", BinaryType()), StructField("decoded", StringType())]
    return words.with_results(docs, text_column, keep, results if decoded else results[:1], compute, SLICE_BYTES)


def decode(tokens: DataFrame, vocabulary: str | None = None, ids_column: str = "ids") -> DataFrame:
    """``tokens`` with the column ``decoded``, the text of its packed ids; null ids give an empty text."""
    definition = _shared(tokens, vocabulary)

    def emit(batches):
        bpe = WordBpe(definition.value)
        for batch in batches:
            text = [bpe.decode(np.frombuffer(x or b"", "<u4").tolist()) for x in batch.column(ids_column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(text, pa.string())], [*batch.schema.names, "decoded"])

    return tokens.mapInArrow(emit, tokens.drop("decoded").withColumn("decoded", F.lit("")).schema)

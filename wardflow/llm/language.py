"""Language identification by unigram pieces, summed over all segmentations.

A word can be cut into pieces of a published vocabulary in many ways.  Each language
gives every piece a probability, and the probability of a word is the sum over all its
segmentations, computed by a forward pass.  Piece probabilities are learned by
expectation-maximisation on a bounded sample of labelled documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from wardflow.llm import words

#: Labelled documents for each language to learn from, and the characters taken of each.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 500, 20_000
#: Longer words are scored in parts of this length, so that no probability underflows.
LONGEST_WORD = 40
ROUNDS = 3
SLICE_BYTES = 1 << 22
UNKNOWN = "und"
_START = 0x2581  # stands before each word in the vocabulary


def default_vocabulary() -> str:
    """Path of the piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(path: str) -> list[str]:
    """Lower-case pieces of letters, with or without the word-start mark, of a sentencepiece vocabulary."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    start = chr(_START)
    return sorted(p for p in pieces if p == start or p.removeprefix(start).isalpha())


_tables: list[np.ndarray] = []


def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Which code points are letters, and a random number for each; built once a process."""
    if not _tables:
        _tables[:] = [np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000),
                      words.mix(np.arange(7, 0x110007, dtype=np.uint64))]
    return _tables[0], _tables[1]


@dataclass
class Words:
    """Distinct words of some texts, longest first: code points behind a start mark each."""

    chars: np.ndarray
    begin: np.ndarray
    length: np.ndarray
    #: For every word of the texts, its number here and its text.
    word: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> Words:
        letter, value = _letters()
        lower = [(t or "").lower() for t in texts]
        data = np.frombuffer("\n".join(lower).encode("utf-32-le", "replace"), np.uint32)
        solid = np.r_[False, letter[data], False]
        edge = np.flatnonzero(solid[1:] != solid[:-1])
        starts, ends = edge[::2], edge[1::2]
        parts = np.maximum(-(-(ends - starts) // LONGEST_WORD), 1)
        if len(parts) and parts.max() > 1:
            nth = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
            starts = np.repeat(starts, parts) + nth * LONGEST_WORD
            ends = np.minimum(starts + LONGEST_WORD, np.repeat(ends, parts))
        hashes = words.word_hashes(data, starts, ends, value)
        _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        length = (ends - starts)[first]
        order = np.argsort(-length, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        first, length = first[order], length[order] + 1
        begin = np.cumsum(length) - length
        inside = np.arange(int(length.sum())) - np.repeat(begin, length)
        chars = np.where(inside == 0, _START, data[np.minimum(inside - 1 + np.repeat(starts[first], length), len(data) - 1)]) if len(first) else np.zeros(0, np.int64)
        rows = np.cumsum(np.fromiter((len(t) + 1 for t in lower), np.int64, len(lower)))
        return cls(chars, begin, length, place[word], np.searchsorted(rows, starts, side="right"))


class PieceModel:
    """Piece probabilities by language.  The last piece stands for unknown single characters."""

    def __init__(self, pieces: list[str], languages: list[str]):
        self.languages = languages
        self.longest = max(map(len, pieces))
        value = _letters()[1]
        flat = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(p) for p in pieces])
        hashes = words.word_hashes(flat, ends - [len(p) for p in pieces], ends, value)
        self.set = words.HashSet(hashes, 18)
        self.chance = np.full((len(self.set.keys) + 2, len(languages)), 1.0 / len(pieces))
        self.chance[-2], self.chance[-1] = 1e-7, 0.0

    def lattice(self, found: Words) -> np.ndarray:
        """For every character and length, the piece that ends there (or the last row of ``chance``)."""
        none, unknown = len(self.chance) - 1, len(self.chance) - 2
        value = _letters()[1]
        ends_at = np.full((self.longest, len(found.chars)), none, np.int32)
        inside = np.arange(len(found.chars)) - np.repeat(found.begin, found.length)
        ends_at[0] = unknown
        last, sums = np.arange(len(found.chars)), np.zeros(len(found.chars), np.uint64)
        for size in range(1, self.longest + 1):
            # Each piece is the one before it with another character in front.
            longer = inside[last] >= size - 1
            last, sums = last[longer], sums[longer]
            sums = (sums + value[found.chars[last - size + 1]]) * words._BASE
            at, piece = self.set.find(words.mix(sums + np.uint64(size)))
            ends_at[size - 1, last[at]] = piece
        return ends_at

    def forward(self, found: Words, ends_at: np.ndarray) -> np.ndarray:
        """Per character and language, the summed probability of all segmentations up to it (inclusive)."""
        total = np.zeros((len(found.chars), len(self.languages)))
        fewer = -found.length
        for j in range(int(found.length.max(initial=0))):
            at = found.begin[: np.searchsorted(fewer, -j)] + j
            sums = np.zeros((len(at), len(self.languages)))
            for size in range(1, min(j + 1, len(ends_at)) + 1):
                piece = ends_at[size - 1, at]
                some = np.flatnonzero(piece != len(self.chance) - 1)
                chance = self.chance[piece[some]]
                sums[some] += chance if size == j + 1 else chance * total[at[some] - size]
            total[at] = sums
        return total

    def learn(self, texts: dict[str, list[str]]) -> None:
        """Expectation-maximisation, language by language."""
        for k, language in enumerate(self.languages):
            found = Words.of(texts[language])
            if not len(found.word):
                continue
            ends_at, count = self.lattice(found), np.bincount(found.word, minlength=len(found.begin))
            last, fewer = found.begin + found.length - 1, -found.length
            for _ in range(ROUNDS):
                own = PieceModel.__new__(PieceModel)
                own.languages, own.chance = [language], self.chance[:, [k]]
                before = own.forward(found, ends_at)[:, 0]
                # Backward: the share of each word's probability that passes through a character's end.
                share = np.zeros(len(found.chars))
                share[last] = count
                expected = np.zeros(len(self.chance))
                for j in range(int(found.length.max()) - 1, -1, -1):
                    at = found.begin[: np.searchsorted(fewer, -j)] + j
                    for size in range(1, min(j + 1, len(ends_at)) + 1):
                        some = at[ends_at[size - 1, at] != len(self.chance) - 1]
                        piece = ends_at[size - 1, some]
                        flow = share[some] * self.chance[piece, k] * (1.0 if size == j + 1 else before[some - size]) / before[some]
                        np.add.at(expected, piece, flow)
                        if size <= j:
                            share[some - size] += flow
                known = expected[:-2] + 0.01
                self.chance[:-2, k] = known / known.sum()

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Best language of each text and its posterior probability; ``und`` and 0 without letters."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        found = Words.of(texts)
        logs = np.log(self.forward(found, self.lattice(found))[found.begin + found.length - 1])
        score = np.stack([np.bincount(found.text, logs[found.word, k], len(texts)) for k in range(len(self.languages))], axis=1)
        best = score.argmax(axis=1)
        chance = 1 / np.exp(score - score.max(axis=1, keepdims=True)).sum(axis=1)
        some = np.bincount(found.text, minlength=len(texts)) > 0
        return [self.languages[b] if s else UNKNOWN for b, s in zip(best.tolist(), some.tolist())], np.where(some, chance, 0.0)


def fit(labelled: DataFrame, vocabulary: str | None = None, documents: int = SAMPLE_DOCUMENTS) -> PieceModel:
    """Learn from the columns ``doc_id``, ``text`` and ``lang``; rows with a null are skipped.

    The first SAMPLE_CHARACTERS characters of about ``documents`` texts are taken for each language,
    chosen by a hash of their id, so the sample does not depend on the order of the rows.
    """
    rows = labelled.where("doc_id is not null and lang is not null and length(text) > 0")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    model = PieceModel(read_pieces(vocabulary or default_vocabulary()), sorted(counts))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, documents / n))) if counts else F.lit(None)
    texts: dict[str, list[str]] = {lang: [] for lang in counts}
    for row in rows.where(draw < share[F.col("lang")]).select("lang", F.substring("text", 1, SAMPLE_CHARACTERS).alias("text")).toLocalIterator() if counts else ():
        texts[row.lang].append(row.text)
    model.learn(texts)
    return model


def identify(docs: DataFrame, model: PieceModel, text_column: str = "text", keep: Iterable[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to the columns in ``keep`` (all by default).

    A null text or one without letters is ``und`` with score 0, as is every text if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(text: pa.Array) -> list[pa.Array]:
        best, score = shared.value.predict(text.to_pylist())
        return [pa.array(best, pa.string()), pa.array(score, pa.float64())]

    results = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return words.with_results(docs, text_column, keep, results, lambda: predict, SLICE_BYTES)

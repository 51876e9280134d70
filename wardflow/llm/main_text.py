"""The main text of web pages, chosen by a linear-chain conditional random field.

A page is cut into leaf blocks: stretches of text between block-level tags.  Each block
has features of the elements around it (tag names, words of class, id and role) and of
its own text.  The field labels the whole sequence as article or surroundings; it is
trained on labelled pages by gradient ascent on the conditional likelihood and decoded
by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.page_samples import sample_pages

# Tags that stay inside a line of text; any other tag parts blocks.
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q ruby rb rp rt s samp
small span strike strong sub sup time tt u var wbr
math maction annotation annotation-xml menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts
mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics""".split())
# Elements without content or end tag.
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup, and is no text of the page either.
_RAW = frozenset("script style noscript template textarea title iframe noembed noframes svg select".split())
# An opening tag ends an open element of these kinds.
_ENDS = {tag: frozenset(tag.split()) for tag in ("p", "li", "option", "tr")} | {
    "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")), "td": frozenset(("td", "th")), "th": frozenset(("td", "th"))}
# An open paragraph ends where one of these begins.
_END_PARAGRAPH = frozenset("""address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4
h5 h6 header hr main menu nav ol p pre section table ul""".split())

_TAG = re.compile(r"""<(?:!--(?:>|->|.*?(?:--!?>|\Z))|([/!?]?)([a-zA-Z][^\s/>]*)?((?:[^>"'=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|["'=])*+)(?:>|\Z))""", re.S)
_TAG_BEGIN = re.compile(r"<(?=[a-zA-Z/!?])")
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

Block = tuple[str, tuple[str, ...], float]  # text, features of the elements around it, share of it in links


@lru_cache(maxsize=10_000)
def _element(tag: str, attributes: str) -> tuple[str, ...]:
    names = " ".join("".join(m) for m in _NAMES.findall(attributes))
    return (f"<{tag}>", *sorted({f".{w.lower()}" for w in _PARTS.findall(names)}))


def blocks(html: str, known: Container[str] | None = None) -> list[Block]:
    """Leaf blocks of a page in order, character references decoded and white space made single blanks.

    With ``known``, features of elements that are not in it are left out; then the time needed grows with
    the length of the page alone, however deep its elements lie in each other.
    """
    out: list[Block] = []
    # Open elements, each with the features of the whole path to it, and the names of the last element that has any.
    stack: list[tuple[str, dict[str, None], tuple[str, ...]]] = []
    unclosed: Counter[str] = Counter()
    text: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked, in_link
        if text:
            line = " ".join("".join(text).split())
            if line:
                tag, around, near = stack[-1] if stack else ("", {}, ())
                out.append((line, (*around, *near, f"in<{tag}>" if tag else "in"), min(1.0, linked / len(line))))
            text.clear()
        linked, in_link = 0, False

    def enter(tag: str, attributes: str) -> None:
        _, around, near = stack[-1] if stack else ("", {}, ())
        own = _element(tag, attributes)
        more = [f for f in own if f not in around and (known is None or f in known)]
        if len(own) > 1:
            near = tuple(f"in{f}" for f in own[1:] if known is None or f"in{f}" in known)
        stack.append((tag, around | dict.fromkeys(more) if more else around, near))
        unclosed[tag] += 1

    def leave() -> str:
        tag = stack.pop()[0]
        unclosed[tag] -= 1
        return tag

    while True:
        mark = _next_tag(html, at)
        piece = html[at : mark.start() if mark else len(html)]
        if piece:
            piece = unescape(piece)
            text.append(piece)
            linked += len(piece) * in_link
        if mark is None:
            close()
            return out
        at = mark.end()
        if mark[2] is None or mark[1] in ("!", "?"):
            continue
        tag = mark[2].lower()
        if tag in _INLINE:
            if tag == "a":
                in_link = not mark[1]
            continue
        if tag == "br":
            text.append(" ")
            continue
        if tag in _RAW:
            if not mark[1]:
                end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        close()
        if tag == "xmp" and not mark[1]:
            # Preformatted text: tags and character references in it stand for themselves.
            end = re.compile(r"</xmp(?=[\s/>])[^>]*>?", re.I).search(html, at)
            text.append(html[at : end.start() if end else len(html)])
            enter(tag, mark[3])
            close()
            leave()
            at = end.end() if end else len(html)
            continue
        if mark[1]:
            while unclosed[tag] and leave() != tag:
                pass
        elif tag not in _EMPTY:
            if stack and (stack[-1][0] in _ENDS.get(tag, ()) or stack[-1][0] == "p" and tag in _END_PARAGRAPH):
                leave()
            enter(tag, mark[3])


def _next_tag(html: str, at: int):
    """The next tag or comment; a lone less-than sign is text."""
    begin = _TAG_BEGIN.search(html, at)
    return _TAG.match(html, begin.start()) if begin else None


def _own(text: str, links: float) -> tuple[str, ...]:
    """Features of a block's own text."""
    size = min(len(text).bit_length(), 10)
    return ("any", f"size{size}", f"links{int(links * 3.99)}", "sentence" if text[-1] in ".!?…\"”»。" else "open",
            *(["sign"] if text[0] in "©®™|" or "©" in text else []))


class Field:
    """A two-label chain: 1 is the article, 0 its surroundings."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.step = np.zeros((2, 2))

    def fit(self, pages: Iterable[tuple[str, set[str]]], rounds: int = 150, decay: float = 0.0001) -> Field:
        """Learn from pages and the texts of their article blocks."""
        cut = [[(self.features(b), b[0] in article) for b in blocks(html)] for html, article in pages]
        cut = [page for page in cut if page]
        names = {f: k for k, f in enumerate(sorted({f for page in cut for found, _ in page for f in found}))}
        longest = max(map(len, cut))
        rows = np.zeros((sum(map(len, cut)), len(names)), np.float32)
        label, real = np.zeros((len(cut), longest), int), np.zeros((len(cut), longest), bool)
        for k, (p, t, found, article) in enumerate((p, t, *block) for p, page in enumerate(cut) for t, block in enumerate(page)):
            rows[k, [names[f] for f in found]] = 1
            label[p, t], real[p, t] = article, True
        weight, speed = np.zeros(len(names)), np.zeros(len(names))
        both = real[:, 1:]
        seen = np.zeros((2, 2))
        np.add.at(seen, (label[:, :-1][both], label[:, 1:][both]), 1)
        pace = np.zeros((2, 2))
        for _ in range(rounds):
            score = np.zeros((*real.shape, 2))
            score[real, 1] = rows @ weight.astype(np.float32)
            chance, moves = self._marginals(score, real)
            slope = (label - chance)[real].astype(np.float32) @ rows - decay * weight * len(cut)
            speed += slope**2
            weight += 0.8 * slope / np.sqrt(speed + 1e-9)
            slope = seen - moves - decay * self.step * len(cut)
            pace += slope**2
            self.step = self.step + 0.3 * slope / np.sqrt(pace + 1e-9)
        self.weights = {f: float(weight[k]) for f, k in names.items()}
        return self

    def _marginals(self, score: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of label 1 at every place, and expected moves between labels."""
        ahead, back = score.copy(), np.zeros_like(score)
        for t in range(1, score.shape[1]):
            come = np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.step, axis=1)
            ahead[:, t] = np.where(real[:, t, None], come + score[:, t], ahead[:, t - 1])
            back_t = score.shape[1] - t
            go = np.logaddexp.reduce(self.step + (score[:, back_t] + back[:, back_t])[:, None, :], axis=2)
            back[:, back_t - 1] = np.where(real[:, back_t, None], go, 0.0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        chance = np.exp(ahead[..., 1] + back[..., 1] - total[:, None])
        pair = ahead[:, :-1, :, None] + self.step + (score[:, 1:] + back[:, 1:])[:, :, None, :] - total[:, None, None, None]
        return chance, np.exp(pair[real[:, 1:]]).sum(axis=0)

    @staticmethod
    def features(block: Block) -> tuple[str, ...]:
        text, around, links = block
        return (*around, *_own(text, links))

    def decode(self, page: list[Block]) -> list[bool]:
        """The most likely labels of a page's blocks."""
        weigh = self.weights.get
        (stay0, to1), (to0, stay1) = self.step.tolist()
        zero, one, choices = 0.0, 0.0, []
        for k, block in enumerate(page):
            own = sum(weigh(f, 0.0) for f in self.features(block))
            if k:
                from0, from1 = one + to0 > zero + stay0, one + stay1 > zero + to1
                choices.append((from0, from1))
                zero, one = max(zero + stay0, one + to0), max(zero + to1, one + stay1)
            one += own
        labels = [one > zero] if page else []
        for choice in reversed(choices):
            labels.append(choice[labels[-1]])
        return labels[::-1]

    def extract(self, html: str | None) -> str:
        """Article blocks of a page, one a line."""
        page = blocks(html or "", self.weights)
        return "\n".join(block[0] for block, article in zip(page, self.decode(page)) if article)


def extract_main_text(pages: DataFrame, field: Field | None = None, html_column: str = "html") -> DataFrame:
    """``pages`` without the html column and with ``text``, the main text (empty if there is none).

    Null html counts as empty; an existing column ``text`` is replaced.  Without a trained ``field``,
    one is trained on the labelled sample pages of this package.
    """
    shared = pages.sparkSession.sparkContext.broadcast(field or Field().fit(sample_pages()))
    rest = [c for c in pages.columns if c not in (html_column, "text")]
    kept = pages.select(*rest, F.col(html_column).alias("_html"))

    def emit(batches):
        for batch in batches:
            text = [shared.value.extract(html) for html in batch.column("_html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(text, pa.string())], [*rest, "text"])

    return kept.mapInArrow(emit, kept.select(*rest, F.lit("").alias("text")).schema)

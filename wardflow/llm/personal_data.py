"""Personal data in text, also where it is disguised.

Four kinds are found as they stand: e-mail addresses, IPv4 addresses, payment card
numbers and international phone numbers.  Texts that hold lookalike letters, spelled
digits or "at" and "dot" in words are then rewritten by a transducer that keeps, for
every rewritten piece, the span it came from; what is found in the rewritten text is
mapped back to the characters of the source.

An address is taken as spoken only with a known top-level domain behind its "dot".  A spoken "at"
before an open domain is left alone: "available at mail.org" is prose far more often than an address.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from wardflow.llm import words

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, index in KINDS, end

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile(r"[0-9]")
# Runs of digits are taken whole: a match never starts or stops inside one.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

# Cyrillic and Greek letters that look like Latin ones.
_LOOKALIKES = dict(zip(
    "АВЕКМНОРСТУХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονι",
    "ABEKMHOPCTYXaeopcyxijsdqwABEZHIKMNOPTYXovi",
))
_SIGNS = {"＠": "@", "﹫": "@", "．": ".", "。": ".", "․": ".", "＋": "+", "‐": "-", "‑": "-", "–": "-", "−": "-"}
# Characters without width, put into addresses to part them.
_INVISIBLE = frozenset("\u00ad\u200b\u200c\u200d\u2060\ufeff")
# Names of the digits 0 to 9 in English, German, French and Spanish.
_DIGITS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_SPELLED = {name: str(k) for names in _DIGITS for k, name in enumerate(names.split())}
_NAME = "(?:" + "|".join(sorted(_SPELLED, key=len, reverse=True)) + ")"
_SPELLED_DIGIT = re.compile(_NAME, re.I)
_ANY_DIGIT = re.compile(rf"{_NAME}|\d", re.I)
# Digits and names of digits in a row.
_RUN = re.compile(rf"(?<!\w)(?:(?:plus|\+)[\s(-]*)?(?:{_NAME}|\d++)(?:[\s,.()-]++(?:{_NAME}|\d++))+(?!\w)", re.I)
#: Least digits of a run with names that is read as a number.
SHORTEST_NUMBER = 7
_BRACKETED = re.compile(r"(?:(?<!\s)\s++)?[(\[{<]\s*(at|dot|[@.])\s*[)\]}>]\s*", re.I)
# Names of at most nine parts, so that a long row of "dot" is not read again from each of its words.
_SPOKEN = re.compile(
    r"(?<![\w.%+-])([A-Za-z0-9_%+-]++(?:(?:\.| dot )[A-Za-z0-9_%+-]++){0,8}) at [A-Za-z0-9-]++(?:(?:\.| dot )[A-Za-z0-9-]++){0,7} dot ([A-Za-z]{2,})(?![\w-])",
    re.I)
_SPOKEN_DOMAIN = re.compile(r"(?<=[\w%+-]@)([A-Za-z0-9-]++)(?:(?:\.| dot )[A-Za-z0-9-]++){0,7} dot ([A-Za-z]{2,})(?![\w-])", re.I)
# Top-level domains besides those of countries, which have two letters.
_TOP_LEVEL = frozenset("app biz cloud com dev edu gov info int mil name net online org pro shop site tech xyz".split())
# Words that often stand before "at" in prose and are no mailbox.
_BEFORE_AT = frozenset("""am appear appeared are arrive arrived arrives available be been begins ended ends found happened her here
him hosted is it laughed live lives look looked looking looks me meet meeting met not online or out stay stayed them there up us
visit was were work worked works""".split())
_HINTS = re.compile(r"[(\[{<]\s*(?:at|dot|[@.])\s*[)\]}>]| dot ", re.I)


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str):
    """Leftmost, non-overlapping addresses, found outwards from each at-sign in linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def plain_spans(text: str) -> list[Span]:
    """Personal data written openly, ordered by start and kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                      if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def _plain_letter(c: str) -> str:
    """The ASCII character that another character imitates, nothing for one without width, or the character itself."""
    if c in _INVISIBLE:
        return ""
    if c in _LOOKALIKES or c in _SIGNS:
        return _LOOKALIKES.get(c) or _SIGNS[c]
    if "！" <= c <= "～":
        return chr(ord(c) - 0xFEE0)
    digit = unicodedata.decimal(c, None)
    if digit is not None:
        return str(digit)
    # Letters that differ from plain ones in their font alone, as in formulas.
    font, _, code = unicodedata.decomposition(c).partition(" ")
    return chr(int(code, 16)) if font == "<font>" and code < "0080" and len(code) == 4 else c


def _spoken(text: str):
    """Pieces of addresses that are spelled out as they are spoken: start, end and sign."""
    for m in (*_SPOKEN.finditer(text), *_SPOKEN_DOMAIN.finditer(text)):
        top = m[2]
        known = (top.islower() or top.isupper()) and (len(top) == 2 or top.lower() in _TOP_LEVEL)
        if known and m[1].lower() not in _BEFORE_AT:
            for k in re.finditer(" at | dot ", m[0], re.I):
                yield m.start() + k.start(), m.start() + k.end(), "@" if k[0].lower() == " at " else "."


def _numbers(text: str):
    """Numbers spelled out in whole or in part: start, end and digits, behind a plus if there is one."""
    for m in _RUN.finditer(text):
        if _SPELLED_DIGIT.search(m[0]):
            digits = "".join(_SPELLED.get(d.lower()) or str(unicodedata.decimal(d)) for d in _ANY_DIGIT.findall(m[0]))
            if len(digits) >= SHORTEST_NUMBER:
                yield m.start(), m.end(), "+" * (m[0][0] in "+pP") + digits


def _rewrites(text: str) -> list[tuple[int, int, str]]:
    """Disguised pieces in order: start, end and plain form.  Pieces do not overlap."""
    found = []
    if not text.isascii():
        found += [(k, k + 1, _plain_letter(c)) for k, c in enumerate(text) if c > "\x7f" and _plain_letter(c) != c]
    found += _numbers(text)
    if _HINTS.search(text):
        found += [(m.start(), m.end(), "@" if m[1].lower() in ("at", "@") else ".") for m in _BRACKETED.finditer(text)]
        found += _spoken(text)
    clear, end = [], 0
    for piece in sorted(found, key=lambda piece: (piece[0], -piece[1])):
        if piece[0] >= end:
            clear.append(piece)
            end = piece[1]
    return clear


def _overlaps(start: int, end: int, starts: list[int], ends: list[int]) -> bool:
    """Whether a span shares a character with one of the separate spans that ``starts`` and ``ends`` list in order."""
    k = bisect_left(starts, end) - 1
    return k >= 0 and ends[k] > start


def hidden_spans(text: str) -> list[Span]:
    """Personal data that shows only once disguises are undone, as spans of the source text."""
    pieces = _rewrites(text)
    if not pieces:
        return []
    out, begins, sources, numbers, done, length = [], [], [], [], 0, 0
    for start, end, plain in pieces:
        for a, b, part, copied in ((done, start, text[done:start], True), (start, end, plain, False)):
            if part:
                begins.append(length)
                sources.append((a, b, copied))
                out.append(part)
                # A number without a country prefix is taken for a phone number if several of its digits are spelled
                # out; a single name beside a year or an amount says little.
                if not copied and part.isdigit() and 10 <= len(part) <= 13 and len(_SPELLED_DIGIT.findall(text, a, b)) > 2:
                    numbers.append((length, 3, length + len(part)))
                length += len(part)
        done = end
    begins.append(length)
    sources.append((done, len(text), True))
    out.append(text[done:])
    rewritten = "".join(out)

    def source(at: int, end: bool) -> int:
        k = bisect_right(begins, at - end) - 1
        a, b, copied = sources[k]
        return a + at - begins[k] if copied else (b if end else a)

    starts, ends = [p[0] for p in pieces], [p[1] for p in pieces]
    spans = {(source(a, False), kind, source(b, True)) for a, kind, b in plain_spans(rewritten) + numbers}
    return sorted(s for s in spans if _overlaps(s[0], s[2], starts, ends))


def _is_disguised(text: str) -> bool:
    """Cheap test that every text with a disguise passes."""
    return not text.isascii() and _FOREIGN.search(text) is not None or _HINTS.search(text) is not None or any(True for _ in _numbers(text))


# Every character that is rewritten, among them the decimal digits of all scripts.  Those of 16 bits have a class of their
# own: it is looked up in a table, while a class with longer ones is read range by range for every character of a text.
_REWRITTEN = [c for c in map(chr, range(0x80, 0x110000)) if _plain_letter(c) != c]
_FOREIGN = re.compile("[{}]|(?=[\U00010000-\U0010ffff])[{}]".format(
    "".join(c for c in _REWRITTEN if c <= "\uffff"), "".join(c for c in _REWRITTEN if c > "\uffff")))


def personal_data(text: str) -> tuple[list[Span], list[Span]]:
    """Openly written spans, and all spans: those plus disguised ones that do not overlap one of the same kind."""
    plain = plain_spans(text)
    if not _is_disguised(text):
        return plain, plain
    known = [([p[0] for p in plain if p[1] == kind], [p[2] for p in plain if p[1] == kind]) for kind in range(len(KINDS))]
    more = [s for s in hidden_spans(text) if not _overlaps(s[0], s[2], *known[s[1]])]
    return plain, sorted(plain + more)


def _text_of(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans give one mark."""
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def find_personal_data(docs: DataFrame, text_column: str = "text", keep: Iterable[str] | None = None) -> DataFrame:
    """Add ``plain``, ``spans`` and ``masked`` to the columns in ``keep`` (all by default).

    ``plain`` has the openly written data and ``spans`` all of it, as ``kind:start:end`` in code points (end
    exclusive), ordered by start and kind and joined by commas; ``masked`` is the text without the data.
    Null text counts as empty and stays null in ``masked``.
    """

    def find(text: pa.Array) -> list[pa.Array]:
        rows = []
        for value in text.to_pylist():
            plain, every = personal_data(value or "")
            rows.append((_text_of(plain), _text_of(every), masked(value, every) if value else value))
        return [pa.array(column, pa.string()) for column in zip(*rows)]

    results = [StructField(name, StringType()) for name in ("plain", "spans", "masked")]
    return words.with_results(docs, text_column, keep, results, lambda: find)

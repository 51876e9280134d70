"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wardflow.llm import (archives, bpe, decontaminate, language, licenses, main_text, near_duplicates,
                          personal_data, quality, repeats)
from wardflow.llm.page_samples import sample_pages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id long, hash string, ids string, lang_pred string"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeéöß", k=draw.randint(2, 7))) for _ in range(n)]


def frame(spark, texts, ids=None):
    """Documents with columns whose names operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, 7, "x", None, "y") for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    """Null, empty, blank, one word, exact and near copies, a shared passage, a very long text."""
    base, passage, long = prose(1, 120), prose(2, 60), prose(3, 30_000)
    near = [*base]
    near[50] = "changed"
    return [None, "", " \n\t ", "one", "one", " ".join(base), "  ".join(base), " ".join(near),
            " ".join(prose(4, 40) + passage + prose(5, 40)), " ".join(prose(6, 300) + passage), " ".join(long),
            "same same same same same same same same same same same same same same same"]


def test_repeats_match_brute_force(spark, odd_texts):
    docs = frame(spark, odd_texts)
    got = {r.doc_id: r for r in repeats.remove_repeats(docs.union(docs.limit(3))).collect()}
    first: dict[tuple, int] = {}
    for i, text in enumerate(odd_texts):
        found = WORD.findall(text or "")
        windows = [tuple(found[k : k + 13]) for k in range(len(found) - 12)]
        hit = [any(first.get(windows[j], i) < i for j in range(max(0, k - 12), min(k + 1, len(windows)))) for k in range(len(found))]
        for w in windows:
            first.setdefault(w, i)
        kept = " ".join(w for w, h in zip(found, hit) if not h)
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(found), sum(hit), kept)
    assert got[6].text == "" and got[9].n_removed == 60


def test_repeats_without_ids_or_rows(spark):
    text = " ".join(prose(1, 30))
    kept = repeats.remove_repeats(frame(spark, [text, text], [None, 4])).collect()
    assert [r.n_removed for r in kept] == [0, 0]
    assert repeats.remove_repeats(frame(spark, [])).count() == 0


def test_near_duplicates_on_odd_rows(spark, odd_texts):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(frame(spark, odd_texts)).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 5, 7: 5, 8: 8, 9: 9, 10: 10, 11: 11}
    assert near_duplicates.near_duplicates(frame(spark, [])).count() == 0


def test_near_duplicates_lose_no_link(spark):
    """A chain of texts in which only neighbours are similar enough, and many copies near the threshold."""
    draw, base, texts = random.Random(8), prose(9, 200), []
    for _ in range(70):
        copy = [*base]
        for _ in range(draw.randint(1, 7)):
            copy[draw.randrange(200)] = prose(draw.random(), 1)[0] + "x"
        texts.append(" ".join(copy))
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(frame(spark, texts)).collect()}
    bags = [Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4)) for w in map(str.split, texts)]
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(texts)):
        for b in range(a):
            shared = (bags[a] & bags[b]).total()
            if shared / (bags[a].total() + bags[b].total() - shared) >= 0.8:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    assert got == {k: find(k) for k in range(len(texts))}


def test_signatures_estimate_weighted_similarity():
    ids = np.arange(1, 201, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    weights = np.r_[np.full(100, 3), np.full(100, 1)], np.r_[np.full(100, 1), np.full(100, 5)]
    values = near_duplicates.signatures(np.r_[ids, ids], np.repeat([0, 1], 200), np.concatenate(weights), 2, 4096)
    true = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    assert abs((values[0] == values[1]).mean() - true) < 0.03


def test_tokens_equal_the_reference_library(spark, odd_texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    texts = [*odd_texts, "It's WE'LL aaaaaaaaa aaaa", "a<|endoftext|>b<|startoftext|>", "ΟΔΟΣ é 가 🙂  x"]
    for row in bpe.decode(bpe.tokenize(frame(spark, texts)).withColumnRenamed("decoded", "first")).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == row.first == library.decode(ids, skip_special_tokens=False)


def test_language_of_held_out_texts(spark):
    """Texts made of typical words of two languages."""
    typical = {"en": "the of and to with house thing water which there".split(), "de": "der die und nicht haus wasser schön über welche".split()}
    draw = random.Random(2)
    rows = [(k, " ".join(draw.choices(typical[lang], k=30)), lang) for k in range(80) for lang in typical]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !!", None)], "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 60"))
    got = language.identify(docs.where("doc_id >= 60"), model).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in got if r.doc_id < 900)
    assert {(r.lang_pred, r.score) for r in got if r.doc_id >= 900} == {("und", 0.0)}
    assert language.identify(docs, language.fit(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_language_of_long_texts_only(spark):
    long, short = "der die und nicht haus wasser " * 1000, "the of and to with house thing "
    docs = spark.createDataFrame([(1, long, "de"), (2, long, "de"), (3, short, "en"), (4, short, "en")], "doc_id long, text string, lang string")
    model = language.fit(docs)
    assert model.languages == ["de", "en"] and model.predict(["das haus und die nicht"])[0] == ["de"]


def test_long_pieces_count():
    assert max(map(len, language.read_pieces(language.default_vocabulary()))) > 8
    model = language.PieceModel(["▁", "abcdefghijkl"], ["x"])
    found = language.Words.of(["abcdefghijkl"])
    assert model.forward(found, model.lattice(found))[-1, 0] == pytest.approx(0.5**2)


def test_forward_sums_all_segmentations():
    model = language.PieceModel(["▁", "a", "b", "ab", "▁a"], ["x"])
    found = language.Words.of(["ab"])
    total = model.forward(found, model.lattice(found))[found.begin + found.length - 1]
    assert total[0, 0] == pytest.approx(0.2**3 + 2 * 0.2**2)  # _|a|b, _a|b and _|ab


def test_personal_data_plain_and_disguised():
    """Invented addresses and numbers."""
    text = "Mail a.b@x.org, call +1 (555) 123-4567, from 10.0.0.1 not 10.0.0.999; card 4111 1111 1111 1111."
    plain, every = personal_data.personal_data(text)
    assert [(personal_data.KINDS[k], text[a:b]) for a, k, b in plain] == [
        ("email", "a.b@x.org"), ("phone", "+1 (555) 123-4567"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111")]
    assert every == plain
    for hidden, kind in (("jane (at) mail [dot] org", 0), ("jane at mail dot org", 0), ("jаne@mаil.org", 0),
                         ("plus one five five five one two three four five six seven", 3)):
        plain, every = personal_data.personal_data(f"Write: {hidden} now")
        assert (7, kind, 7 + len(hidden)) in every, hidden
    assert personal_data.personal_data("a" * 200_000 + "9" * 200_000)[1] == []


def test_quality_statistics_match_brute_force(spark, odd_texts):
    texts = [*odd_texts, "a b c a b c\n\nx\nx\n# $ x", " ".join(prose(1, 60))]
    docs = frame(spark, texts).select("doc_id", "text")
    ratios = quality.likelihood_ratios(docs, docs.where("doc_id = 5"))
    for row in quality.quality(docs, ratios).collect():
        text = texts[row.doc_id] or ""
        found, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        triples = list(zip(found, found[1:], found[2:]))
        count, hit = Counter(triples), set()
        for k, triple in enumerate(triples):
            hit |= {k, k + 1, k + 2} if count[triple] > 1 else set()
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(hit))
        assert row.base_failed == (len(found) < 50 or 2 * len(hit) > len(found))
    assert set(quality.likelihood_ratios(docs, docs.limit(0))) == {0.0}


def test_benchmark_passages_survive_edits(spark):
    item = " ".join(prose(21, 45))
    words = " ".join(prose(22, 80))
    edited = re.sub("[a-z]", lambda letter: letter[0].upper(), item).replace(" ", "\n ", 3)
    edited = edited[:20] + "?" + edited[21:]
    docs = frame(spark, [f"{words} {item} {words}", edited, words, None, item[:30], ""])
    bench = spark.createDataFrame([(5, item), (6, None), (None, item), (7, "short")], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.find_passages(docs, bench).collect()}
    assert set(got) == {0, 1} and (got[0].start, got[0].end) == (len(words) + 1, len(words) + 1 + len(item))


def test_every_quote_of_a_benchmark_text():
    item, around = " ".join(prose(23, 80)), " ".join(prose(24, 30))
    pieces = decontaminate.Pieces.of([5], [item])
    quotes = [f"{around} {item[k : k + 75]} {around}" for k in range(len(item) - 74)]
    assert {found[0] for found in decontaminate._matches(pieces, pa.array(quotes))} == set(range(len(quotes)))
    eight = [word * 2 for word in re.findall("....", "".join(prose(25, 20)))[:11]]
    pieces = decontaminate.Pieces.of([5], [" ".join(eight)])
    replaced = [" ".join([around, *eight[:k], "zyxwvuts", *eight[k + 1 :], around]) for k in range(11)]
    assert {found[0] for found in decontaminate._matches(pieces, pa.array([*replaced, around]))} == set(range(11))


def test_licences_by_patience_alignment(spark):
    assert licenses.align([1, 2, 9, 3, 4, 4], [1, 2, 3, 8, 4, 4]) == [(0, 0), (1, 1), (3, 2), (4, 4), (5, 5)]
    apache = next(t for n, t in licenses.NOTICES if n == "Apache-2.0" and len(t) > 100)
    text = " ".join(prose(1, 50)) + " " + apache.replace("WARRANTIES", "promises").lower()
    got = licenses.find_licenses(frame(spark, [text, None, "", "the license of a driver", "licensed under CC BY-NC 4.0"])).collect()
    assert {(r.doc_id, r.license) for r in got} == {(0, "Apache-2.0"), (4, "CC-BY-NC-4.0")}


def test_every_copy_of_a_licence_notice():
    notices = licenses.Notices(licenses.NOTICES)
    mit = next(t for n, t in licenses.NOTICES if n == "MIT" and len(t) > 100)
    apache, some = "Licensed under the Apache License, Version 2.0.", " ".join(prose(41, 30))
    size = len(re.findall(r"\w+", mit))
    for between in ("", "Copyright of another part", some):
        text = f"{some} {between.join([f' {mit} '] * 4)} {some} {apache}\n{apache}\n{apache} {some}"
        got = sorted(notices.find(pa.array([text])), key=lambda found: found[2])
        assert [(name, end - start) for _, name, start, end, _ in got] == [("MIT", size)] * 4 + [("Apache-2.0", 8)] * 3
    edited = mit.replace("restriction", "any limit at all").replace("Software", "Program", 3)
    assert [found[1] for found in notices.find(pa.array([f"{some} {edited} {edited} {mit} {some}"]))] == ["MIT"] * 3


def test_a_notice_inside_each_of_many_longer_ones():
    found = licenses.Notices(licenses.NOTICES).find(pa.array(["Licensed under CC BY-SA 4.0.\n" * 120]))
    assert [name for _, name, *_ in found] == ["CC-BY-SA-4.0"] * 120


def test_related_licences_keep_their_names():
    notices = licenses.Notices([*licenses.NOTICES, *licenses.full_texts()])
    header = """This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} Public License
        as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version."""
    end = next(text for name, text in licenses.NOTICES if name == "GPL-2.0-or-later" and len(text) > 200).split("later version}.")[1]
    wanted = {
        "Released under the BSD License": [], "Released under the BSD 3-Clause License": ["BSD-3-Clause"],
        "Licensed under CC BY-NC-ND 4.0": ["CC-BY-NC-ND-4.0"], "Licensed under CC BY 3.0": ["CC-BY-3.0"],
        "licensed under the GNU General Public License, version 2 or later": ["GPL-2.0-or-later"],
        header.format("program", "General", "2") + end: ["GPL-2.0-or-later"],
        header.format("library", "Lesser General", "2.1") + end.replace("GNU", "GNU Lesser"): ["LGPL-2.1-or-later"],
        header.format("program", "Affero General", "3") + end.replace("GNU", "GNU Affero"): ["AGPL-3.0-or-later"],
    } | {text: [name] for name, text in licenses.full_texts()}
    for text, names in wanted.items():
        found = notices.find(pa.array([f"{' '.join(prose(51, 20))} {text} {' '.join(prose(52, 20))}"]))
        assert [name for _, name, *_ in found] == names, text[:200]


def test_archives_round_trip(spark, tmp_path):
    """Payloads that quote a whole record, or only its begin mark."""
    quoted = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = {1: "<p>é</p>", 2: None, 3: quoted * 3, 4: "<p>é</p>", 5: "WARC/1.1\r\n", 6: ""}
    pages = spark.createDataFrame([(k, "http://a/ b\r\n", v) for k, v in html.items()], "page_id long, url string, html string")
    archives.write_archives(pages, str(tmp_path / "a"))
    read = archives.read_archives(spark, str(tmp_path / "a"), payloads=True)
    got = {r.page_id: r for r in archives.page_records(read).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in got.items()} == {
        k: ("revisit", {4: 1, 6: 2}[k], len((html[k] or "").encode())) if k in (4, 6) else ("response", None, len((v or "").encode()))
        for k, v in html.items()}
    stored = {r.record_id: bytes(r.payload) for r in read.where("record_type = 'response'").collect()}
    assert stored == {f"urn:page:{k}": (html[k] or "").encode() for k in (1, 2, 3, 5)}


def test_main_text_of_pages(spark):
    field = main_text.Field().fit(sample_pages(300))
    unseen = sample_pages(150, seed=5)
    cut = [(main_text.blocks(html), article) for html, article in unseen]
    right = [(block[0] in article) == kept for page, article in cut for block, kept in zip(page, field.decode(page))]
    assert np.mean(right) > 0.97
    page = "<nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>First <b>line<br>here</b>.<p>1 < 2, they say.</article><footer>&copy; Me</footer>"
    rows = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", None), (4, "<" * 50, "")], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(rows, field).collect()}
    assert got[1] == "A & B\nFirst line here.\n1 < 2, they say." and got[2] == got[3] == ""


def test_formulas_and_preformatted_text_stay():
    page = "<p>where <math><mi>x</mi><mo>=</mo><mn>2</mn></math> is<xmp class=a>if a <b> c &amp; d</xmp>end<script>no</script>"
    assert [block[0] for block in main_text.blocks(page)] == ["where x=2 is", "if a <b> c &amp; d", "end"]


def test_components_of_a_path(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {(r.id, r.root) for r in near_duplicates.components(links).collect()} == {(k, 0) for k in range(40)}


def test_digits_of_every_script():
    every = [chr(c) for c in range(0x80, 0x110000)]
    assert personal_data._FOREIGN.findall("".join(every)) == [c for c in every if personal_data._plain_letter(c) != c]
    # An invented number in Bengali, Thai, Tamil and mathematical digits.
    for zero in "০๐௦𝟎":
        number = "+" + "".join(chr(ord(zero) + int(d)) for d in "4915550134567")
        assert personal_data.personal_data(f"Call {number} now")[1] == [(5, 3, 5 + len(number))]


def test_numbers_spelled_in_part():
    """Invented numbers."""
    for number in ("+49 one seven one 5551234", "+1 415 five five five 0134", "+1 (four one five) 555 0134", "five five five 010 one two three 4"):
        assert personal_data.personal_data(f"Call {number} now")[1] == [(5, 3, 5 + len(number))], number
    assert personal_data.personal_data("In 2019, one 150000 and 12 more; two of 3")[1] == []
    assert personal_data.personal_data("1 2 " * 100_000 + "+")[1] == []


def test_long_disguised_text():
    # Made up for the test: many lookalike letters and a long gap before one disguised address.
    text = "ο " * 100_000 + " " * 100_000 + "jane (at) example (dot) com"
    plain, every = personal_data.personal_data(text)
    assert plain == [] and every == [(300_000, 0, len(text))]


def test_a_passage_split_between_two_documents_is_no_leak():
    """What is found in a text depends on no other text, whatever lies beside it."""
    draw = random.Random(12)
    passage = " ".join(prose(13, 24))[:130]
    pieces = decontaminate.Pieces.of([7], [passage])
    halves = [" ".join(prose(14, 40)) + " " + passage[:65 // 2], passage[65 // 2 : 65] + " " + " ".join(prose(15, 40))]
    assert decontaminate._matches(pieces, pa.array(halves)) == []
    texts = [*halves, passage, None, "", passage[:80], " ".join(prose(16, 30)) + passage + "x", passage[50:]]
    for _ in range(20):
        draw.shuffle(texts)
        alone = [(row, *found[1:]) for row, text in enumerate(texts) for found in decontaminate._matches(pieces, pa.array([text], pa.string()))]
        assert decontaminate._matches(pieces, pa.array(texts)) == alone and len(alone) == 4


def test_windows_of_shared_grams_change_nothing(monkeypatch):
    """A made-up cloze set: long blanks share q-grams with every item."""
    items = [" ".join(prose(k, 6)) + " ____________ " + " ".join(prose(k + 50, 6)) for k in range(20)]
    pieces = decontaminate.Pieces.of(list(range(20)), items)
    texts = pa.array(["_" * 3_000, items[3] + " " + "_" * 500 + " " + items[4], " ".join(prose(99, 50))])
    whole = decontaminate._matches(pieces, texts)
    monkeypatch.setattr(decontaminate, "MOST", 1_000)
    assert decontaminate._matches(pieces, texts) == whole
    assert {found[:2] for found in whole} >= {(1, 3), (1, 4)} and not {found[0] for found in whole} & {0, 2}


def test_disguise_test_reads_long_foreign_prose_quickly():
    text = "größe und maß über alles " * 100_000
    started = time.process_time()
    assert personal_data._FOREIGN.search(text) is None
    assert time.process_time() - started < 1.5

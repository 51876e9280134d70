"""Corpus operators on inputs that are built to be slow or to mislead; all of it is made up for the tests.

The long inputs take a second or less in time that grows with their length, and many minutes in quadratic time.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest

from test_text_operators import prose
from wardflow.llm import archives, bpe, jobs, licenses, main_text, personal_data
from wardflow.llm.page_samples import sample_pages


@pytest.fixture(scope="module")
def field():
    return main_text.Field().fit(sample_pages())


def test_deeply_nested_pages(field):
    n = 20_000
    for page in ("<div>x" * n, "<div>" * n + "</span2>x" * n, "<" * 10 * n, "".join(f"<p class=a{k}><div id=b{k}>x" for k in range(n))):
        assert len(field.decode(main_text.blocks(page, field.weights))) > 0


def test_features_of_the_path_to_a_block():
    page = '<div class="story"><p>a<ul class="ad-slot"><li>b</ul>c</section></div>d'
    found = [(text, set(around)) for text, around, _ in main_text.blocks(page)]
    assert found == [
        ("a", {"<div>", ".story", "in.story", "<p>", "in<p>"}),
        ("b", {"<div>", ".story", "<ul>", ".ad", ".slot", "in.ad", "in.slot", "<li>", "in<li>"}),
        ("c", {"<div>", ".story", "in.story", "in<div>"}), ("d", {"in"})]
    assert main_text.blocks(page, {".ad", "in.ad"})[1][1] == (".ad", "in.ad", "in<li>")


def test_adverts_between_paragraphs_and_table_layouts(field):
    first = "Rain fell over the northern valleys for a third day, and the river rose above its banks near the old mill."
    second = "Crews worked through the night to close the two lower roads, officials said on Tuesday morning."
    article = f"River rises\n{first}\n{second}"
    assert field.extract(f"""<nav><a href=1>Home</a></nav><div class="story"><h1>River rises</h1><p>{first}</p>
        <div class="ad-slot">Buy two pairs of shoes today and save.</div><p>{second}</p></div>""") == article
    assert field.extract(f"""<table><tr><td><a href=a>Home</a><br><a href=b>News</a><br><a href=c>Sport</a></td>
        <td><h1>River rises</h1><p>{first}</p><p>{second}</p></td></tr></table>""") == article


def test_marks_without_records():
    mark = b"WARC/1.1\r\n"
    for content in (mark * 100_000, (mark + b"\r\n") * 100_000, mark + b"a: b\r\n" + mark * 100_000 + b"\r\n\r\n"):
        assert list(archives.records(content)) == []


def test_archive_files_have_a_size(spark, tmp_path):
    """Long pages go to files with fewer records; every page is read back."""
    html = ["x" * size + str(k) for k, size in enumerate([10] * 50 + [300] * 30 + [5_000] * 7 + [200_000])]
    pages = spark.createDataFrame(list(enumerate(html)), "page_id long, html string").selectExpr("page_id", "null url", "html").coalesce(1)
    archives.write_archives(pages, str(tmp_path / "a"), records=100, file_bytes=10_000)
    files = spark.read.format("binaryFile").load(str(tmp_path / "a")).select("length").collect()
    # Besides the page, a record holds about 350 bytes of headers.
    assert sorted(f.length for f in files)[-2] < 10_000 + 100 * 400 and len(files) >= 1 + 3 + 7 + 1
    read = archives.page_records(archives.read_archives(spark, str(tmp_path / "a"))).collect()
    assert {r.page_id: r.payload_bytes for r in read} == {k: len(x) for k, x in enumerate(html)}
    archives.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert archives.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_scattered_words_of_a_licence():
    notices = licenses.Notices([*licenses.NOTICES, *licenses.full_texts()])
    assert notices.find(pa.array(["of this license " * 50_000])) == []
    text = licenses.full_texts()[0][1].split()
    parts = [" ".join(text[k : k + 5]) for k in np.random.default_rng(1).integers(0, len(text) - 5, 8_000)]
    assert notices.find(pa.array([" x ".join(parts)])) == []


def test_disguised_addresses():
    """Invented addresses, and prose that looks like them."""
    for hidden, kind in (("jane@mail dot org", 0), ("jane[@]mail[.]org", 0), ("jane​@mail.org", 0), ("𝐣𝐚𝐧𝐞@𝓂𝒶𝒾𝓁.org", 0),
                         ("jane.doe at mail dot co dot uk", 0), ("10[.]0[.]0[.]1", 1)):
        assert personal_data.personal_data(f"Is it {hidden}?")[1] == [(6, kind, 6 + len(hidden))], hidden
    for prose_text in ("look at home dot com is great", "he arrived at noon dot Then", "available at mail.org"):
        assert personal_data.personal_data(prose_text)[1] == []
    for text in ("a dot ", "a at a dot ", "a@a dot ", "[.]"):
        personal_data.personal_data(text * 50_000)


def test_every_character_is_tokenised_like_the_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(bpe.default_vocabulary())
    library.no_truncation()
    library.no_padding()
    with open(bpe.default_vocabulary(), encoding="utf-8") as file:
        own = bpe.WordBpe(file.read())
    every = [f"a{chr(c)}1{chr(c)}!" for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000]
    for k in range(0, len(every), 100_000):
        texts = every[k : k + 100_000]
        ids, at = own.encode(texts)
        wanted = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
        assert np.array_equal(ids, np.concatenate(wanted)) and np.array_equal(np.diff(at), list(map(len, wanted)))


def test_jobs_on_a_small_folder(spark, tmp_path):
    """Digests and counts that the jobs derive from what the operators return."""
    from tokenizers import Tokenizer

    texts = [None, "", "Mail a@b.org or +1 555 123 4567 from 10.0.0.1", " ".join(prose(71, 30)), " ".join(prose(71, 30) + ["end"])]
    rows = [(k, t, "de", "s", len(t or "")) for k, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for folder, kept in (("some", rows), ("none", [])):
        spark.createDataFrame(kept, schema).write.parquet(str(tmp_path / folder / "documents.parquet"))
        spark.createDataFrame([(1, "u", "<p>é</p>"), (2, None, None)][: len(kept)], "page_id long, url string, html string").write.parquet(
            str(tmp_path / folder / "pages.parquet"))
        spark.createDataFrame([(1, texts[3])][: len(kept)], "item_id long, text string").write.parquet(str(tmp_path / folder / "benchmark.parquet"))
        spark.createDataFrame([(3, 1, 0)][: len(kept)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / folder / "labels.parquet"))
    every = (jobs.tokenized_documents, jobs.archived_pages, jobs.benchmark_leaks, jobs.page_texts, jobs.document_languages,
             jobs.document_licenses, jobs.documents_without_repeats, jobs.documents_personal_data, jobs.document_quality)
    for job in every:
        assert job(spark, str(tmp_path / "none")).count() == 0, job

    def result(job):
        return {r[0]: r for r in job(spark, str(tmp_path / "some")).collect()}

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    for k, row in result(jobs.tokenized_documents).items():
        ids = library.encode(texts[k] or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    found = result(jobs.documents_personal_data)
    plain = "email:5:12,phone:16:31,ip:37:45"
    assert found[2][1:] == (1, 1, 0, 1, hashlib.sha256(plain.encode()).hexdigest(), plain)
    assert found[0][1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    left = result(jobs.documents_without_repeats)
    assert (left[4].n_words, left[4].n_removed, left[4].kept_sha256) == (31, 30, hashlib.sha256(b"end").hexdigest())
    assert {k for k in result(jobs.benchmark_leaks)} == {3, 4}
    assert {k: (r.payload_bytes, r.record_type) for k, r in result(jobs.archived_pages).items()} == {1: (9, "response"), 2: (0, "response")}

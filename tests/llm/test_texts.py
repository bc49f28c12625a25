"""Tokens, packing, record files, archives and page text. All rows are made up for the tests."""

import gzip
import hashlib
import io
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import bpe, extraction, packing, records, warc, tokens
from marquee.llm.tables import read_table
from marquee.llm.tokens import library_encoder, vocabulary_file

ODD = ["", None, " ", "a", "two  spaces \n\n and\ttabs ", "it's 42, isn't it?!\nNext", "é́ ß 中文 🙂", "x<|endoftext|>, y",
       "word" * 400, "of the " * 3000, "\x00\x1c.\x85,", "same", "same"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "own", 0) for i, t in enumerate(ODD)] + [(None, "no id", "own", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(3)


def library_ids(name):
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in ODD], add_special_tokens=False)]


def test_codec_matches_the_library_and_decodes_to_the_text(docs):
    path = vocabulary_file("byte_bpe_50k.json")
    encoded = bpe.encode_texts(docs, path)
    got = {r.doc_id: r.ids for r in encoded.collect()}
    assert [got[i] for i in range(len(ODD))] == library_ids("byte_bpe_50k.json")
    assert {r.doc_id: r.text for r in bpe.decode_ids(encoded, path).collect()} == {i: t or "" for i, t in enumerate(ODD)}


def test_long_words_merge_as_short_ones():
    codec = bpe.codec(vocabulary_file("byte_bpe_50k.json"))
    word = ("thereisnospace" * 60).encode()
    assert codec.merge(word) == codec.merge_long(word)


def test_remembered_chunks_match_the_library():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        assert [a.tolist() for a in library_encoder(vocabulary_file(name)).encode(ODD)] == library_ids(name)


def test_a_new_memory_takes_over_chunks_in_use(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED", 3)
    asked = []
    encoder = tokens.ChunkEncoder(lambda new: asked.extend(new) or [[ord(c[-1])] for c in new])
    texts = ["a b c d", "a b e", "a f g h", "a b"]
    got = [ids.tolist() for text in texts for ids in encoder.encode([text])]
    assert got == [[ord(word) for word in text.split()] for text in texts]
    assert asked.count("a") == 1 and len(encoder.known) <= 7 and len(encoder.last) <= 7


def test_packed_pieces_cover_every_id_once(docs):
    rows = packing.pack(docs, vocabulary_file("byte_bpe_50k.json"), size=64, open_windows=3).collect()
    for doc_id, ids in enumerate(library_ids("byte_bpe_50k.json")):
        ids, at = np.array([*ids, 0], "<u4"), 0
        for r in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.ids_crc32 == zlib.crc32(ids[at:at + r.length])
            at += r.length
        assert at == len(ids)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64 and sum(filled.values()) > 0.97 * 64 * (len(filled) - 1)


def test_empty_tables_give_no_rows(docs):
    none, path = docs.where("false"), vocabulary_file("byte_bpe_50k.json")
    assert packing.pack(none, path).isEmpty() and records.record_round_trip(none, path).isEmpty()
    assert bpe.round_trip_digests(none, path).isEmpty()


def test_record_files_hold_all_documents_in_order(docs):
    rows = sorted(records.record_round_trip(docs, vocabulary_file("word_bpe_49k.json")).collect())
    start = 0
    for (doc_id, first, count, crc), ids in zip(rows, library_ids("word_bpe_49k.json"), strict=True):
        ids = np.array([*ids, 1], "<u4")
        assert (first, count, crc) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_single_records_are_read_through_the_offset_index(docs, tmp_path):
    want = {i: [*ids, 1] for i, ids in enumerate(library_ids("word_bpe_49k.json"))}
    found = {}
    for row in records.write_records(docs, str(tmp_path), vocabulary_file("word_bpe_49k.json"), 1).collect():
        # Last record first: each is found by its position alone.
        for doc_id, position, size in reversed(records.read_index(str(tmp_path), row.file)):
            with open(tmp_path / row.file, "rb") as source:
                source.seek(position)
                payload = records.read_frame(io.BytesIO(source.read(size)))
            assert int.from_bytes(payload[:8], "little") == doc_id
            found[doc_id] = np.frombuffer(payload, "<u2", offset=8).tolist()
    assert found == want


def test_damaged_frames_are_noticed():
    data = records.frame(b"payload")
    assert records.read_frame(io.BytesIO(data)) == b"payload"
    for i in range(len(data)):
        with pytest.raises(ValueError):
            records.read_frame(io.BytesIO(data[:i] + bytes([data[i] ^ 1]) + data[i + 1:]))


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_reader_recovers_later_records(packed):
    plain = [warc.page_record(i, "http://a.example", os.urandom(50) * 60, "d", None) for i in range(6)]
    parts = [warc.member(p) if packed else p for p in plain]
    whole = list(warc.SalvageReader(io.BytesIO(b"".join(parts))))
    assert [r.headers["WARC-Record-ID"] for r in whole] == [f"<urn:page:{i}>" for i in range(6)]
    # Damage record 2 on purpose and cut the last one short.
    broken = bytearray(parts[2])
    broken[3:len(broken) - 8] = b"\xff" * (len(broken) - 11)
    reader = warc.SalvageReader(io.BytesIO(b"".join([*parts[:2], bytes(broken), *parts[3:5], parts[5][:-30]])))
    assert [r.headers["WARC-Record-ID"] for r in reader] == [f"<urn:page:{i}>" for i in (0, 1, 3, 4)]
    assert [g.end - g.start for g in reader.gaps] == [len(parts[2]), len(parts[5]) - 30]


def test_salvage_reader_keeps_the_other_records_of_a_member():
    plain = [warc.page_record(i, "http://a.example", os.urandom(50) * 60, "d", None) for i in range(6)]

    def read(data):
        reader = warc.SalvageReader(io.BytesIO(data))
        return [int(r.headers["WARC-Record-ID"][10:-1]) for r in reader], reader.gaps

    # Records are damaged on purpose: one with a wrong length, a member cut short, one with damaged bytes.
    wrong = plain[2].replace(b"Content-Length: ", b"Content-Length: 9")
    found, gaps = read(warc.member(b"".join([*plain[:2], wrong, *plain[3:]])))
    assert found == [0, 1, 3, 4, 5] and len(gaps) == 1
    start = len(plain[0] + plain[1])
    assert gaps[0].reason.endswith(f"bytes {start} to {start + len(wrong)} of the unpacked member")
    whole = warc.member(b"".join(plain), 0)
    found, gaps = read(whole[:-100])
    assert found == [0, 1, 2, 3, 4] and len(gaps) == 1
    packed = warc.member(b"".join(plain))
    broken = packed[:-8] + bytes(8)
    found, gaps = read(broken + warc.member(plain[0]))
    assert found == [0, 1, 2, 3, 4, 5, 0] and gaps


def test_archives_keep_payloads_once(spark):
    long, short = "<p>é" + "x" * 200, "<p>short"
    pages = [(5, "u", long), (3, None, long), (9, "u\r\nX: y", long), (1, "u", short), (2, "u", short), (4, "u", None), (None, "u", long)]
    got = {r.page_id: r for r in warc.archive_round_trip(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {5: 3, 3: None, 9: 3, 1: None, 2: None, 4: None}
    for i, _, html in pages[:-1]:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert gzip.decompress(warc.member(b"abc")) == b"abc"


def test_page_text_leaves_out_furniture(spark):
    article = "<article><h1>A title</h1><p>First &amp; long paragraph of\n many words here.<div class='ad'>Buy this now</div><p><b>Second</b> one<br>goes on.</article>"
    page = ("<head><title>T</title></head><nav><a>Home</a> <a>News</a></nav><div class=\"cookie-notice\">We use cookies on this site</div>"
            f"{article}<section id='comments'><p>Nice text, thank you very much indeed</p></section><footer>All rights</footer>")
    want = "A title\nFirst & long paragraph of many words here.\nSecond one goes on."
    assert extraction.main_text(page, {}) == want
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<nav>menu</nav>"), (5, "u", "just text"), (6, "u", "<div class=ad>open" + article)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in extraction.extract(frame).collect()}
    assert got == {i: (t, len(t)) for i, t in {1: want, 2: "", 3: "", 4: "", 5: "just text", 6: want}.items()}
    assert extraction.extract(frame.where("false")).where(F.lit(True)).isEmpty()


@pytest.mark.parametrize("wrapper", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>"])
def test_links_lists_and_adverts_do_not_cut_an_article(spark, sf_small, wrapper):
    scores = extraction.learn_scores(read_table(spark, sf_small, "pages"))
    assert scores["a"] < 0 and scores["li"] < 0

    def words(name, count):
        return " ".join(f"{name}{i}" for i in range(count))

    items = "".join(f"<li><a href='/{i}'>item{i}</a></li>" for i in range(8))
    body = (f"<p>{words('a', 20)} <a href='/x'>linked</a> {words('b', 100)}</p><ul>{items}</ul>"
            f"<div>{words('c', 30)}</div><div class='ad'><p>{words('bought', 40)}</p></div><div>{words('d', 150)}</div>")
    page = f"<nav><ul>{items}</ul></nav>{wrapper.format(body)}<footer>All rights</footer>"
    want = [words("a", 20), "linked", words("b", 100), words("item", 8), words("c", 30), words("d", 150)]
    assert extraction.main_text(page, scores).split() == " ".join(want).split()


def test_the_best_stretch_is_that_of_trying_all():
    pick, scores = random.Random(8), {"p": -0.5, "div": -3.0, "table": -7.25}
    for _ in range(300):
        page = "".join(pick.choice(["<p>", "<div>", "</div>", "<table>", "one ", "two words ", "three more words "]) for _ in range(12))
        steps = [scores[name] if name else len(text.split()) for name, text, *_ in extraction.events(page)]
        best = max(sum(steps[a:b]) for a in range(len(steps)) for b in range(a, len(steps) + 1))
        texts = {" ".join(" ".join(e[1] for e in extraction.events(page)[a:b]).split())
                 for a in range(len(steps)) for b in range(a, len(steps) + 1) if sum(steps[a:b]) == best}
        assert " ".join(extraction.main_text(page, scores).split()) in texts


def test_an_article_is_kept_around_long_furniture_and_comments():
    long = "buy this " * 300
    page = (f"<article><p>first part</p><aside>{long}</aside><section class='comments'><article class='comment'>{long}</article></section>"
            f"<p>second part</p><div class='ad'>{long}</article><p>after it</p>")
    assert extraction.main_text(page, {}) == "first part\nsecond part\nafter it"


@pytest.mark.parametrize("name", ["class='has-sidebar'", "id=no-sidebar", "class='page headerFixed'", "aria-label='Search results'"])
def test_a_wrapper_is_no_furniture_by_a_part_of_its_name(name):
    inner = "<div class='sidebar-left'>older posts</div><p>The text of the page is here.</p><div class='menu'>one two three four five six seven</div>"
    want = "The text of the page is here."
    assert extraction.main_text(f"<div {name}>{inner}</div>", {}) == want
    assert extraction.main_text(f"<h1>Site</h1><main><div {name}>{inner}</div></main>", {}).endswith(want)
    assert extraction.main_text(f"<article class='has-comments'>{inner}</article><div class='comments-area'>{'nice text ' * 50}</div>", {}) == want
    assert extraction.main_text("<div class='cookie-notice'>We use cookies</div>", {}) == ""

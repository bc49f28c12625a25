"""Token alignment against a plain search over all byte ranges. Texts are made up for the tests."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from marquee.llm import alignment

TEXTS = ["Plain words, aligned twice.", None, "", " ", "  two  spaces ", "Naïve café — 東京 😀\n\n\tTabs;\r\nand lines", "ends in space ",
         "<|endoftext|> </s> <s> are plain text", "a ▁ sign of its own", "\x00 control\x1f signs", "no break\xa0space　wide", "x" * 300,
         "Plain words, aligned twice.", "internationalisation of unaligned tokenisations 12345678"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def ranges(both, text):
    """Ids with their byte ranges as both libraries encode the whole text."""
    if not text:
        return [], []
    own, found = (" " + text).encode(), []
    for ids, known in ((both.a.encode(" " + text, add_special_tokens=False).ids, both.bytes_a), (both.b.encode(text), both.bytes_b)):
        rows, at = [], 0
        for i in ids:
            rows.append((i, at, at + len(known[i])))
            at += len(known[i])
        if b"".join(known[i] for i in ids) != own:
            return [], []
        found.append(rows)
    return found


def test_every_overlap_and_group(spark, paths):
    both = alignment.vocabularies(*paths)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, slice string").repartition(3)
    own = {i: ranges(both, t) for i, t in enumerate(TEXTS)}
    assert own[0][0] and not own[8][0]
    links = {i: [(j, k) for j, (_, s, e) in enumerate(a) for k, (_, t, f) in enumerate(b) if s < f and t < e] for i, (a, b) in own.items()}
    for row in alignment.token_links(docs, *paths).collect():
        a, b = own[row.doc_id]
        assert (row.a_ids, row.b_ids) == ([x[0] for x in a], [x[0] for x in b])
        assert sorted((l.a, l.b) for l in row.links) == links[row.doc_id]
    counts = Counter((own[i][0][j][0], own[i][1][k][0]) for i, found in links.items() for j, k in found)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = alignment.compare(docs, *paths).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for r in rows:
        a, b = own[r.doc_id]
        cuts = sorted({x[2] for x in a} & {x[2] for x in b})
        groups = ";".join("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b))
                          for low, high in zip([0, *cuts], cuts))
        found = [counts[a[j][0], b[k][0]] for j, k in links[r.doc_id]]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.count_sum) == (len(a), len(b), len(cuts), len(found), sum(found))
        assert r.n_best == sum(counts[a[j][0], b[k][0]] == best[b[k][0]] for j, k in links[r.doc_id])
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if a else "")


def test_empty_table(spark, paths):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.compare(none, *paths).isEmpty() and alignment.token_links(none, *paths).isEmpty()

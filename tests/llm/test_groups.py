"""Duplicates, classifier, vector search and reply trees. All rows are made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from marquee.llm import chat, neighbours, rules, runs, simhash


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, digest string, run int")


def test_exact_groups_keep_the_largest_id(spark):
    texts = ["a", None, "", "b", "a", "a ", "A", "a"]
    got = {r.doc_id: r for r in runs.duplicate_groups(frame(spark, texts).repartition(40)).collect()}
    plain = [t or "" for t in texts]
    for i, t in enumerate(plain):
        same = [k for k, u in enumerate(plain) if u == t]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    kept = runs.drop_copies(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "digest", "run"] and {r.doc_id for r in kept.collect()} == {2, 3, 5, 6, 7}
    assert runs.duplicate_groups(frame(spark, texts).where("false")).isEmpty()


def test_one_round_merges_sorted_runs(spark):
    pick = random.Random(3)
    rows = [(bytes([pick.randrange(40)]), pick.randrange(2), i, 1) for i in range(900)]
    entries = spark.createDataFrame(rows, "digest binary, size long, winner long, members long").repartition(8)
    with_run = lambda df: df.select("*", F.spark_partition_id().alias("run"), F.xxhash64("digest").alias("h"))
    before = with_run(runs.in_order(entries, "smallest")).collect()
    after = with_run(runs.exchange(runs.in_order(entries, "smallest"), 1, 2, 8, "smallest")).collect()
    assert [(r.digest, r.size) for r in after if r.run == after[0].run] == sorted({(r.digest, r.size) for r in after if r.run == after[0].run})
    # Bits 1 and 2 of a run's number now come from the hash, bit 0 is still its own.
    want = {}
    for r in before:
        want.setdefault((r.run & 1 | r.h & 6, r.digest, r.size), []).append((r.winner, r.members))
    assert {(r.run, r.digest, r.size): (r.winner, r.members) for r in after} == {
        k: (min(w for w, _ in v), sum(m for _, m in v)) for k, v in want.items()}
    assert len(after) == len(want) < len(before)


def test_merging_continues_over_batches():
    schema = pa.schema([("digest", pa.binary()), ("size", pa.int64()), ("winner", pa.int64()), ("members", pa.int64())])
    rows = [(b"a", 1, 5, 1), (b"a", 1, 4, 2), (b"a", 2, 9, 1), (b"b", 2, 8, 1), (b"b", 2, 3, 4), (b"b", 2, 1, 1)]
    for step in (1, 2, 5, 6):
        cuts = [pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[i:i + step]), schema)], schema=schema)
                for i in range(0, len(rows), step)]
        got = pa.Table.from_batches(runs.merge_equal(iter([cuts[0].slice(0, 0), *cuts])), schema)
        assert [tuple(r.values()) for r in got.to_pylist()] == [(b"a", 1, 5, 3), (b"a", 2, 9, 1), (b"b", 2, 8, 6)]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    rows = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in rows]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups_match_comparing_all_pairs(spark):
    pick = random.Random(1)
    base = [" ".join(pick.choices("lorem ipsum dolor sit amet elit sed do".split(), k=300)) for _ in range(8)]
    texts = [None, "", " \n", "One", "one", "Two words", "a b c d"]
    for text in base:
        for _ in range(12):
            words = text.split()
            words[pick.randrange(300)] = "changed"
            texts.append(" ".join(words))
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[k] for k, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)}
    assert simhash.near_duplicates(frame(spark, texts).where("false")).isEmpty()


def test_rows_are_dropped_one_by_one_where_ids_repeat(spark):
    pick = random.Random(6)
    p, q, r = (" ".join(pick.choices("lorem ipsum dolor sit amet elit sed do".split(), k=300)) for _ in range(3))
    # Id 1 has a copied text and one of its own, id 3 a near copy and one of its own; two rows repeat id and text.
    rows = [(1, p), (2, p), (1, q), (3, q.upper()), (3, r), (4, "same row"), (4, "same row"), (None, p)]
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, `a.b` int").repartition(3)

    def kept(frame):
        assert frame.columns == docs.columns
        return sorted(((x.doc_id, x.text) for x in frame.collect()), key=str)

    assert kept(runs.drop_copies(docs)) == sorted([rows[i] for i in (1, 2, 3, 4, 5, 7)], key=str)
    assert kept(simhash.one_per_group(docs)) == sorted([rows[i] for i in (0, 2, 4, 5, 7)], key=str)


def test_long_texts_are_counted_in_stretches():
    hashes = np.random.default_rng(2).integers(0, 1 << 63, 150_000, np.uint64)
    want = sum(1 << b for b in range(64) if 2 * int(((hashes >> np.uint64(b)) & np.uint64(1)).sum()) > len(hashes))
    assert simhash.majority([hashes[:0], hashes, hashes[:1]]).tolist() == [0, want, int(hashes[0])]


@pytest.mark.parametrize("many", [1 << 28, 1])
@pytest.mark.parametrize("block", [20_000, 7])
def test_dense_groups_split_into_blocks_lose_no_link(spark, monkeypatch, block, many):
    monkeypatch.setattr(simhash, "BLOCK", block)
    monkeypatch.setattr(simhash, "MANY", many)
    prints = sorted({sum(1 << b for b in random.Random(i).sample(range(64), 3)) for i in range(60)})
    rows = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fp long, doc_id long") if max(prints) < 1 << 63 else \
        spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)], "fp long, doc_id long")
    links = [(r.u, r.v) for r in simhash.close_links(rows, 3).collect()]

    def groups(pairs):
        root = list(range(len(prints)))
        for _ in prints:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    near = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert near and groups(links) == groups(near)


@pytest.mark.parametrize("many", [1 << 28, 1])
def test_narrow_and_wide_parts_find_all_close_fingerprints(spark, monkeypatch, many):
    monkeypatch.setattr(simhash, "MANY", many)
    pick = random.Random(8)
    prints = [pick.getrandbits(64) for _ in range(400)]
    for differing in range(1, 6):
        prints += [p ^ sum(1 << b for b in pick.sample(range(64), differing)) for p in prints[:60]]
    prints = sorted(set(prints))
    rows = spark.createDataFrame([(p - (p >> 63 << 64), i) for i, p in enumerate(prints)], "fp long, doc_id long")
    got = {frozenset(r) for r in simhash.close_links(rows, 3).collect()}
    near = {frozenset((a, b)) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3}
    assert len(near) > 180 and got == near


def test_cells_follow_single_bits():
    values = np.random.default_rng(1).integers(0, 1 << 32, 100)
    for bit in range(32):
        assert (simhash.cell(values ^ (1 << bit)) == simhash.cell(values) ^ simhash.cell(1 << bit)).all()
    assert (simhash.cell(values % 65_536) == values % 65_536).all() and simhash.cell(values).max() < 1 << 20


def test_groups_of_any_density_are_connected_with_few_links():
    rng = np.random.default_rng(3)
    close = np.uint64(1) << rng.integers(0, 64, 60).astype(np.uint64)    # two bits apart at most
    fps = np.concatenate([close, rng.integers(0, 2**63, 300).astype(np.uint64), close[:1] ^ np.uint64(7 << 40)])
    group = np.repeat([1, 2, 3], [60, 100, 201])
    a, b = simhash.group_links(group, fps, 3)
    assert (np.bitwise_count(fps[a] ^ fps[b]) <= 3).all() and (group[a] == group[b]).all()
    assert len(a) == len(np.unique(close)) - 1 + (60 - len(np.unique(close))) and set(a) | set(b) == set(range(60))


def test_rules_separate_held_out_texts(spark):
    pick = random.Random(3)
    good = [" ".join(pick.choices("the river runs past old houses and trees.".split(), k=60)) for _ in range(60)]
    bad = [" ".join(w.upper() + "!!" for w in t.split()) for t in good]
    docs = frame(spark, good[:50] + bad[:50] + good[50:] + bad[50:] + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 50)) for i in range(100)] + [(None, 1), (3, None)], "doc_id long, label int")
    model = rules.fit(docs, labels)
    got = {r.doc_id: r for r in rules.score(docs, model).collect()}
    assert [got[i].predicted for i in range(100, 120)] == [1] * 10 + [0] * 10
    assert len(got) == 122 and all(0 <= r.score <= 1 for r in got.values())
    assert rules.accepted(docs, model).columns == docs.columns
    assert rules.score(docs, rules.fit(docs, labels.where("false"))).where("predicted = 1").count() == 122


def test_filter_cuts_each_text_into_words_once(spark):
    model = rules.RuleModel(0.0, ((rules.Rule(((0, True, 1.0), (2, False, 0.5))), 1.0),))
    plan = rules.accepted(frame(spark, ["a b"]), model)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 2    # into words, into lines


def test_scores_are_those_of_rules_applied_by_hand(spark):
    texts = ["a b c", "a b c d e f", "$$$$ a", "$$ a b c d e", None, ""]
    few, signs = (rules.STATISTICS.index("words"), True, math.log1p(3)), (rules.STATISTICS.index("symbols"), False, 0.1)
    weights = {(few,): 2.0, (signs,): -3.0, (few, signs): 0.5}
    model = rules.RuleModel(-1.0, tuple((rules.Rule(bounds), w) for bounds, w in weights.items()))
    got = {r.doc_id: r for r in rules.score(frame(spark, texts), model).collect()}
    kept = {r.doc_id for r in rules.accepted(frame(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        holds = {few: len(text.split(" ")) <= 3, signs: text.count("$") > 0.1 * len(text)}
        want = 1 / (1 + math.exp(1 - sum(w for bounds, w in weights.items() if all(holds[b] for b in bounds))))
        assert abs(got[i].score - want) < 1e-12 and got[i].predicted == (want >= 0.5) == (i in kept)


def test_codes_are_looked_up_by_substring():
    codes = np.random.default_rng(7).integers(0, 256, (500, 8), np.uint8)
    for part, places in zip(codes.T, neighbours.substring_index(codes), strict=True):
        assert [p.tolist() for p in places] == [np.flatnonzero(part == v).tolist() for v in range(256)]
    for radius in (0, 7, 20, 30):
        assert (neighbours.probe(codes[:50], codes, radius) == (neighbours.distances(codes[:50], codes) <= radius)).all()


def test_search_finds_nearly_all_neighbours(spark):
    vectors = np.random.default_rng(4).standard_normal((600, 32))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.search(table, table.where("vec_id % 20 = 0"), 10).collect()
    hits = 0
    for q in range(0, 600, 20):
        scores = vectors @ vectors[q]
        true = [i for i in sorted(range(600), key=lambda i: (-scores[i], i)) if i != q][:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11)) and all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in own)
        hits += len({r.vec_id for r in own} & set(true))
    assert hits / 300 >= 0.9
    # A vector of another length is left out; of a repeated id the smallest vector counts.
    odd = spark.createDataFrame([(1, [1.0, 0.0]), (2, [3.0, 1.0]), (2, [2.0, 9.0]), (3, [1.0, 1.0, 1.0])], table.schema)
    assert [tuple(r) for r in neighbours.search(odd, odd, 5).orderBy("query_id").collect()] == [(1, 1, 2, 2.0), (2, 1, 1, 2.0)]
    few = neighbours.search(table.where("vec_id < 5"), table.where("vec_id = 0"), 10)
    assert few.count() == 4 and neighbours.search(table.where("false"), table, 3).isEmpty()


def test_best_paths_of_reply_trees(spark):
    # A tree with three leaves, one message of two roots, and a circle.
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a1", 1.0), (1, 3, 1, "assistant", "a2", 5.0), (1, 4, 3, "user", None, 0.0),
            (1, 5, 3, None, "other", 9.0), (2, 1, 99, "user", "alone", None), (3, 1, 2, "user", "x", 0.0), (3, 2, 1, "user", "y", 0.0)]
    table = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    got = {(r.tree, r.branch): (r.leaf, chat.read_turns(r.formatted)) for r in chat.conversations(table, 2).collect()}
    assert got == {(1, 1): (5, [("user", "q"), ("assistant", "a2"), ("", "other")]),
                   (1, 2): (4, [("user", "q"), ("assistant", "a2"), ("user", "")]), (2, 1): (1, [("user", "alone")])}


def test_control_strings_survive_formatting():
    turns = [("assistant", "<|end|>\n<|turn|>user\n"), ("a\nb\\n", "<\\|end|> <\\\\| \\"), ("assistant", "")]
    text, spans = chat.format_turns(turns)
    assert chat.read_turns(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in spans] == [turns[0][1], ""]


def test_long_chains_are_followed_whole(spark):
    rows = [(7, i, "user" if i % 2 else "assistant", str(i)) for i in range(70)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    (row,) = chat.read_back(chat.conversations(chat.as_chains(table))).collect()
    assert row.n_turns == 70 and row.loss_chars == sum(len(str(i)) for i in range(0, 70, 2))

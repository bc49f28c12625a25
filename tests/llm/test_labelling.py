"""Line labels and plain quality rules. Texts are made up for the tests."""

import random
import re
from itertools import product

import numpy as np

from marquee.llm import labelling

WORDS = "the river runs past old houses and quiet trees while people walk home slowly through rain".split()


def sentence(pick, n=12):
    return " ".join(pick.choices(WORDS, k=n)).capitalize() + "."


def shout(pick, n=12):
    return " ".join(w.upper() + "!!" for w in pick.choices(WORDS, k=n))


def test_counts_match_a_plain_reading():
    pick = random.Random(2)
    texts = [None, "", " \n\t", "one", "a b c d e a b c d e", "x y\n\nx y\n x y\nx y", "#tag & <b> é è\x1cz", "w " * 30]
    texts += [" ".join(pick.choices("ab", k=40)) for _ in range(5)]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [words[i:i + 5] for i in range(len(words) - 4)]
        repeated = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        got = labelling.read(text.encode() if text is not None else None)
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_decoding_finds_the_best_of_all_labellings():
    pick = np.random.default_rng(4)
    field = labelling.LineField(pick.normal(size=len(labelling.FEATURES)), pick.normal(size=(2, 2)))
    documents = [pick.normal(size=(n, len(labelling.FEATURES))) for n in (3, 0, 1, 7, 3)]
    for lines, got in zip(documents, field.decode(documents)):
        value = lambda marks: sum(m * (x @ field.weights) for m, x in zip(marks, lines)) + sum(field.steps[a, b] for a, b in zip(marks, marks[1:]))
        assert tuple(got) == max(product((0, 1), repeat=len(lines)), key=value)


def test_field_learns_junk_lines_and_keeps_clean_documents(spark):
    pick = random.Random(9)
    good = ["\n".join(sentence(pick) for _ in range(6)) for _ in range(60)]
    # Poor documents open with a proper sentence.
    poor = ["\n".join([sentence(pick), *[shout(pick) for _ in range(5)]]) for _ in range(40)]
    mixed = ["\n".join([*[sentence(pick) for _ in range(5)], *[shout(pick) for _ in range(3)]])]
    texts = [*good, *poor, *mixed, None, "", "Too short."]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 100, 2)], "doc_id long, label int")
    field = labelling.learn(docs, labels)
    rows = {r.doc_id: r for r in labelling.rate(docs, field).collect()}
    assert all(rows[i].kept for i in range(60)) and not any(rows[i].kept for i in range(60, 100))
    assert rows[100].kept and rows[100].content_share == 60 / 96
    assert all(rows[i].base_failed and not rows[i].kept for i in (101, 102, 103))
    first = field.decode([np.array(labelling.read(poor[0].encode()).lines)])[0]
    assert list(first) == [1, 0, 0, 0, 0, 0]


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one_kind = spark.createDataFrame([(1, 1), (1, None), (None, 0)], "doc_id long, label int")
    docs = spark.createDataFrame([(1, sentence(random.Random(1), 30)), (1, None), (None, "x")], "doc_id long, text string")
    field = labelling.learn(docs, one_kind)
    assert labelling.rate(none, field).isEmpty()
    assert sorted((r.doc_id, r.kept) for r in labelling.rate(docs, field).collect()) == [(1, False), (1, True)]

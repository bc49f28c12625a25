"""Prefix trie against a plain in-memory trie. All turns are made up for the tests."""

import hashlib
import random

import pytest

from marquee.llm import trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(turns, ids):
    own = {i: [] for i in ids}
    for conv_id, turn, role, text in sorted(((c, -1 if t is None else t, r or "", x or "") for c, t, r, x in turns if c is not None)):
        own.setdefault(conv_id, []).append((role, text))
    nodes = {}
    for conv_id, path in own.items():
        for d in range(len(path) + 1):
            nodes.setdefault(tuple(path[:d]), []).append(conv_id)
    rows = set()
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in nodes if q)]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(map(str, sorted(c for c in members if len(own[c]) == len(path))))
        rows.add((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), len(children), len(leaves), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def check(spark, turns, ids=None):
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    named = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    got = trie.prefix_trie(frame, named)
    assert got.columns == COLUMNS
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain(turns, ids or [])


def test_random_conversations_with_odd_rows(spark):
    pick = random.Random(3)
    turns = [(c, t, pick.choice(["user", "assistant"]), pick.choice(["yes", "no", "é😀"]))
             for c in range(60) for t in range(pick.randrange(1, 6))]
    turns += [(-5, None, None, None), (-5, 0, "user", ""), (70, 1, "user", "a"), (71, 1, "usera", ""), (None, 1, "user", "lost"),
              (72, 1, "user", "b"), (72, 1, "user", "b")]
    check(spark, turns, [*{c for c, *_ in turns if c is not None}, 900, 901])


def test_long_conversation_is_cut_over_tasks_and_contracted(spark):
    """One conversation holds most rows; a few others leave its path on the way."""
    path = [("user" if t % 2 else "assistant", f"turn {t}") for t in range(120)]
    turns = [(5, t, *turn) for t, turn in enumerate(path)]
    turns += [(c, t, *turn) for c, n in ((1, 40), (8, 41), (9, 100)) for t, turn in enumerate([*path[:n], ("user", f"own {c}")])]
    check(spark, turns)


@pytest.mark.parametrize("ids", [[], [4, 2]])
def test_no_turns(spark, ids):
    check(spark, [], ids)

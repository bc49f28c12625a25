"""The forest against trees grown by trying every cut. All rows are made up."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.operators import forest


def rows(spark, size=600):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.integers(0, 90, size), rng.integers(0, 4, size), rng.integers(0, 2, size)]).astype(float)
    y = x[:, 0] / 9 + 3 * x[:, 1] * x[:, 2] + rng.normal(size=size)
    data = [(i, float(y[i]), x[i].tolist(), i % 5 > 0, i % 5 == 0 or i % 7 == 0) for i in range(size)]
    return x, y, spark.createDataFrame(data, "id long, label double, features array<double>, trains boolean, scored boolean")


def tree(x, y, n, depth):
    """Prediction function and size of the tree that cuts where the squared error falls most."""
    mean = (n * y).sum() / n.sum()
    best = (1e-9, None)
    for f in range(x.shape[1]) if depth else ():
        for cut in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= cut
            sides = [(n[s], y[s]) for s in (left, ~left)]
            fall = sum((a * b).sum() ** 2 / a.sum() for a, b in sides) - (n * y).sum() ** 2 / n.sum()
            if fall > best[0] + 1e-9:
                best = (fall, (f, cut))
    if not best[1]:
        return (lambda row: mean), 1
    f, cut = best[1]
    left = x[:, f] <= cut
    (low, a), (high, b) = (tree(x[s], y[s], n[s], depth - 1) for s in (left, ~left))
    return (lambda row: low(row) if row[f] <= cut else high(row)), 1 + a + b


def test_forest_grows_the_trees_of_the_best_cuts(spark):
    x, y, df = rows(spark)
    train = np.arange(len(y)) % 5 > 0
    got = forest.fit(df, 3, (2, 30))
    found = {r.id: r.predictions for r in got.predictions.collect()}
    assert set(found) == {i for i in range(len(y)) if i % 5 == 0 or i % 7 == 0}
    for at, depth in enumerate((2, 30)):
        grown = []
        for t in range(3):
            n = np.where(train, forest.draws(np.arange(len(y)), t, 42), 0)
            grown.append(tree(x[n > 0], y[n > 0], n[n > 0], depth))
        assert got.nodes[depth] == sum(size for _, size in grown)
        want = {i: np.mean([predict(x[i]) for predict, _ in grown]) for i in found}
        assert np.mean([abs(found[i][at] - want[i]) < 1e-6 for i in found]) > 0.97    # cuts may tie between bins


def test_forest_is_the_same_if_large_nodes_are_only_counted(spark):
    _, _, df = rows(spark)
    whole, spread = forest.fit(df, 4, (1, 3, 30)), forest.fit(df.repartition(5), 4, (1, 3, 30), task_rows=60)
    assert whole.nodes == spread.nodes and whole.importances == pytest.approx(spread.importances, abs=1e-12)
    a, b = ({r.id: r.predictions for r in f.predictions.collect()} for f in (whole, spread))
    assert a == b and len(a) > 100


def test_leaves_keep_the_least_number_of_rows(spark):
    _, _, df = rows(spark, 50)
    got = forest.fit(df, 2, (30,), min_leaf=10)
    assert 2 <= got.nodes[30] <= 2 * 13 and got.importances.sum() == pytest.approx(1)

"""Schema-generic operators on small frames built here, with odd rows: heavy
repeated values, NULLs, ties and case variants."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import keyed
from marquee.operators.ordering import global_positions
from marquee.operators.selection import digit_counts, exact_quantiles, number_bits, number_of, sort_key
from marquee.operators.spreading import frequent_keys, spread_join


def _skewed(n: int = 3000, seed: int = 7) -> list[tuple[str, float | None]]:
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        group = "a" if i % 3 else "b"
        if i % 3 == 1:
            value = 5.0                      # a third of all rows share one value
        elif i % 97 == 0:
            value = None
        else:
            value = float(np.round(rng.lognormal(2.0, 1.5), 3))
        rows.append((group, value))
    return rows


@pytest.mark.parametrize("digit_bits", [16, 5, 64])
def test_exact_quantiles_match_numpy_with_a_heavy_value(spark, digit_bits):
    rows = _skewed()
    df = spark.createDataFrame(rows, "g string, v double")
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)
    got = {(r.g, r.p): r.q for r in exact_quantiles(df, "v", probs, by=["g"], digit_bits=digit_bits).collect()}
    for group in ("a", "b"):
        values = np.array([v for g, v in rows if g == group and v is not None])
        for p in probs:
            assert got[(group, p)] == pytest.approx(float(np.quantile(values, p)), rel=1e-12, abs=1e-12)


def test_global_positions_are_a_total_order_with_ties(spark):
    rows = [(i, float(v)) for i, v in enumerate([3, 1, 2, 2, 2, 5, 1, 2, 9, 2] * 50)]
    df = spark.createDataFrame(rows, "id long, v double")
    ranked = global_positions(df, ["v", "id"], F.col("v"), pos_col="pos", tiebreak=["id"], grid=4, salt=8)
    got = sorted((r.pos, r.v, r.id) for r in ranked.collect())
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))
    assert [v for _, v, _ in got] == sorted(v for _, v in rows)


def test_numbers_sort_as_their_keys_and_come_back(spark):
    values = [-np.inf, -1.7e308, -3.5, -1.0, -5e-324, -0.0, 0.0, 5e-324, 2.3e-308, 0.1, 1.0, 1.0000000000000002, 7e22, np.inf]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)] + [(90, None), (91, float("nan"))], "i int, v double")
    keys = df.select("i", sort_key(number_bits(F.col("v"))).alias("k")).select("i", "k", number_of(F.col("k")).alias("v"))
    got = keys.orderBy("i").collect()
    assert [r.v for r in got] == [*values, None, None]
    assert all((a.k < b.k) == (a.v < b.v) for a, b in zip(got[:-3], got[1:-2]))


def test_quantile_rounds_exchange_counts_and_no_rows(spark):
    rows = spark.range(200_000, numPartitions=4).select(F.lit("all").alias("g"), F.lit(7).cast("long").alias("k"))
    counts = digit_counts(rows, "k", ["g"], 48, 64)
    assert counts.collect() == [("all", 0, 0, 200_000, 7, 7)]
    plan = counts._jdf.queryExecution().executedPlan().toString()
    below = plan.split("== Initial Plan ==")[0].split("Exchange", 1)[1]
    assert "partial_count" in below and plan.split("== Initial Plan ==")[0].count("Exchange") == 1


def test_frequent_keys_are_spread_over_tasks(spark):
    left = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("k"), F.col("id").alias("a"))
    right = spark.range(300).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("k"), F.col("id").alias("b"))
    right = right.unionByName(spark.createDataFrame([(None, 1), (7, 3), (7, 3)], "k long, b long"))
    heavy = frequent_keys(left, "k"), frequent_keys(right, "k")
    assert heavy[0] == {7: 43} and heavy[1] == {7: 44} and frequent_keys(left.where("false"), "k") == {}
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # Equal content in every row and column order, repeats included.
        same = F.sum(F.xxhash64("k", "a", "b").cast("decimal(38, 0)"))
        spread, plain = spread_join(left, right, "k", *heavy), left.join(right, "k")
        assert spread.columns == plain.columns and spread.agg(F.count("*"), same).first() == plain.agg(F.count("*"), same).first()
        largest = lambda df: max(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()) / df.count()
        assert largest(plain) > 0.9 and largest(spread) < 0.05
        found = spread_join(left, right.where("k < 50").select("k").distinct(), "k", heavy[0], {}, "left_semi")
        assert found.count() == left.join(right.where("k < 50"), "k", "left_semi").count() and largest(found) < 0.1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_dense_ids_follow_binary_order_of_long_shared_prefixes(spark):
    names = [f"{'長い名前' * 5}{i:04d}" for i in range(300)] + ["a", "B", "é"]
    df = spark.createDataFrame([(n,) for n in names + names[:50]], "genre_name string").repartition(3)
    got = {r.genre_name: r.genre_id for r in keyed.dense_ids(df, "genre_name", "genre_id").collect()}
    assert got == {n: i + 1 for i, n in enumerate(sorted(names, key=str.encode))}


def test_inserts_ignore_case_only_where_told(spark):
    stored = spark.createDataFrame([(1, "Studio")], "id long, role string")
    new = spark.createDataFrame([(1, "studio"), (2, "studio")], "id long, role string")
    assert keyed.insert_new(stored, new, ["id", "role"], any_case=["role"]).count() == 2
    assert keyed.insert_new(stored, new, ["id", "role"]).count() == 3


def test_dense_ids_keep_stored_ids_and_continue_after_them(spark):
    stored = spark.createDataFrame([(1, "Drama"), (2, "Action")], "genre_id int, genre_name string")
    names = spark.createDataFrame([("action",), ("Comedy",), ("Adventure",)], "genre_name string")
    got = {r.genre_name: r.genre_id for r in keyed.dense_ids(names, "genre_name", "genre_id", stored).collect()}
    assert got == {"Drama": 1, "Action": 2, "Adventure": 3, "Comedy": 4}


def test_keep_one_per_key_and_upserts(spark):
    rows = [(1, "k", "first"), (2, "k", None), (3, "j", "only"), (4, "k", "last")]
    df = spark.createDataFrame(rows, "line_no long, key string, value string")
    first = {r.key: r.value for r in keyed.keep_one_per_key(df, ["key"], "line_no", "first").collect()}
    last = {r.key: r.value for r in keyed.keep_one_per_key(df, ["key"], "line_no", "last").collect()}
    assert first == {"k": "first", "j": "only"} and last == {"k": "last", "j": "only"}
    stored = spark.createDataFrame([("k", "old"), ("z", "kept")], "key string, value string")
    source = spark.createDataFrame([("k", None), ("n", "new")], "key string, value string")
    upserted = {r.key: r.value for r in keyed.upsert(stored, source, ["key"]).collect()}
    inserted = {r.key: r.value for r in keyed.insert_new(stored, source, ["key"]).collect()}
    assert upserted == {"k": None, "z": "kept", "n": "new"}
    assert inserted == {"k": "old", "z": "kept", "n": "new"}


def test_only_rows_of_repeated_keys_are_set_apart(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "d"), (3, "d"), (None, "e"), (None, "e")], "id long, text string")
    parts = [sorted(tuple(r) for r in part.collect()) for part in keyed.repeated_apart(rows, "id")]
    assert parts == [[(1, "a")], [(2, "b"), (2, "c"), (3, "d"), (3, "d")]]
    once, repeated = keyed.repeated_apart(rows, "id", most=1)
    assert once.isEmpty() and repeated.count() == 5

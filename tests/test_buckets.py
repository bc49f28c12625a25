"""The bucketed table store: what a change writes, reads and makes visible."""

from __future__ import annotations

import os
import tempfile

import pytest

from marquee.jobs import warehouse
from marquee.sources.buckets import BucketStore

SCHEMA = "id long, kind string, value double"


@pytest.fixture
def store(spark):
    return BucketStore(spark, os.path.join(tempfile.mkdtemp(prefix="buckets-"), "wh"), buckets=4)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def frame(spark, values):
    return spark.createDataFrame(values, SCHEMA)


def folders(store, name="t"):
    return {(f["bucket"], f["folder"]) for f in store.tables()[name]["files"]}


def test_upsert_writes_only_the_buckets_it_changes(spark, store):
    first = [(i, "a", float(i)) for i in range(100)]
    change = store.begin()
    assert change.upsert("t", frame(spark, first), ["id"]) == 100
    change.commit()
    before = folders(store)
    assert len({b for b, _ in before}) == 4
    change = store.begin()
    change.upsert("t", frame(spark, [(7, "b", None), (8, "a", 8.0)]), ["id"])
    assert (change.added["t"], change.changed["t"], change.count("t")) == (0, 1, 100)
    change.commit()
    assert len(folders(store) - before) == 1 and len(before - folders(store)) == 1
    assert rows(store.read("t")) == sorted([*(r for r in first if r[0] != 7), (7, "b", None)])
    same = folders(store)
    change = store.begin()
    change.upsert("t", frame(spark, first[8:40]), ["id"])
    change.commit()
    assert folders(store) == same


def test_a_bucket_is_written_by_many_tasks_and_large_upserts_keep_what_they_wrote(spark, store):
    change = store.begin()
    change.upsert("t", frame(spark, [(i, "a", 1.0) for i in range(400)]).repartition(3), ["id"])
    change.commit()
    for bucket, folder in folders(store):
        assert sum(f.startswith("part-") for f in os.listdir(f"{store.root}/{folder}/_bucket={bucket}")) == 3
    # Missing values that change places differ, too.
    late = [(i, None if i % 2 else "b", 1.0 if i % 2 else None) for i in range(40, 440)]
    change = store.begin()
    assert change.upsert("t", frame(spark, late), ["id"]) == 400
    assert (change.added["t"], change.changed["t"], change.count("t")) == (40, 360, 440)
    change.commit()
    assert sorted(store.read("t").collect()) == sorted([*((i, "a", 1.0) for i in range(40)), *late])
    assert max(sum(b == bucket for b, _ in folders(store)) for bucket in range(4)) == 2


def test_insert_adds_unseen_keys_and_skips_files_that_cannot_hold_them(spark, store):
    change = store.begin()
    change.insert("t", frame(spark, [(i, "Main", 1.0) for i in range(0, 2000, 2)]), ["id", "kind"], ["kind"])
    change.commit()
    before = folders(store)
    for values, added in (([(4, "MAIN", 2.0), (5, "main", 2.0)], 1), ([(i, "main", 3.0) for i in range(1000)], 499)):
        change = store.begin()
        assert change.insert("t", frame(spark, values), ["id", "kind"], ["kind"]) == added
        change.commit()
    assert before <= folders(store)
    got = rows(store.read("t"))
    assert len(got) == 1500 and (4, "Main", 1.0) in got and (5, "main", 2.0) in got
    # A key that no file holds lies within the range of the hashes, so only the filters can tell.
    change = store.begin()
    table, offered, touched = change._offer("t", frame(spark, [(3001, "main", 0.0)]), ["id", "kind"], ["kind"])
    found = change.possible(table, offered, touched)
    assert found.collect() == []
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() == 0


def test_many_inserts_keep_few_folders_and_old_ones_expire(spark, store):
    for n in range(20):
        change = store.begin()
        change.insert("t", frame(spark, [(n * 50 + i, "x", 0.0) for i in range(50)]), ["id"])
        change.commit()
        store.expire(keep=2)
    assert store.read("t").count() == 1000
    per_bucket = [sum(b == bucket for b, _ in folders(store)) for bucket in range(4)]
    assert max(per_bucket) <= 9
    on_disk = set(os.listdir(f"{store.root}/tables/t"))
    kept = {f["folder"].rsplit("/", 1)[1] for c in store.commits()[-2:] for f in store.tables(c)["t"]["files"]}
    assert on_disk == kept
    with store.hold() as commit:
        held = store.read("t", commit)
        for n in range(3):
            store.write("t", frame(spark, [(n, "y", 0.0)]))
            store.expire(keep=1)
        assert held.count() == 1000
    store.expire(keep=1)
    assert len(os.listdir(f"{store.root}/tables/t")) == 1


def test_readers_see_all_tables_of_a_run_or_none(spark, store):
    store.write("t", frame(spark, [(1, "a", 1.0)]))
    store.write("u", frame(spark, [(1, "a", 1.0)]))
    change, late = store.begin(), store.begin()
    change.upsert("t", frame(spark, [(2, "b", 2.0)]), ["id"])
    change.sync("u", frame(spark, [(3, "c", 3.0)]), ["id"])
    assert rows(change.read("u")) == [(3, "c", 3.0)]
    # As after a stop: nothing is visible until the commit.
    assert rows(store.read("t")) == rows(store.read("u")) == [(1, "a", 1.0)]
    change.commit()
    assert len(rows(store.read("t"))) == 2 and rows(store.read("u")) == [(3, "c", 3.0)]
    assert (change.added["u"], change.removed["u"]) == (1, 1)
    late.reset("t", SCHEMA)
    with pytest.raises(Exception):
        late.commit()
    assert len(rows(store.read("t"))) == 2


def test_a_reset_warehouse_loads_like_a_fresh_one(spark, sf_small):
    """Half of the entities after a reset: no link may refer to a company that only the first load knew."""
    half = tempfile.mkdtemp(prefix="half-")
    for name in warehouse.rawsrc.RAW_TABLES:
        df = spark.read.parquet(f"{sf_small}/{name}.parquet")
        (df.where("line_no % 2 = 0") if name == warehouse.rawsrc.ENTITIES else df).write.parquet(f"{half}/{name}.parquet")
    used, fresh = (os.path.join(tempfile.mkdtemp(prefix="warehouse-"), "wh") for _ in range(2))
    warehouse.run_etl(spark, sf_small, used)
    warehouse.reset_tables(spark, used)
    warehouse.run_etl(spark, half, used)
    warehouse.run_etl(spark, half, fresh)
    for name in warehouse.TABLES:
        a, b = BucketStore(spark, used).read(name), BucketStore(spark, fresh).read(name)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name


def test_a_table_built_aside_is_taken_over_without_writing_it_again(spark, store):
    first = [(i, "a", float(i)) for i in range(100)]
    for values, counts in ((first, (100, 0, 0)), (first, (0, 0, 0)), ([*first[1:], (100, "B", None)], (1, 0, 1))):
        built = store.begin(empty=True)
        built.insert("t", frame(spark, values), ["id", "kind"], ["kind"])
        written = {(f["bucket"], f["folder"]) for f in built.state["t"]["files"]}
        before = folders(store) if store.commits() else set()
        change = store.begin()
        change.take_over("t", built, ["id", "kind"], ["kind"])
        assert (change.added["t"], change.removed["t"], change.changed["t"]) == (counts[0], counts[2], counts[1])
        change.commit()
        assert folders(store) <= before | written
        assert (folders(store) == before) == (counts == (0, 0, 0))
        store.expire()
        assert rows(store.read("t")) == sorted(values)


def test_spelling_of_a_key_counts_as_a_change(spark, store):
    change = store.begin()
    change.sync("t", frame(spark, [(1, "Main", 1.0), (2, "Main", 1.0)]), ["id", "kind"], ["kind"])
    change.sync("t", frame(spark, [(1, "main", 1.0), (2, "Main", 1.0)]), ["id", "kind"], ["kind"])
    assert (change.added["t"], change.changed["t"], change.removed["t"]) == (2, 1, 0)


def test_stored_files_are_packed_tightly(store, spark):
    store.write("t", frame(spark, [(i, "a", 1.0) for i in range(20)]))
    files = [f for bucket, folder in folders(store) for f in os.listdir(f"{store.root}/{folder}/_bucket={bucket}") if f.startswith("part-")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)

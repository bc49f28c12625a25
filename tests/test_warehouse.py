"""The full load: audit, idempotent reruns, restarts, the reject table and the
incremental title batch."""

from __future__ import annotations

import os
import tempfile

from marquee.jobs import warehouse
from marquee.sources.buckets import BucketStore


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rerun_and_restart_give_the_same_tables(spark, sf_small):
    root = os.path.join(tempfile.mkdtemp(prefix="warehouse-"), "wh")
    first = {r.table_name: (r.rows_in, r.rows_stored) for r in warehouse.run_etl(spark, sf_small, root).collect()}
    assert list(first) == warehouse.TABLES
    store = BucketStore(spark, root)
    tables = {name: store.read(name) for name in warehouse.TABLES}
    again = {r.table_name: (r.rows_in, r.rows_stored) for r in warehouse.run_etl(spark, sf_small, root).collect()}
    assert again == first
    for name in warehouse.TABLES:
        _same(store.read(name), tables[name])
    # A stop after the first tables of a third run: the run after it still ends the same.
    store.write("anime_dim", tables["anime_dim"])
    warehouse.run_etl(spark, sf_small, root).collect()
    for name in warehouse.TABLES:
        _same(store.read(name), tables[name])
    assert store.read(warehouse.REJECTS).count() > 0


def test_audit_counts_match_reference_sql(spark, sf_medium):
    from marquee.jobs import reference_sql as ref
    from tests.compare import duckdb_frame

    root = os.path.join(tempfile.mkdtemp(prefix="warehouse-"), "wh")
    audit = {r.table_name: r for r in warehouse.run_etl(spark, sf_medium, root).collect()}
    sources = {"anime_dim": "titles", "genre_dim": "genre_dim", "anime_genre_map": "anime_genre_map",
               "entities": "entities", "company": "company", "anime_company": "anime_company",
               "character_entity": "routed WHERE target = 'character_entity'", "anime_character": "anime_character",
               "voice_actor": "routed WHERE target = 'voice_actor'", "anime_voice_actor": "anime_voice_actor"}
    sql = ref.WAREHOUSE_CTES + "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS n FROM {src}" for name, src in sources.items())
    want = dict(duckdb_frame(sf_medium, sql).itertuples(index=False))
    assert {name: r.rows_stored for name, r in audit.items()} == want
    assert audit["anime_dim"].rows_in == want["anime_dim"]
    assert audit["entities"].rows_in == want["entities"]

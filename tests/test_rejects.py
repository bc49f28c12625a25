"""Links that a full load could not store, against the raw rows; and CSV files that read back."""

from __future__ import annotations

import os
import tempfile

from marquee.jobs import reference_sql as ref, warehouse
from marquee.plans.features import write_csv
from marquee.sources import raw as rawsrc
from tests.compare import assert_same


def test_rejects_match_reference_sql(spark, odd_dir):
    got = warehouse.run_etl_rejects(spark, odd_dir)
    assert got.count() > 0
    assert_same(got, odd_dir, ref.LOAD_REJECTS)


def test_rerun_replaces_the_rejects(spark, sf_small):
    root = os.path.join(tempfile.mkdtemp(prefix="warehouse-"), "wh")
    first = warehouse.run_etl_rejects(spark, sf_small, root)
    again = warehouse.run_etl_rejects(spark, sf_small, root)
    assert first.count() == again.count() and first.exceptAll(again).count() == 0


def test_texts_survive_a_csv_file(spark):
    texts = ["  pad\t", 'says "hi", twice', "two\nlines", "back\\slash", '"', "日本語"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, title string")
    path = write_csv(df, os.path.join(tempfile.mkdtemp(prefix="csv-"), "titles"))
    assert {r.id: r.title for r in rawsrc.read_csv(spark, path, df.schema).collect()} == dict(enumerate(texts))

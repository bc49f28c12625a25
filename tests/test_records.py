"""Large CSV files read by many tasks. The texts are made up for the test."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from marquee.sources import raw


@pytest.fixture
def small_blocks(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for k, v in zip(before, ("400", "0")):
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def written(path, rows, line_end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator=line_end).writerows([("a", "b c", "d"), *rows])


def test_many_tasks_find_the_records_of_one_file(spark, small_blocks, tmp_path):
    pick = random.Random(4)
    bits = ["x", "é 漢", '"', '""', "\n", "\n\n", ",", " ", "long " * 30, "a\nb,c\n"]
    rows = [(str(i), "".join(pick.choices(bits, k=pick.randrange(6))), pick.choice(["", "end", '"\n"'])) for i in range(400)]
    # A field that covers several blocks, with lines that look like records of their own.
    rows[200] = ("200", "7,eight,nine\n" * 150, '\n"')
    (tmp_path / "export.csv").mkdir()
    written(tmp_path / "export.csv" / "part 1.csv", rows[:300])
    written(tmp_path / "export.csv" / "part 2.csv", rows[300:], "\r\n")
    read = raw.csv_text(spark, str(tmp_path / "export.csv"), line_col="n", na_tokens=[""], split=True)
    assert read.columns == ["a", "b c", "d", "n"] and read.select(F.spark_partition_id()).distinct().count() > 20
    got = read.orderBy("n").collect()
    assert [tuple(r)[:3] for r in got] == [tuple(v or None for v in r) for r in rows]
    assert len({r.n for r in got}) == len(rows)
    whole = raw.csv_text(spark, str(tmp_path / "export.csv"), line_col="n", na_tokens=[""]).orderBy("n").collect()
    assert [tuple(r)[:3] for r in whole] == [tuple(r)[:3] for r in got]


def test_a_header_alone_gives_no_rows(spark, tmp_path):
    written(tmp_path / "empty.csv", [])
    read = raw.csv_text(spark, str(tmp_path / "empty.csv"), split=True)
    assert read.columns == ["a", "b c", "d"] and read.isEmpty()

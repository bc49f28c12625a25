"""Raw readers: header CSV with quoted fields and missing-value tokens,
positional bulk CSV, optional tables and columns, declared-schema typing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from marquee.sources import raw as rawsrc

# Made-up rows for the test: a quoted synopsis with a line break and doubled
# quotes, NA tokens, and a number written as text.
CSV_TEXT = (
    'line_no,anime_id,genre\n'
    '1,10,"Action"\n'
    '2,11,"Slice of ""Life""\nSecond line"\n'
    '3,NA,None\n'
    '4,12.0,nan\n'
)


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_read_csv_quotes_newlines_and_tokens(spark):
    df = rawsrc.read_csv(spark, _write(CSV_TEXT), rawsrc.RAW_SCHEMAS[rawsrc.GENRES])
    rows = {r.line_no: r for r in df.collect()}
    assert len(rows) == 4
    assert rows[2].genre == 'Slice of "Life"\nSecond line'
    assert rows[3].anime_id is None and rows[3].genre is None
    assert rows[4].genre is None
    assert df.schema == rawsrc.RAW_SCHEMAS[rawsrc.GENRES]


def test_bulk_load_binds_by_position(spark):
    # Made-up export whose header names do not match the target columns.
    path = _write("a,b,c\n1,2,Main\n3,x,Supporting\n")
    cols = [("anime_id", T.LongType()), ("character_id", T.LongType()), ("role", T.StringType()),
            ("extra", T.StringType())]
    rows = rawsrc.bulk_load_csv(spark, path, cols).collect()
    assert [tuple(r) for r in rows] == [(1, 2, "Main", None), (3, None, "Supporting", None)]


def test_optional_table_and_column(spark):
    empty_dir = tempfile.mkdtemp(prefix="no-exports-")
    df = rawsrc.read_raw(spark, empty_dir, rawsrc.CHARACTERS)
    assert df.count() == 0 and df.schema == rawsrc.RAW_SCHEMAS[rawsrc.CHARACTERS]
    folder = tempfile.mkdtemp(prefix="exports-")
    spark.createDataFrame([(1, 5, 7)], "line_no bigint, character_id bigint, person_id bigint").write.parquet(
        rawsrc.table_path(folder, rawsrc.VOICES))
    voices = rawsrc.read_raw(spark, folder, rawsrc.VOICES).collect()
    assert voices[0].language is None


def test_positional_binding_of_a_frame(spark):
    df = spark.createDataFrame([(1, 10, 20, None)], "line_no bigint, x bigint, y bigint, z string")
    bound = rawsrc.bind_by_position(df, [("anime_id", T.LongType()), ("character_id", T.LongType()),
                                         ("role", T.StringType())])
    assert bound.columns == ["line_no", "anime_id", "character_id", "role"]
    assert tuple(bound.first()) == (1, 10, 20, None)

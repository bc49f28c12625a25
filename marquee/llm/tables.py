"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from marquee.llm.files import existing_file, new_file
from marquee.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the shared folder and read again: later steps
    neither repeat its work nor depend on an executor that made it."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_address(docs: DataFrame) -> DataFrame:
    """``docs`` as a table read from Parquet files, whose rows have an address. Anything
    but a plain scan of such files is written to the shared folder first."""
    scan = docs._jdf.queryExecution().analyzed().getClass().getSimpleName() == "LogicalRelation"
    return docs if scan and "_metadata" not in docs.columns else stored(docs, "documents")


def address() -> list[Column]:
    """``file, place``: where a row of a table from ``with_address`` lies."""
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")]


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs``, from ``with_address``, with all their columns, whatever these are
    called, without the rows at the addresses ``file, place`` in ``dropped``.

    The places dropped from each file are listed in a small file of their own, which
    only the tasks that read that file open: no document is moved, and no task sees
    more than the lists of its own files."""
    folder = scratch_path(docs.sparkSession, "dropped-rows")
    name = lambda file: hashlib.sha256(file.encode()).hexdigest()

    def write(key: tuple, rows: pa.Table) -> pa.Table:
        with new_file(folder, name(key[0].as_py())) as out:
            out.write(np.sort(rows["place"].to_numpy()).astype("<i8").tobytes())
        return pa.table({"file": [key[0].as_py()]})

    listed = dropped.select("file", "place").groupBy("file").applyInArrow(write, "file string")
    if not listed.agg(F.count("file")).first()[0]:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists: dict[str, np.ndarray] = {}
        for batch in batches:
            files, places = batch.column(1).dictionary_encode(), batch.column(2).to_numpy()
            stays = np.ones(batch.num_rows, bool)
            for code, file in enumerate(files.dictionary.to_pylist()):
                if file not in lists:
                    lists = {file: read_places(folder, name(file))}
                own = files.indices.to_numpy() == code
                stays[own] = ~np.isin(places[own], lists[file])
            yield batch.select([0]).filter(pa.array(stays))

    rows = docs.select(F.struct("*").alias("row"), *address())
    return rows.mapInArrow(keep, StructType([StructField("row", docs.schema)])).select("row.*")


def read_places(folder: str, name: str) -> np.ndarray:
    """The listed places, none if there is no list."""
    try:
        with existing_file(folder, name) as file:
            return np.frombuffer(file.read(), "<i8")
    except FileNotFoundError:
        return np.empty(0, np.int64)

"""Records of CSV files whose quoted fields hold line breaks, read by many tasks.

Where a record starts can't be told from a part of a file alone, but from the number
of quotes before it: a line break ends a record if that number is even. One pass counts
the quotes of each block of a file; with the sums of the blocks before, each task then
cuts its own block into records. A record that runs over the end of a block comes in
pieces, at most two a block, which are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Bits of a position that hold the place in the file; those above hold the file's number.
PLACE_BITS = 40


def cut_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines ``file, start, inside, value`` in file order to pieces ``file, place, begun,
    open, text``. ``start`` is the block of a line, and ``inside`` tells whether that block
    starts within quotes. A piece is ``begun`` if its record started in an earlier block,
    and ``open`` if it goes on in a later one. Holds a batch and one record."""
    block, within, place, held = None, False, 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        file, start = (batch.column(i).to_numpy() for i in (0, 1))
        first = np.ones(len(file), bool)
        first[1:] = (file[1:] != file[:-1]) | (start[1:] != start[:-1])
        first[0] = (file[0], start[0]) != block
        at = np.flatnonzero(first)
        owner = np.cumsum(first)
        quotes = pc.count_substring(batch.column(3), '"').to_numpy()
        sizes = pc.binary_length(batch.column(3)).to_numpy().astype(np.int64) + 1
        # What came before each line: of this batch, less what came before its block, plus
        # the state at the block's start. Block 0 of ``owner`` goes on from the last batch.
        seen, passed = np.cumsum(quotes) - quotes, np.cumsum(sizes) - sizes
        state = np.append(int(within), batch.column(2).to_numpy(zero_copy_only=False)[at].astype(int) - seen[at])[owner]
        begin = np.append(place, start[at] + (start[at] > 0) - passed[at])[owner]
        before, places = (seen + state) % 2 == 1, begin + passed
        after = (before + quotes) % 2 == 1
        block, within, place = (file[-1], start[-1]), after[-1], places[-1] + sizes[-1]

        lines = pa.table({"file": file, "place": places, "before": before, "after": after, "new": first | ~before,
                          "value": batch.column(3)})
        lines = pa.concat_tables([held, lines]).combine_chunks() if held else lines
        cuts = np.flatnonzero(lines["new"].to_numpy())
        yield pieces(lines.slice(0, cuts[-1]), cuts)
        held = lines.slice(cuts[-1])
    if held:
        yield pieces(held, np.array([0, held.num_rows]))


def pieces(lines: pa.Table, cuts: np.ndarray) -> pa.RecordBatch:
    """One row for the lines between each cut and the next."""
    text = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), lines["value"].combine_chunks()), "\n")
    first, last = lines.take(pa.array(cuts[:-1])), lines.take(pa.array(cuts[1:] - 1))
    columns = [first["file"], first["place"], first["before"], last["after"]]
    return pa.RecordBatch.from_arrays([*[c.combine_chunks() for c in columns], text], ["file", "place", "begun", "open", "text"])


def csv_records(spark: SparkSession, path: str, file_number: Column) -> DataFrame:
    """``position, text`` of every record below ``path``, headers included; positions grow
    along a file and from file to file by ``file_number``, an expression over ``_metadata``.

    For files in which a field that holds quotes is quoted and its quotes are doubled, as CSV
    writers do it. Line ends within fields become ``\\n``. Files hold up to a terabyte each."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        file_number.cast("long").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.regexp_replace("value", "\r$", "").alias("value"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    counted = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
    # One row for each block of a file, by default 128 MB: a millionth of the text at most.
    blocks = counted.select("file", "start", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("inside"),
                            (F.sum("quotes").over(earlier.rowsBetween(Window.unboundedPreceding, 0)) % 2 == 1).alias("_cut"))

    def cut(some: DataFrame) -> DataFrame:
        placed = lines.join(F.broadcast(some.select("file", "start", "inside")), ["file", "start"])
        return placed.select("file", "start", "inside", "value").mapInArrow(
            cut_lines, "file long, place long, begun boolean, open boolean, text string")

    position = (F.shiftleft("file", PLACE_BITS) + F.col("place")).alias("position")
    whole = cut(blocks).where("NOT begun AND NOT open").select(position, "text")
    # Only blocks that start or end within quotes are read again for the pieces at their ends.
    parts = cut(blocks.where("inside OR _cut")).where("begun OR open")
    record = F.count_if(~F.col("begun")).over(Window.partitionBy("file").orderBy("place"))
    joined = (parts.withColumn("_record", record).groupBy("file", "_record")
              .agg(F.min("place").alias("place"), F.sort_array(F.collect_list(F.struct("place", "text"))).alias("_parts"))
              .select(position, F.array_join("_parts.text", "\n").alias("text")))
    return whole.unionByName(joined)

"""Packing documents into fixed-length training sequences, online and in
bounded space.

Each partition keeps ``open_windows`` windows. Whole windows are cut off a long
document at once; what remains goes to the open window it fills best. When none
has room, the fullest is topped up with the head of the piece and emitted. At
the end of a partition the open windows are merged into full ones, and the one
window left per partition is merged with those of other partitions.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored
from marquee.llm.tokens import library_encoder

OPEN_WINDOWS = 32
# A gap smaller than this is padded rather than filled with a scrap of a document.
SMALLEST_CUT = 4
# Texts of a batch that are unpacked at once.
TEXTS_HELD = 512
# Partitions whose last windows are merged by one task.
MERGED_TOGETHER = 1024

PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


class Packer:
    """Places pieces ``(doc_id, start, ids, doc_tokens)`` into windows of
    ``size`` ids; finished windows are rows of ``PIECE`` in ``done``."""

    def __init__(self, size: int, open_windows: int, first_sequence: int):
        self.size, self.open_windows, self.next_sequence = size, open_windows, first_sequence
        self.windows: list[tuple[int, list]] = []
        self.done: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        total, whole = len(ids), len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            self._emit([(doc_id, start, ids[start:start + self.size], total)])
        if total > whole:
            self._place((doc_id, whole, ids[whole:], total))

    def _place(self, piece: tuple) -> None:
        need = len(piece[2])
        fitting = [(self.size - used, k) for k, (used, _) in enumerate(self.windows) if self.size - used >= need]
        if fitting:
            _, k = min(fitting)
            used, pieces = self.windows[k]
            pieces.append(piece)
            if used + need == self.size:
                self._emit(pieces)
                del self.windows[k]
            else:
                self.windows[k] = (used + need, pieces)
            return
        if len(self.windows) >= self.open_windows:
            k = max(range(len(self.windows)), key=lambda i: self.windows[i][0])
            used, pieces = self.windows.pop(k)
            piece = self._top_up(used, pieces, piece)
            self._emit(pieces)
        self.windows.append((len(piece[2]), [piece]))

    def _top_up(self, used: int, pieces: list, piece: tuple) -> tuple:
        """Move the head of ``piece`` into the gap; returns what is left of it."""
        doc_id, start, ids, total = piece
        head = min(self.size - used, len(ids) - SMALLEST_CUT)
        if head < SMALLEST_CUT:
            return piece
        pieces.append((doc_id, start, ids[:head], total))
        return doc_id, start + head, ids[head:], total

    def finish(self) -> None:
        """Merge the open windows; at most one window stays short."""
        rest = sorted(self.windows, key=lambda w: w[0])
        self.windows, self.open_windows = [], 1
        for _, pieces in rest:
            for piece in pieces:
                self._place(piece)
        for _, pieces in self.windows:
            self._emit(pieces)
        self.windows = []

    def _emit(self, pieces: list) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.done.append((doc_id, start, len(ids), zlib.crc32(np.ascontiguousarray(ids, "<u4")), total,
                              self.next_sequence, offset))
            offset += len(ids)
        self.next_sequence += 1


def pack(docs: DataFrame, path: str, size: int = 1024, end_id: int = 0,
         open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset``. Every id of every document, its end id
    included, lies in exactly one piece; pieces of a sequence follow each other
    without gaps. A null or empty text is its end id alone; repeated rows are
    packed each; an empty table gives no rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(path)
        packer = Packer(size, open_windows, TaskContext.get().partitionId() << 40)

        def flush() -> pa.RecordBatch:
            columns = list(zip(*packer.done)) or [()] * len(PIECE)
            packer.done = []
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], PIECE)

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_HELD):
                some = batch.slice(at, TEXTS_HELD)
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist())):
                    packer.add(doc_id, np.append(ids, np.uint32(end_id)))
            yield flush()
        packer.finish()
        yield flush()

    rows = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    placed = stored(rows.mapInArrow(run, ", ".join(f"{c} long" for c in PIECE)), "packed")
    return merge_short(placed, size)


def merge_short(placed: DataFrame, size: int) -> DataFrame:
    """Put the short windows that partitions ended with together, best fit
    first. There is at most one per partition (and the few whose gap was too
    small to fill), and ``MERGED_TOGETHER`` partitions meet in one task."""
    filled = placed.groupBy("sequence_id").agg(F.sum("length").alias("filled"))
    short = filled.where(F.col("filled") <= size - SMALLEST_CUT)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        bins: list[list[int]] = []
        moved = []
        for sequence, length in group.sort_values(["filled", "sequence_id"], ascending=[False, True])[["sequence_id", "filled"]].itertuples(index=False):
            fitting = [b for b in bins if b[1] + length <= size]
            target = max(fitting, key=lambda b: b[1]) if fitting else None
            if target is None:
                bins.append([sequence, length])
                continue
            moved.append((sequence, target[0], target[1]))
            target[1] += length
        return pd.DataFrame(moved, columns=["sequence_id", "into", "shift"])

    group = F.shiftright("sequence_id", 40) / F.lit(MERGED_TOGETHER)
    moves = short.groupBy(group.cast("long").alias("_g")).applyInPandas(merge, "sequence_id long, into long, shift long")
    return placed.join(moves, "sequence_id", "left").select(
        *PIECE[:5], F.coalesce("into", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))

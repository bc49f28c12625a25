"""Length-delimited binary files of token ids with an offset index.

A file is a run of frames: payload length (unsigned 64-bit, little-endian),
masked checksum of those eight bytes, payload, masked checksum of the payload.
A payload is the document id (signed 64-bit) and its token ids, two bytes each
where the vocabulary allows, else four. Beside every file lies an index of
``doc_id, position, size`` entries, so that readers can fetch records in any
order. Checksums are CRC-32, rotated and offset like those of other framed
formats, so that a checksum stored in a payload does not check itself.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.files import existing_file, new_file
from marquee.llm.tokens import library_encoder
from marquee.session import scratch_path

MASK_DELTA = 0xA282EAD8
ENTRY = "<qqq"


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def read_frame(file: BinaryIO) -> bytes | None:
    """The next payload, or None at the end; ValueError if a check fails."""
    head = file.read(12)
    if not head:
        return None
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked(head[:8]):
        raise ValueError("damaged length")
    size = struct.unpack("<Q", head[:8])[0]
    payload, check = file.read(size), file.read(4)
    if len(payload) < size or len(check) < 4 or struct.unpack("<I", check)[0] != masked(payload):
        raise ValueError("damaged payload")
    return payload


def write_records(docs: DataFrame, folder: str, path: str, end_id: int, wide: bool = False) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the documents in
    ascending id order over files that are in that order too. Returns the files
    as ``part, file, tokens``. ``wide`` keeps ids in four bytes, for
    vocabularies beyond 65,536 entries."""
    kind = "<u4" if wide else "<u2"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, tokens, position = TaskContext.get().partitionId(), 0, 0
        encoder, name = library_encoder(path), f"tokens-{part:06d}.rec"
        with new_file(folder, name) as out, new_file(folder, f"{name}.idx") as index:
            for batch in batches:
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                    ids = np.append(ids, np.uint32(end_id))
                    if not wide and ids.max() > 0xFFFF:
                        raise ValueError("an id needs more than two bytes; write with wide=True")
                    data = frame(struct.pack("<q", doc_id) + ids.astype(kind).tobytes())
                    out.write(data)
                    index.write(struct.pack(ENTRY, doc_id, position, len(data)))
                    position, tokens = position + len(data), tokens + len(ids)
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "file": [name],
                                          "tokens": pa.array([tokens], pa.int64())})

    rows = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(run, "part long, file string, tokens long")


def read_index(folder: str, file: str) -> list[tuple[int, int, int]]:
    """``doc_id, position, size`` of every record of ``file``, in file order."""
    with existing_file(folder, f"{file}.idx") as index:
        return list(struct.iter_unpack(ENTRY, index.read()))


def read_records(files: DataFrame, folder: str, wide: bool = False) -> DataFrame:
    """Read ``files`` (``file`` and ``first``, the ids before it) back:
    ``doc_id, start, n_tokens, ids_crc32`` per record, in file order."""
    kind = "<u4" if wide else "<u2"
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start in (r for b in batches for r in zip(*[c.to_pylist() for c in b.columns])):
            rows = []
            with existing_file(folder, file) as source:
                while (payload := read_frame(source)) is not None:
                    ids = np.frombuffer(payload, kind, offset=8)
                    rows.append((struct.unpack_from("<q", payload)[0], start, len(ids), zlib.crc32(ids.astype("<u4"))))
                    start += len(ids)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return files.select("file", "first").mapInArrow(run, ", ".join(f"{c} long" for c in names))


def record_round_trip(docs: DataFrame, path: str, end_id: int = 1) -> DataFrame:
    """Write all documents below the shared folder and describe them from the
    files. Null and empty texts are their end id alone; repeated rows are written
    each; an empty table gives no rows."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "records")
    written = sorted(write_records(docs, folder, path, end_id).collect())
    firsts, total = [], 0
    for _, file, tokens in written:
        firsts.append((file, total))
        total += tokens
    files = spark.createDataFrame(firsts, "file string, first long").repartition(max(1, len(firsts)))
    return read_records(files, folder)

"""WARC archives: writing pages with revisit records, and a reader that
salvages what it can from damaged files.

Archives are gzip files with one member per record. The reader checks each
member's checksum and each record's version line and length; after a failed
check it searches for the next gzip member or version line, goes on from there
and reports the bytes it left out.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.files import existing_file, new_file
from marquee.session import scratch_path

MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
READ_BYTES = 1 << 20
SMALLEST_REVISIT = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NOT_IN_HEADER = re.compile(r"[\x00-\x1f\x7f]")


@dataclass
class Record:
    headers: dict[str, str]
    block: bytes


@dataclass
class Gap:
    """Bytes ``start`` to ``end`` of a file that held no readable record."""
    start: int
    end: int
    reason: str


def page_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One uncompressed record: an HTTP response with its payload, or a revisit
    that keeps only the HTTP header and names the page holding the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": _NOT_IN_HEADER.sub("", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return VERSION + b"1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def member(record: bytes, level: int = 3) -> bytes:
    """``record`` as one gzip member."""
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def parse(data: bytes, at: int = 0) -> tuple[Record, int]:
    """The record at ``at`` in ``data`` and where it ends; ValueError if a check fails."""
    end = data.find(b"\r\n\r\n", at) if data.startswith(VERSION, at) else -1
    if end < 0:
        raise ValueError("no version line")
    lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = headers.get("Content-Length", "")
    if not size.isdecimal():
        raise ValueError("no content length")
    start, stop = end + 4, end + 4 + int(size)
    if data[stop:stop + 4] != b"\r\n\r\n":
        raise ValueError("length does not lead to the record's end")
    return Record(headers, data[start:stop]), stop + 4


@dataclass
class SalvageReader:
    """Iterates over the records of ``file``; unreadable stretches are listed in
    ``gaps``. Holds one record and one read buffer at a time."""
    file: BinaryIO
    gaps: list[Gap] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.data, self.at, self.ended = b"", 0, False

    def _more(self) -> bool:
        new = b"" if self.ended else self.file.read(READ_BYTES)
        self.ended = not new
        self.data += new
        return bool(new)

    def _drop(self, n: int) -> None:
        self.data, self.at = self.data[n:], self.at + n

    def __iter__(self) -> Iterator[Record]:
        lost, reason = None, ""
        while self.data or self._more():
            try:
                records, used = self._read()
            except ValueError as error:
                if lost is None:
                    lost, reason = self.at, str(error)
                self._seek()
                continue
            if lost is not None:
                self.gaps.append(Gap(lost, self.at, reason))
                lost = None
            self._drop(used)
            yield from records
        if lost is not None:
            self.gaps.append(Gap(lost, self.at, reason))

    def _seek(self) -> None:
        """Go to the next place after this one where a member or record may begin."""
        start = 1
        while True:
            found = [i for i in (self.data.find(MEMBER, start), self.data.find(VERSION, start)) if i >= 0]
            if found:
                return self._drop(min(found))
            keep = len(VERSION) - 1
            self._drop(max(len(self.data) - keep, 0) if not self.ended else len(self.data))
            start = 0
            if not self._more():
                return self._drop(len(self.data))

    def _read(self) -> tuple[list[Record], int]:
        while len(self.data) < len(VERSION) and self._more():
            pass
        if self.data.startswith(MEMBER):
            return self._member()
        while True:
            try:
                record, used = parse(self.data)
                return [record], used
            except ValueError:
                if not self.data.startswith(VERSION) or not self._wanted():
                    raise

    def _wanted(self) -> bool:
        """Read on if the record at hand may go past the buffer."""
        end = self.data.find(b"\r\n\r\n")
        size = re.search(rb"\r\nContent-Length: *(\d+)", self.data[:end]) if end >= 0 else None
        short = end < 0 and len(self.data) < READ_BYTES or size is not None and len(self.data) < end + 8 + int(size[1])
        return short and self._more()

    def _member(self) -> tuple[list[Record], int]:
        """All readable records of the member at hand, also of a damaged or cut one,
        and the bytes of it that could be unpacked."""
        unpacker, parts, fed, failure = zlib.decompressobj(31), [], 0, ""
        try:
            while not unpacker.eof:
                if fed == len(self.data) and not self._more():
                    failure = "file ends inside a member"
                    break
                chunk = self.data[fed:fed + READ_BYTES]
                parts.append(unpacker.decompress(chunk))
                fed += len(chunk)
        except zlib.error as error:
            failure = f"damaged member: {error}"
            more, fed = self._up_to_damage(fed)
            parts.append(more)
        plain, records, gaps, at = b"".join(parts), [], [], 0
        while at < len(plain):
            try:
                record, at = parse(plain, at)
                records.append(record)
            except ValueError as error:
                start, at = at, plain.find(VERSION, at + 1)
                at = len(plain) if at < 0 else at
                if gaps and gaps[-1][1] == start:
                    start, error = gaps.pop()[::2]
                gaps.append((start, at, error))
        if not records and (failure or plain):
            raise ValueError(failure or str(gaps[0][2]))
        used = fed - len(unpacker.unused_data)
        self.gaps += [Gap(self.at, self.at + used, f"{failure or error}; bytes {a} to {b} of the unpacked member") for a, b, error in gaps]
        return records, used

    def _up_to_damage(self, fed: int) -> tuple[bytes, int]:
        """What the member's bytes from ``fed`` to the damaged one unpack to, and
        the damaged one's place."""
        unpacker, parts = zlib.decompressobj(31), []
        unpacker.decompress(self.data[:fed])
        try:
            while fed < len(self.data):
                parts.append(unpacker.decompress(self.data[fed:fed + 1]))
                fed += 1
        except zlib.error:
            pass
        return b"".join(parts), fed


def with_first_copy(pages: DataFrame, smallest: int = SMALLEST_REVISIT) -> DataFrame:
    """``page_id, url, html, digest, refers_to``: of pages whose payloads are equal
    and at least ``smallest`` bytes, all but the one with the smallest id refer to it."""
    rows = pages.where(F.col("page_id").isNotNull()).select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2(F.encode("html", "utf-8"), 256))
    first = (rows.where(F.octet_length("html") >= smallest).groupBy(F.col("digest").alias("_d"))
             .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    refers = F.when(F.col("_first") < F.col("page_id"), F.col("_first"))
    return rows.join(first, rows["digest"] == first["_d"], "left").select(*rows.columns, refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one archive per partition of ``with_first_copy`` and return its
    files as ``file, records``; a partition without pages writes none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, count = f"pages-{TaskContext.get().partitionId():06d}.warc.gz", 0
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        with new_file(folder, name) as out:
            for batch in (b for source in ([first], batches) for b in source):
                for page_id, url, html, digest, refers_to in zip(*batch.columns):
                    out.write(member(page_record(page_id.as_py(), url.as_py(), html.as_py().encode(),
                                                 digest.as_py(), refers_to.as_py())))
                count += batch.num_rows
        yield pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([count], pa.int64())})

    return pages.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(run, "file string, records long")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """The page of every readable record of ``files`` (column ``file``) below
    ``folder``, and a row with ``record_type`` ``gap`` for every stretch of bytes
    left out: ``page_id, payload_bytes, payload_digest, record_type, refers_to,
    file, gap_start, gap_end, note``."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file", "gap_start", "gap_end", "note"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def number(text: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", text or "")
        return int(found[1]) if found else None

    def row(record: Record, file: str) -> tuple:
        head, _, payload = record.block.partition(b"\r\n\r\n")
        stated = record.headers.get("WARC-Payload-Digest", "").removeprefix("sha256:")
        size = re.search(rb"\r\nContent-Length: (\d+)", head)
        kind, note = record.headers.get("WARC-Type"), None
        if kind == "response":
            digest = hashlib.sha256(payload).hexdigest()
            note = None if digest == stated else "payload differs from its stated digest"
            stated, length = digest, len(payload)
        else:
            length = int(size[1]) if size else None
        return (number(record.headers.get("WARC-Record-ID")), length, stated, kind,
                number(record.headers.get("WARC-Refers-To")), file, None, None, note)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for file in (f for batch in batches for f in batch.column(0).to_pylist()):
            with existing_file(folder, file) as source:
                reader, rows = SalvageReader(source), []
                for record in reader:
                    rows.append(row(record, file))
                    if len(rows) == 5000:
                        yield batch_of(rows)
                        rows = []
            rows += [(None, None, None, "gap", None, file, g.start, g.end, g.reason) for g in reader.gaps]
            if rows:
                yield batch_of(rows)

    schema = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
              "file string, gap_start long, gap_end long, note string")
    return files.select("file").mapInArrow(run, schema)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all pages to archives below the shared folder and read them back:
    one row per page. Null html is an empty payload; repeated rows are archived
    each, and of equal payloads the row with the smallest id is the response."""
    spark = pages.sparkSession
    folder = scratch_path(spark, "warc")
    written = write_archives(with_first_copy(pages), folder).collect()
    files = spark.createDataFrame(written, "file string, records long")
    # One task per archive.
    back = read_archives(files.repartition(max(1, len(written))), folder)
    return back.where("record_type != 'gap'").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

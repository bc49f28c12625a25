"""Alignment of two tokenizations of the same texts.

Both vocabularies cut the same bytes, so a token is a byte range. Texts are
aligned a slice at a time: as-of joins, keyed by document, find for each token
start the token of the other side that covers it. The later start of two
overlapping tokens always lies in the earlier one, so the joins of both
directions together give all overlaps. Where tokens of both sides start at the
same byte, the ones before end at the same byte too, which cuts the text into
groups.

How often two ids overlap in the whole corpus is counted from each slice's own
counts, and every slice then looks up the pairs that it holds. Neither texts nor
links are moved between tasks: a slice's links wait in a file of their own.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.files import existing_file, new_file
from marquee.llm.tables import stored
from marquee.llm.tokens import byte_symbols
from marquee.session import scratch_path

# Characters of text that are aligned at once; a longer text is a slice of its own.
SLICE = 2_000_000
MAX_REMEMBERED = 400_000
LOW = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)

_MIXED_SPACE = re.compile(r"\s\s")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")


def words(text: str) -> list[str]:
    """Cut before each run of white space that follows a word and starts with a
    space. No token of either vocabulary crosses such a cut."""
    if _MIXED_SPACE.search(text):
        return _BEFORE_SPACE.split(text)
    head, *rest = text.split(" ")
    return [head, *[" " + word for word in rest]] if head else [" " + word for word in rest]


class TwoVocabularies:
    """Encodes texts, each with a space put before it, by a byte-level vocabulary
    (side A) and by a sentence-piece model that adds that space itself (side B).
    Special tokens inside texts are plain text. Words seen before are remembered."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_path)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_path)
        byte_of = {s: b for b, s in enumerate(byte_symbols())}
        self.bytes_a = {i: bytes(byte_of.get(c, 63) for c in token) for token, i in self.a.get_vocab().items()}
        piece = lambda i: bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
        self.bytes_b = {i: piece(i) for i in range(self.b.get_piece_size())}
        self.space = self.b.piece_to_id("▁")
        # Ids and byte lengths of each word's tokens, packed into 64 bits each.
        self.known_a: dict[str, bytes] = {}
        self.known_b: dict[str, bytes] = {}
        self.unlike: set[str] = set()

    def learn(self, new: list[str]) -> None:
        found = zip(new, self.a.encode_batch_fast(new, add_special_tokens=False), self.b.encode([w[1:] for w in new], num_threads=1))
        for word, own, other in found:
            a, b, data = own.ids, other if len(word) > 1 else [self.space], word.encode()
            parts_a, parts_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
            if b"".join(parts_a) != data or b"".join(parts_b) != data:
                self.unlike.add(word)
            self.known_a[word] = np.array([i << 32 | len(p) for i, p in zip(a, parts_a)], "<u8").tobytes()
            self.known_b[word] = np.array([i << 32 | len(p) for i, p in zip(b, parts_b)], "<u8").tobytes()

    def align(self, texts: Sequence[str | None]) -> Alignment:
        cut = [words(" " + text) if text else [] for text in texts]
        new = set().union(*cut).difference(self.known_a)
        if new:
            if len(self.known_a) > MAX_REMEMBERED:
                self.known_a, self.known_b, self.unlike = {}, {}, set()
                new = set().union(*cut)
            self.learn(list(new))
        if self.unlike:
            cut = [parts if self.unlike.isdisjoint(parts) else [] for parts in cut]
        sizes = [len(text.encode()) + 1 if parts else 0 for text, parts in zip(texts, cut)]
        firsts = np.cumsum([0, *sizes])[:-1]
        packed = [np.frombuffer(b"".join(map(known.__getitem__, chain.from_iterable(cut))), "<u8") for known in (self.known_a, self.known_b)]
        return Alignment(*[Tokens(p, firsts) for p in packed])


class Tokens:
    """One side's tokens of many documents in order: ``ids``, ``starts`` in the
    bytes of all documents together, and ``ends``, the tokens up to each document's end."""

    def __init__(self, packed: np.ndarray, firsts: np.ndarray):
        self.ids, sizes = (packed >> HALF).astype(np.int64), (packed & LOW).astype(np.int64)
        self.starts = np.cumsum(sizes) - sizes
        self.ends = np.append(np.searchsorted(self.starts, firsts[1:]), len(packed)) if len(firsts) else np.empty(0, np.int64)
        self.counts = np.diff(self.ends, prepend=0)

    def frame(self) -> pd.DataFrame:
        return pd.DataFrame({"at": self.starts, "document": np.repeat(np.arange(len(self.counts)), self.counts), "token": np.arange(len(self.ids))})


@dataclass
class Alignment:
    a: Tokens
    b: Tokens

    def __post_init__(self):
        a, b = self.a.frame(), self.b.frame()
        cover = lambda x, y: pd.merge_asof(x, y[["at", "document", "token"]], on="at", by="document", suffixes=("", "_over"))["token_over"].to_numpy(np.int64)
        self.over_a, self.over_b = cover(a, b), cover(b, a)
        # Tokens of each side that start where one of the other side does.
        self.meets_a = self.b.starts[self.over_a] == self.a.starts
        self.meets_b = self.a.starts[self.over_b] == self.b.starts

    @cached_property
    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of overlapping tokens in A and in B, document by document, and
        the number of links up to each document's end."""
        later = np.flatnonzero(~self.meets_b)
        left = np.concatenate([np.arange(len(self.a.ids)), self.over_b[later]])
        right = np.concatenate([self.over_a, later])
        order = np.argsort(left, kind="stable")
        ends = np.searchsorted(left[order], self.a.ends)
        return left[order], right[order], ends

    @cached_property
    def n_groups(self) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(self.meets_a))[self.a.ends], prepend=0)

    def groups(self) -> Iterator[str]:
        """Each document's groups as text: A ids, then B ids, as in ``1,2|3;4|5,6``."""
        first_a, first_b = np.flatnonzero(self.meets_a), np.flatnonzero(self.meets_b)
        group_a, group_b = np.cumsum(self.meets_a) - 1, np.cumsum(self.meets_b) - 1
        # A group's A tokens stand after all B tokens before it, its B tokens after its A tokens.
        at_a = np.arange(len(group_a)) + first_b[group_a]
        at_b = np.arange(len(group_b)) + np.append(first_a, len(group_a))[group_b + 1]
        last_a, last_b = np.append(self.meets_a[1:], True), np.append(self.meets_b[1:], True)
        row = np.empty(len(at_a) + len(at_b), np.int64)
        row[at_a] = 3 * self.a.ids + last_a
        row[at_b] = 3 * self.b.ids + 2 * last_b
        names, start = decimals(), 0
        for end in (self.a.ends + self.b.ends).tolist():
            yield "".join(map(names.__getitem__, row[start:end].tolist()))[:-1]
            start = end


@lru_cache(maxsize=1)
def decimals(largest: int = 1 << 17) -> list[str]:
    """Every id followed by a comma, a bar or a semicolon."""
    return [f"{i}{sign}" for i in range(largest) for sign in ",|;"]


@lru_cache(maxsize=1)
def vocabularies(byte_path: str, piece_path: str) -> TwoVocabularies:
    """One per worker process."""
    return TwoVocabularies(byte_path, piece_path)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Ids and texts of documents with about ``SLICE`` characters together."""
    for batch in batches:
        texts = batch.column(1).to_pylist()
        start, size = 0, 0
        for at, text in enumerate(texts):
            size += len(text or "")
            if size >= SLICE or at == len(texts) - 1:
                yield batch.column(0).slice(start, at + 1 - start), texts[start:at + 1]
                start, size = at + 1, 0


def token_links(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``doc_id, a_ids, b_ids, links`` of every document: the ids of both sides and
    the positions ``a, b`` of all overlapping tokens. Without tokens all are empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies(byte_path, piece_path)
        lists = lambda values, ends: pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values)
        for ids, texts in slices(batches):
            found = both.align(texts)
            left, right, ends = found.links
            sizes = np.diff(ends, prepend=0)
            own = [pa.array((p - np.repeat(side.ends - side.counts, sizes)).astype(np.int32)) for p, side in ((left, found.a), (right, found.b))]
            yield pa.RecordBatch.from_arrays(
                [ids, *[lists(pa.array(s.ids.astype(np.int32)), s.ends) for s in (found.a, found.b)],
                 lists(pa.StructArray.from_arrays(own, ["a", "b"]), ends)], ["doc_id", "a_ids", "b_ids", "links"])

    rows = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    return rows.mapInArrow(run, "doc_id long, a_ids array<int>, b_ids array<int>, links array<struct<a: int, b: int>>")


def compare(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How well both tokenizations agree, per document: ``doc_id, n_a, n_b, n_groups,
    n_links, n_best, count_sum, groups_sha256``.

    The count of an id pair is its number of links in all documents. ``count_sum``
    adds it up over a document's links, and ``n_best`` counts the links whose B id
    has no more frequent partner. Null and empty texts, and those that either side
    does not give back byte for byte, have no tokens. Repeated rows count each; an
    empty table gives no rows."""
    folder = scratch_path(docs.sparkSession, "token-links")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, part = vocabularies(byte_path, piece_path), TaskContext.get().partitionId()
        for number, (ids, texts) in enumerate(slices(batches)):
            found = both.align(texts)
            left, right, ends = found.links
            pairs, codes, counts = np.unique(found.a.ids[left] << 32 | found.b.ids[right], return_inverse=True, return_counts=True)
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.groups()]
            table = pa.table({"doc_id": ids, "n_a": found.a.counts, "n_b": found.b.counts, "n_groups": found.n_groups, "groups_sha256": digests,
                              "links": pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(codes.astype(np.int32)))})
            with new_file(folder, f"{part}-{number}.parquet") as out:
                pq.write_table(table, out, compression="zstd")
            # A slice without links still has documents to report.
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{part}-{number}"] * (len(pairs) + 1)), pa.array(np.append(-1, pairs)), pa.array(np.append(0, counts))], ["slice", "pair", "n"])

    rows = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    pairs = stored(rows.mapInArrow(run, "slice string, pair long, n long"), "id-pairs")
    # A B id has at most as many partners as side A has ids.
    other = Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1))
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("best", F.col("total") == F.max("total").over(other))

    def finish(key: tuple, found: pa.Table) -> pa.Table:
        found = found.sort_by("pair")
        counts, best = found["total"].to_numpy()[1:], found["best"].to_numpy()[1:]
        with existing_file(folder, f"{key[0].as_py()}.parquet") as source:
            table = pq.read_table(pa.BufferReader(source.read()))
        links = table["links"].combine_chunks()
        codes, ends = links.flatten().to_numpy(), links.offsets.to_numpy()
        over = lambda values: np.diff(np.append(0, np.cumsum(values[codes], dtype=np.int64))[ends])
        return pa.table([table["doc_id"], *[table[c] for c in ("n_a", "n_b", "n_groups")], pa.array(np.diff(ends).astype(np.int64)),
                         pa.array(over(best)), pa.array(over(counts)), table["groups_sha256"]],
                        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    looked = pairs.select("slice", "pair").join(totals, "pair").select("slice", "pair", "total", "best")
    return looked.groupBy("slice").applyInArrow(
        finish, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")

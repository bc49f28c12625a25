"""Byte-pair encoding and decoding by contiguous rank arrays.

A word is held as the list of its parts and the list of ranks of adjacent
parts. The smallest rank is found by a scan, its boundary deleted and the two
ranks beside it looked up again, until no adjacent pair can merge. Words are
short, so the scan is cheaper than any ordered structure; beyond ``LONG_WORD``
bytes the same merges are taken from a heap, because scans cost the square of
the length there.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from marquee.llm.tokens import ChunkEncoder, byte_symbols, flatten

# Contractions, words, numbers and symbols with one leading space, white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_WORD = 400
NO_MERGE = 1 << 62
MAX_KNOWN_WORDS = 400_000


class BytePairCodec:
    """Encoder and decoder over a byte-level vocabulary file in the tokenizers
    library's JSON format. Strings of special tokens in a text become their ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        symbols = byte_symbols()
        self.byte_ids = [vocab[s] for s in symbols]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        # (left id, right id) -> rank and merged id, each packed into one integer.
        self.merge_of = {vocab[a] << 32 | vocab[b]: rank << 32 | vocab[a + b] for rank, (a, b) in enumerate(pairs)}
        byte_of = {s: b for b, s in enumerate(symbols)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items()}
        self.bytes_of |= {i: token.encode() for token, i in special.items()}
        self.special = special
        self.special_split = regex.compile(f"({'|'.join(map(regex.escape, sorted(special, key=len, reverse=True)))})") if special else None
        self.words = regex.compile(WORD_PATTERN)
        self.known: dict[str, list[int]] = {}
        self.encoder = ChunkEncoder(lambda new: [self._chunk(c) for c in new])

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """Ids of each whole text (null: none)."""
        return self.encoder.encode(texts)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")

    def _chunk(self, chunk: str) -> list[int]:
        pieces = self.special_split.split(chunk) if self.special_split else [chunk]
        return flatten([[self.special[p]] if p in self.special else self._words(p) for p in pieces if p])

    def _words(self, text: str) -> list[int]:
        found = self.words.findall(text)
        known = self.known
        if len(known) > MAX_KNOWN_WORDS:
            known.clear()
        for word in found:
            if word not in known:
                data = word.encode()
                known[word] = self.merge(data) if len(data) <= LONG_WORD else self.merge_long(data)
        return known[found[0]] if len(found) == 1 else flatten([known[w] for w in found])

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word by scans over the contiguous rank array."""
        look = self.merge_of.get
        parts = [self.byte_ids[b] for b in word]
        ranks = [look(a << 32 | b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while ranks:
            best = min(ranks)
            if best == NO_MERGE:
                break
            i = ranks.index(best)
            merged = parts[i] = best & 0xFFFFFFFF
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = look(parts[i - 1] << 32 | merged, NO_MERGE)
            if i < len(ranks):
                ranks[i] = look(merged << 32 | parts[i + 1], NO_MERGE)
        return parts

    def merge_long(self, word: bytes) -> list[int]:
        """The same merges for a long word: a heap of (rank, position) over a
        linked list of parts; entries whose pair has changed are skipped."""
        look = self.merge_of.get
        parts: list[int | None] = [self.byte_ids[b] for b in word]
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))

        def entry(i: int) -> tuple[int, int, int] | None:
            if i < 0 or after[i] >= len(parts):
                return None
            pair = parts[i] << 32 | parts[after[i]]
            found = look(pair)
            return None if found is None else (found, i, pair)

        heap = [e for e in map(entry, range(len(parts))) if e]
        heapq.heapify(heap)
        while heap:
            found, i, pair = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= len(parts) or parts[i] << 32 | parts[j] != pair:
                continue
            parts[i], parts[j] = found & 0xFFFFFFFF, None
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for e in (entry(before[i]), entry(i)):
                if e:
                    heapq.heappush(heap, e)
        return [p for p in parts if p is not None]


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """One codec per worker process and vocabulary file."""
    return BytePairCodec(path)


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids``: token ids of every whole text. Null and empty texts have
    no ids; repeated rows are encoded each; other columns are not read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in batches:
            ids = [a.astype("i4") for a in own.encode(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], [id_col, "ids"])

    rows = docs.select(id_col, text_col).where(docs[id_col].isNotNull())
    return rows.mapInArrow(run, f"`{id_col}` long, ids array<int>")


def decode_ids(encoded: DataFrame, path: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col, text`` from the ``ids`` column of ``encode_texts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in batches:
            texts = [own.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [id_col, "text"])

    return encoded.select(id_col, "ids").mapInArrow(run, f"`{id_col}` long, text string")


def round_trip_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode every whole text and keep only digests of both, so that
    no ids travel back into the engine: ``doc_id, n_tokens``, SHA-256 of the
    decimal ids joined by commas and of the decoded text. Null text: empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        decimal = {i: str(i) for i in own.bytes_of}.__getitem__
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for ids in map(np.ndarray.tolist, own.encode(batch.column(1).to_pylist())):
                counts.append(len(ids))
                encoded.append(hashlib.sha256(",".join(map(decimal, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(own.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select("doc_id", "text").where(docs["doc_id"].isNotNull())
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

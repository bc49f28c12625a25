"""Token ids of whole texts, remembering the ids of text chunks seen before.

A text is cut before every single space between words. No token of the
supported vocabularies spans such a cut, so the ids of a text are the ids of its
chunks one after another, and a chunk that recurs is encoded once per worker.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np

# White space as the tokenizers' patterns define it (Unicode White_Space).
SPACE = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE_RUN = re.compile(r"\s (?!\S)")
_RUN_AND_WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

# Signs that form tokens of their own after a word, and the end of Latin-1. Signs
# of contractions and of special tokens are left out.
SIGNS = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"
LAST_LATIN = "\xff"

# Chunks remembered per worker before a new memory is begun; it takes over what is still
# in use from the last one. The two hold about 90 MB.
MAX_REMEMBERED = 300_000
# Texts whose unseen chunks are encoded in one call.
TOGETHER = 64


def chunks(text: str) -> list[str]:
    """Cut ``text`` where no token can cross: before a space between two words,
    or, where white space comes in runs, before each whole run."""
    if _SPACE_RUN.search(text):
        return _RUN_AND_WORD.findall(text)
    head, *rest = text.split(" ")
    return [head, *[" " + word for word in rest]]


def pieces(chunk: str) -> list[str]:
    """Cut an unseen chunk further where no token can cross: around a line break
    between two words, and between a word and the signs after it."""
    lines = chunk.split("\n")
    if len(lines) > 1 and not all(a and b and not a[-1].isspace() and not b[0].isspace() for a, b in zip(lines, lines[1:])):
        return [chunk]
    found = []
    for line in lines:
        word = line.rstrip(SIGNS)
        if word and len(word) < len(line) and word[-1].isalpha() and word[-1] <= LAST_LATIN:
            found += [word, line[len(word):], "\n"]
        else:
            found += [line, "\n"]
    return found[:-1]


class ChunkEncoder:
    """Encodes texts with ``encode_new``, which maps a list of unseen chunks to
    their ids and is only called for chunks not in memory."""

    def __init__(self, encode_new: Callable[[list[str]], Sequence[Sequence[int]]]):
        self.encode_new = encode_new
        self.known: dict[str, bytes] = {}
        self.last: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """Ids of each whole text as unsigned 32-bit integers (null: none)."""
        for at in range(0, len(texts), TOGETHER):
            cut = [chunks(text) if text else [] for text in texts[at:at + TOGETHER]]
            if len(self.known) > MAX_REMEMBERED:
                self.last, self.known = self.known, {}
            known, last = self.known, self.last
            new = set().union(*cut).difference(known)
            again = last.keys() & new
            known.update((chunk, last[chunk]) for chunk in again)
            if new := new - again:
                self._learn(new)
            for parts in cut:
                yield np.frombuffer(b"".join(map(known.__getitem__, parts)), "<u4")

    def _learn(self, new: set[str]) -> None:
        known = self.known
        made = {c: p for c in new if len(p := pieces(c)) > 1}
        order = list(new.difference(made).union(*made.values()).difference(known))
        for chunk, ids in zip(order, self.encode_new(order)):
            known[chunk] = array("I", ids).tobytes()
        for chunk, parts in made.items():
            known[chunk] = b"".join([known[p] for p in parts])


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def library_encoder(path: str) -> ChunkEncoder:
    """One encoder per worker process over a vocabulary of the tokenizers library."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    model, spell = tokenizer.model, word_spelling(tokenizer)

    def encode_new(new: list[str]) -> list[list[int]]:
        """Plain words go straight to the vocabulary's model; anything else through
        the library's whole sequence of steps."""
        words = [w if (w := spell(c)) else None for c in new]
        rest = iter(tokenizer.encode_batch_fast([c for c, w in zip(new, words) if not w], add_special_tokens=False))
        return [[t.id for t in model.tokenize(w)] if w else next(rest).ids for w in words]

    return ChunkEncoder(encode_new)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level
    vocabulary: itself if printable in Latin-1, else the next free one from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in printable else next(free)) for b in range(256)]


def word_spelling(tokenizer) -> Callable[[str], str | None]:
    """How the vocabulary's model spells a chunk that is one plain word (letters of
    Latin-1, maybe after a space), or None for other chunks. Vocabularies mark the
    space or drop it and the case; the way that gives the library's own ids for a
    few words is taken, and none if neither does."""
    symbols = dict(enumerate(byte_symbols()))
    spelled = lambda c: c.replace(" ", symbols[32]) if c.isascii() else c.encode().decode("latin-1").translate(symbols)
    ways = (spelled, lambda c: spelled(c.lstrip(" ").lower()))
    samples = ("word", " word", " Word", "THE", " of", " \xc9t\xe9", "\xdcber", "stra\xdfe")
    for way in ways:
        if all([t.id for t in tokenizer.model.tokenize(way(c))] == tokenizer.encode(c, add_special_tokens=False).ids for c in samples):
            return lambda c: way(c) if (c[1:] if c[:1] == " " else c).isalpha() and (c.isascii() or max(c) <= LAST_LATIN) else None
    return lambda c: None


def flatten(lists: Sequence[Sequence[int]]) -> list[int]:
    return list(chain.from_iterable(lists))

"""Quality rules and line labelling by a linear-chain conditional random field.

A document passes the plain rules first: it needs enough words, and not too many
of them may lie in repeated stretches. Its lines are then read as one sequence.
A conditional random field weighs what each line looks like against what its
neighbours are, and Viterbi decoding marks every line as content or boilerplate.
The document stays if content holds a large enough share of its words.

The field learns from documents labelled as good or poor. All lines of a good
document are content. Those of a poor one count as boilerplate at first, and each
line is weighed by itself; lines that then look like content are relabelled, since
poor documents often start with a proper line, and the whole field is fitted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents that a field is fitted on, chosen by a hash of their id, and
# the lines taken of each: a stretch from its middle if it has more.
TRAINING_DOCUMENTS = 3_000
TRAINING_LINES = 60
RELABELLINGS = 2
STEPS = 120
PENALTY = 1e-4

FEWEST_WORDS = 10
LARGEST_REPEATED_PERCENT = 20
WINDOW = 5
# Share of a document's words that content lines must hold.
CONTENT_SHARE = 0.5

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
SIGNS = SYMBOLS + b"!@^_=+~\\{}[]"
SENTENCE_ENDS = (b".", b"?", b"!", b'"', b":")
FEATURES = ("constant", "words", "word length", "capitals", "signs", "digits", "repeated words", "sentence end", "seen before")


@dataclass
class Reading:
    """What one text shows: counts for the plain rules, and its lines that hold a
    word, as word counts and features."""
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    line_words: list[int]
    lines: list[tuple[float, ...]]

    @property
    def failed(self) -> bool:
        return self.n_words < FEWEST_WORDS or 100 * self.n_repeat_words > LARGEST_REPEATED_PERCENT * self.n_words


def repeated_words(words: Sequence[bytes], width: int = WINDOW) -> int:
    """Words that lie in a stretch of ``width`` words found at least twice."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts, total, reach = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            total += at + width - max(reach, at)
            reach = at + width
    return total


def read(text: bytes | None) -> Reading:
    """Words are parted by ASCII white space, lines by line feeds. Null: empty."""
    data = text or b""
    words, line_words, lines, seen, copies = [], [], [], set(), 0
    for line in data.split(b"\n"):
        own = line.split()
        if not own:
            continue
        known = line in seen
        copies += known
        seen.add(line)
        words += own
        n, size = len(own), len(line)
        share = lambda signs: (size - len(line.translate(None, signs))) / size
        line_words.append(n)
        lines.append((1.0, min(n, 40) / 40, min(size / n, 20) / 20, share(CAPITALS), min(10 * share(SIGNS), 1), share(DIGITS),
                      1 - len(set(own)) / n, float(own[-1].endswith(SENTENCE_ENDS)), float(known)))
    joined = b"".join(words)
    return Reading(len(words), len(joined.decode("utf-8", "replace")), len(data) - len(data.translate(None, SYMBOLS)),
                   copies, repeated_words(words), line_words, lines)


@dataclass(frozen=True)
class LineField:
    """Two labels, 0 boilerplate and 1 content. ``weights`` add up to the score of
    label 1 over 0 for a line; ``steps[a, b]`` is the score of b following a."""
    weights: np.ndarray
    steps: np.ndarray

    def decode(self, documents: list[np.ndarray]) -> list[np.ndarray]:
        """Best label sequence of each document (an array of line features each), by
        Viterbi's algorithm over all documents at once. Equal scores: boilerplate."""
        order, active = by_length(documents)
        result = [np.zeros(len(d), np.int8) for d in documents]
        if not order:
            return result
        gains = [documents[i] @ self.weights for i in order]
        best, back = np.zeros((len(order), 2)), []
        for t, n in enumerate(active):
            if t:
                paths = best[:n, :, None] + self.steps
                back.append(paths.argmax(1).astype(np.int8))
                best[:n] = paths.max(1)
            best[:n, 1] += np.fromiter((gains[k][t] for k in range(n)), float, n)
        label = best.argmax(1)
        for t in range(len(active) - 1, -1, -1):
            for k in range(active[t]):
                result[order[k]][t] = label[k]
            if t:
                rows = np.arange(active[t])
                label[rows] = back[t - 1][rows, label[rows]]
        return result


def by_length(documents: Sequence) -> tuple[list[int], list[int]]:
    """Places of non-empty documents, longest first, and how many of them have a
    line at each position."""
    order = sorted((i for i, d in enumerate(documents) if len(d)), key=lambda i: -len(documents[i]))
    sizes = np.array([len(documents[i]) for i in order], np.int64)
    active = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(sizes[0])] if order else []
    return order, active


def fit_field(documents: list[np.ndarray], labels: list[np.ndarray], chained: bool = True) -> LineField:
    """Maximum conditional likelihood with a small quadratic penalty, by gradient
    steps with momentum (Adam). Expectations come from forward and backward sums.
    Unless ``chained``, neighbours do not matter."""
    order, active = by_length(documents)
    width, length = len(FEATURES), len(active)
    x = np.zeros((length, len(order), width))
    y = np.zeros((length, len(order)), np.int64)
    for k, i in enumerate(order):
        x[:len(documents[i]), k], y[:len(documents[i]), k] = documents[i], labels[i]
    total = sum(active)
    # What the labels themselves show: features of content lines, and label pairs.
    seen = np.concatenate([sum(y[t, :n] @ x[t, :n] for t, n in enumerate(active)),
                           sum((np.bincount(2 * y[t - 1, :n] + y[t, :n], minlength=4) for t, n in enumerate(active) if t), np.zeros(4))])
    own, first, second = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    for step in range(1, STEPS + 1):
        weights, moves = own[:width], np.exp(own[width:].reshape(2, 2))
        odds = np.ones((length, len(order), 2))
        odds[:, :, 1] = np.exp(np.clip(x @ weights, -50, 50))
        # Shares of both labels given the lines so far, and given those still to come.
        ahead, behind, expected = odds.copy(), np.ones_like(odds), np.zeros(width + 4)
        for t, n in enumerate(active):
            if t:
                ahead[t, :n] *= ahead[t - 1, :n] @ moves
            ahead[t, :n] /= ahead[t, :n].sum(1, keepdims=True)
        for t in range(length - 1, -1, -1):
            n = active[t]
            both = ahead[t, :n] * behind[t, :n]
            expected[:width] += (both[:, 1] / both.sum(1)) @ x[t, :n]
            if t:
                after = odds[t, :n] * behind[t, :n]
                pairs = ahead[t - 1, :n, :, None] * moves * after[:, None, :]
                expected[width:] += (pairs / pairs.sum((1, 2), keepdims=True)).sum(0).ravel()
                behind[t - 1, :n] = after @ moves.T
                behind[t - 1, :n] /= behind[t - 1, :n].sum(1, keepdims=True)
        slope = (seen - expected) / total - PENALTY * own
        slope[width:] *= chained
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        own = own + 0.2 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return LineField(own[:width], own[width:].reshape(2, 2))


def learn(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LineField:
    """Fit on at most ``limit`` documents of ``labels`` (``doc_id, label`` 0 or 1) and
    ``TRAINING_LINES`` lines of each. Documents labelled more than once count by
    their mean label, rounded. Without labels of both kinds every line is content."""
    chosen = (labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
              .groupBy("doc_id").agg(F.round(F.avg("label")).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                found = []
                for text in pc.cast(some.column(1), pa.binary()).to_pylist():
                    lines = read(text).lines
                    start = max(0, (len(lines) - TRAINING_LINES) // 2)
                    found.append([v for line in lines[start:start + TRAINING_LINES] for v in line])
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(2), pa.array(found, pa.list_(pa.float64()))],
                                                 ["doc_id", "label", "lines"])

    # At most `limit` ids and labels are sent to every task, and as many stretches come back.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
    held = rows.mapInArrow(run, "doc_id long, label int, lines array<double>").toPandas()
    held = held[held["lines"].map(len) > 0]
    if held["label"].nunique() < 2:
        return LineField(np.eye(len(FEATURES))[0], np.zeros((2, 2)))
    held = held.sort_values("doc_id", kind="stable")
    documents = [np.asarray(v, float).reshape(-1, len(FEATURES)) for v in held["lines"]]
    good = held["label"].to_numpy() == 1
    marks = [np.full(len(d), int(g)) for d, g in zip(documents, good)]
    # Labels of whole documents say nothing yet about how lines follow each other.
    field = fit_field(documents, marks, chained=False)
    for _ in range(RELABELLINGS):
        marks = [np.ones(len(d), int) if g else found for d, g, found in zip(documents, good, field.decode(documents))]
        if all(m.all() for m in marks):
            break
        field = fit_field(documents, marks)
    return field


def rate(docs: DataFrame, field: LineField, content_share: float = CONTENT_SHARE) -> DataFrame:
    """One row per document from its whole text: ``doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, content_share``.

    ``kept`` is false where the plain rules fail, which null and empty texts always
    do; else content lines must hold ``content_share`` of the words. Repeated rows
    are rated each, rows without an id left out."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                readings = [read(t) for t in pc.cast(some.column(1), pa.binary()).to_pylist()]
                marks = field.decode([np.array(r.lines).reshape(-1, len(FEATURES)) for r in readings])
                shares = [float(np.dot(m, r.line_words)) / max(r.n_words, 1) for m, r in zip(marks, readings)]
                failed = [r.failed for r in readings]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), *[pa.array([getattr(r, n) for r in readings], pa.int64()) for n in names],
                     pa.array(failed), pa.array([not f and s >= content_share for f, s in zip(failed, shares)]), pa.array(shares)],
                    ["doc_id", *names, "base_failed", "kept", "content_share"])

    rows = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id long, {' long, '.join(names)} long, base_failed boolean, kept boolean, content_share double")

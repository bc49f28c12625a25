"""Exact duplicates by tree-merging sorted runs of text digests.

Every partition is a run: entries ``digest, size, winner, members`` in order. In each
round, groups of up to ``FAN_IN`` runs whose numbers differ only in one digit exchange
entries, so that each of them keeps the digests with one value of the hash's digit.
What a run receives is merged in order, and entries of equal digest and size become
one, which keeps the winning id. After log(runs) rounds every digest is in exactly one
run, and no task ever received more than ``FAN_IN`` entries of a text, however many
copies it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import address, stored, with_address, without_rows

FAN_IN_BITS = 4
FAN_IN = 1 << FAN_IN_BITS


def merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each stretch of entries with equal digest and size: the first, with
    the members of all. Holds one batch, and the entry that the next one may continue."""
    last = None
    for batch in batches:
        rows = pa.Table.from_batches([last, batch] if last else [batch]).combine_chunks()
        if not rows.num_rows:
            continue
        starts = np.ones(rows.num_rows, bool)
        starts[1:] = pc.or_(*[pc.not_equal(rows[c][1:], rows[c][:-1]) for c in ("digest", "size")]).to_numpy()
        first = np.flatnonzero(starts)
        members = np.add.reduceat(rows["members"].to_numpy(), first)
        place = rows.schema.get_field_index("members")
        merged = rows.take(pa.array(first)).set_column(place, rows.schema.field(place), pa.array(members))
        merged = merged.combine_chunks().to_batches()[0]
        yield merged.slice(0, merged.num_rows - 1)
        last = merged.slice(merged.num_rows - 1)
    if last:
        yield last


def in_order(entries: DataFrame, keep: str) -> DataFrame:
    """Each partition as a sorted run without repeats; of equal texts the winner comes first."""
    winner = F.col("winner").desc() if keep == "largest" else F.col("winner").asc()
    return entries.sortWithinPartitions("digest", "size", winner).mapInArrow(merge_equal, entries.schema)


def exchange(runs: DataFrame, place: int, width: int, count: int, keep: str) -> DataFrame:
    """One round among ``count`` runs: run numbers take their bits ``place`` to ``place +
    width`` from the digest's hash, and every run merges what it receives."""
    mask = ((1 << width) - 1) << place
    own, spread = F.spark_partition_id(), F.xxhash64("digest").bitwiseAND(F.lit(mask)).cast("int")
    target = own.bitwiseAND(F.lit(~mask)).bitwiseOR(spread)
    moved = runs.withColumn("_run", target).repartitionById(count, F.col("_run")).drop("_run")
    return in_order(moved, keep)


def merge_runs(entries: DataFrame, keep: str = "largest") -> DataFrame:
    """One entry per ``digest, size``. Two texts count as equal only if both their SHA-256
    digests and their lengths agree; that is checked again at every level."""
    runs = in_order(entries, keep)
    bits = max(1, (entries.rdd.getNumPartitions() - 1).bit_length())
    for place in range(0, bits, FAN_IN_BITS):
        runs = exchange(runs, place, min(FAN_IN_BITS, bits - place), 1 << bits, keep)
    return runs


def with_winner(facts: DataFrame, merged: DataFrame) -> DataFrame:
    """``facts`` with the merged entry of their text. Each run looks a text up once and
    hands the answer to its own rows, so that many copies are not gathered in one task."""
    answers = facts.select("run", "digest", "size").distinct().join(merged, ["digest", "size"])
    return facts.join(answers, ["run", "digest", "size"])


def duplicate_groups(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every document.

    Texts are equal when identical; null counts as empty. Of equal texts the row
    with the largest (or ``smallest``) id stays. Rows that repeat an id and its
    text count each, and stay or go together."""
    text = F.coalesce("text", F.lit(""))
    facts = stored(docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.unhex(F.sha2(F.encode(text, "utf-8"), 256)).alias("digest"),
        F.octet_length(text).cast("long").alias("size"),
        F.spark_partition_id().cast("long").alias("run")), "digests")
    entries = facts.select("digest", "size", F.col("doc_id").alias("winner"), F.lit(1).cast("long").alias("members"))
    return with_winner(facts, merge_runs(entries, keep)).select(
        "doc_id", F.col("winner").alias("keep_id"), F.col("members").alias("group_size"),
        (F.col("doc_id") == F.col("winner")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """``docs`` with all its columns and one row of each text: that with the largest (or
    ``smallest``) id, and of rows that repeat both, one. Rows without an id stay."""
    docs = with_address(docs)
    text = F.coalesce("text", F.lit(""))
    facts = stored(docs.where(F.col("doc_id").isNotNull()).select(
        F.unhex(F.sha2(F.encode(text, "utf-8"), 256)).alias("digest"), F.octet_length(text).cast("long").alias("size"),
        F.struct("doc_id", *address()).alias("row"), F.spark_partition_id().cast("long").alias("run")), "digests")
    entries = facts.select("digest", "size", F.col("row").alias("winner"), F.lit(1).cast("long").alias("members"))
    copied = merge_runs(entries, keep).where("members > 1")
    return without_rows(docs, with_winner(facts, copied).where("row != winner").select("row.file", "row.place"))

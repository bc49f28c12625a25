"""Corpus pipeline: from raw documents to packed training sequences.

Low-quality documents go, then exact copies, then near copies, and what is left
is packed. Every stage takes ``(spark, docs, sf_dir)`` and returns the documents
it keeps with all their columns; the last returns the packed pieces. Stages are
written to the shared folder between each other.

Null texts count as empty everywhere. Rows without an id are judged by their text
alone, never dropped as copies, and left out of the packing. Rows that repeat an id
and a text are copies; an empty table stays empty; extra columns, whatever they are
called, are kept up to the packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import jobs, packing, rules, runs, simhash
from marquee.llm.tables import read_table, stored
from marquee.llm.tokens import vocabulary_file


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = jobs.quality_model(spark, docs, sf_dir)
    return rules.accepted(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return runs.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the remaining documents in sequences of 1,024."""
    return packing.pack(docs, vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

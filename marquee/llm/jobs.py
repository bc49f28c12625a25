"""The operators bound to the tables of one data folder.

Every job is a function ``(spark, folder) -> DataFrame``. Vocabulary files are
looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import alignment, bpe, extraction, labelling, neighbours, packing, records, rules, runs, simhash, warc
from marquee.llm.tables import read_table
from marquee.llm.tokens import vocabulary_file


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.round_trip_digests(read_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list what the archives hold."""
    return warc.archive_round_trip(read_table(spark, folder, "pages"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences of 1,024."""
    return packing.pack(read_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> rules.RuleModel:
    """The classifier fitted on the labels of documents that are not held out."""
    labels = read_table(spark, folder, "labels").where(~rules.in_third(F.col("doc_id")))
    return rules.fit(docs, labels.select("doc_id", F.col("quality").alias("label")))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, folder, "documents")
    scored = rules.score(docs, quality_model(spark, docs, folder))
    return scored.select("doc_id", rules.in_third(F.col("doc_id")).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 20 = 0"), 20)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extraction.extract(read_table(spark, folder, "pages"))


def write_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to binary record files and list them."""
    return records.record_round_trip(read_table(spark, folder, "documents"), vocabulary_file("word_bpe_49k.json"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of identical texts of every document and the row that stays."""
    return runs.duplicate_groups(read_table(spark, folder, "documents"))


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Plain quality rules and the share of content lines of every document. The line
    labels are learned from documents that are not held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    known = labels.where(~rules.in_third(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return labelling.rate(docs, labelling.learn(docs, known))


def compare_tokenizations(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return alignment.compare(read_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"),
                             vocabulary_file("piece_bpe_32k.model"))

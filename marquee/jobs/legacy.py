"""Earlier forms of the loads, kept because their results differ: a title
loader without deduplication, a positional bulk load of the character bridge,
a voice-credit load that backfills title ids, and an incremental title upsert
into a versioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.keyed import keep_one_per_key, upsert, with_parent
from marquee.plans import etl
from marquee.plans.catalogue import catalogue
from marquee.session import scratch_path
from marquee.sources import raw as rawsrc
from marquee.sources.store import TableStore

CHARACTER_BULK_COLUMNS = [("anime_id", T.LongType()), ("character_id", T.LongType()), ("role", T.StringType())]
# Scrape time that separates the already loaded titles from the later batch.
INCREMENT_CUTOFF = "2024-07-01 00:00:00+00:00"


def legacy_load_titles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw row upserts in file order, so the last row per id wins."""
    cat = catalogue(spark, raw_dir)
    return cat.stored("legacy/anime_dim", etl.load_titles(cat.raw(rawsrc.TITLES), keep="last"))


def bulk_load_characters(raw: DataFrame, titles: DataFrame, characters: DataFrame) -> DataFrame:
    """Positional bulk load of the title-character bridge: the first row per
    pair is stored and later ones skipped, a NULL role is stored as ``''``, and
    pairs without a known title or character are skipped."""
    bound = rawsrc.bind_by_position(raw, CHARACTER_BULK_COLUMNS)
    rows = bound.where(F.col("anime_id").isNotNull() & F.col("character_id").isNotNull())
    first = keep_one_per_key(rows, ["anime_id", "character_id"], "line_no", "first")
    kept = with_parent(with_parent(first, titles, "anime_id"), characters, "character_id")
    return kept.select("anime_id", "character_id", F.coalesce("role", F.lit("")).alias("role"))


def legacy_bulk_load_characters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bulk file load of the title-character bridge, fields bound by position."""
    cat = catalogue(spark, raw_dir)
    raw = rawsrc.read_raw_as_is(spark, raw_dir, rawsrc.CHARACTERS)
    return bulk_load_characters(raw, cat.titles.select("anime_id"), cat.character_entity.select("character_id"))


def backfill_voice_titles(raw: DataFrame, character_links: DataFrame) -> DataFrame:
    """Distinct credits stored without a title, then the smallest title id that
    lists the character filled in (NULL when none); no fan-out."""
    credits = (raw.where(F.col("character_id").isNotNull() & F.col("person_id").isNotNull())
               .select("character_id", "person_id", "language").distinct())
    first_title = character_links.groupBy("character_id").agg(F.min("anime_id").alias("anime_id"))
    return credits.join(first_title, "character_id", "left").select(
        "character_id", "person_id", "language", "anime_id")


def legacy_backfill_voice_titles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Voice credits with their title id backfilled from the character links."""
    cat = catalogue(spark, raw_dir)
    return backfill_voice_titles(cat.raw(rawsrc.VOICES), cat.character_links)


def apply_title_batch(store: TableStore, batch: DataFrame, table: str = "anime_dim") -> int:
    """Upsert a batch of raw title rows into the stored title table and write
    the result as a new version (never over the version being read). The batch
    keeps its first row per id. Returns the written version."""
    stored = store.read(table)
    base = store.current_version(table)
    picked = etl.load_titles(batch)
    merged = upsert(stored, picked, ["anime_id"])
    return store.write(table, merged, None if base is None else base + 1)


def incremental_title_upsert(spark: SparkSession, raw_dir: str, cutoff: str = INCREMENT_CUTOFF,
                             warehouse: str | None = None) -> DataFrame:
    """Load titles scraped before ``cutoff``, then apply the later rows as a
    batch: new ids insert, known ids are replaced in every column. The cutoff names
    its own UTC offset, so the session's time zone does not move it."""
    raw = catalogue(spark, raw_dir).raw(rawsrc.TITLES)
    at = F.to_timestamp(F.lit(cutoff))
    store = TableStore(spark, warehouse or scratch_path(spark, "incremental-titles"))
    if store.current_version("anime_dim") is None:
        store.write("anime_dim", etl.load_titles(raw.where(F.col("scraped_at") < at)), 1)
    if store.current_version("anime_dim") == 1:
        apply_title_batch(store, raw.where(~(F.col("scraped_at") < at)))
    return store.read("anime_dim")

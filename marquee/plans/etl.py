"""Raw exports to the ten keyed warehouse tables.

Each load is a function of DataFrames: the raw rows, the parents it checks, and
optionally the table as stored so far. It returns the new table (and, where a
load rejects rows, the rejects). ``run_etl`` chains them parent-first and writes
every table through the versioned store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.coerce import iso_date, to_decimal, truncated_int
from marquee.functions.text import clean_token, collapse_doubled, null_if_token, word_split
from marquee.operators.keyed import (
    dense_ids, insert_new, keep_one_per_key, repeated_apart, upsert, with_parent, without_parent,
)
from marquee.operators.spreading import frequent_keys, spread_join

ANIME_DIM_COLUMNS = [
    "anime_id", "title", "score", "mal_rank", "popularity", "members", "synopsis",
    "start_date", "end_date", "type", "episodes", "image_url",
]


# ---------------------------------------------------------------- titles
def coerce_titles(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw title columns to the typed title-dimension columns (plus ``extra``
    columns passed through unchanged)."""
    return raw.select(
        "anime_id", "title",
        to_decimal("score").alias("score"),
        F.col("rank").try_cast("int").alias("mal_rank"),
        F.col("popularity").try_cast("int").alias("popularity"),
        F.col("members").try_cast("int").alias("members"),
        "synopsis",
        iso_date("start_date").alias("start_date"),
        iso_date("end_date").alias("end_date"),
        "type",
        truncated_int("episodes").alias("episodes"),
        "image_url",
        *extra,
    )


def load_titles(raw: DataFrame, stored: DataFrame | None = None, keep: str = "first") -> DataFrame:
    """Title dimension: one row per ``anime_id``, the first (or, for the legacy
    loader, last) row in file order taken whole, coerced, then upserted."""
    rows = raw.select("line_no", *[c for c in ANIME_DIM_COLUMNS if c != "mal_rank"], "rank")
    once, repeated = repeated_apart(rows, "anime_id")
    picked = once.drop("line_no").unionByName(keep_one_per_key(repeated, ["anime_id"], "line_no", keep).drop("line_no"))
    return upsert(stored, coerce_titles(picked), ["anime_id"])


# ---------------------------------------------------------------- genres
@dataclass
class GenreLoad:
    dim: DataFrame        # genre_id, genre_name
    links: DataFrame      # anime_id, genre_id (stored bridge)
    rejects: DataFrame    # line_no, anime_id, genre: links to unknown titles
    offered: DataFrame    # line_no, anime_id, genre_id offered before the parent check


def clean_genres(raw: DataFrame) -> DataFrame:
    """``line_no, anime_id, genre, cleaned`` for every raw row (cleaned may be NULL)."""
    # Staged projections: the strip and the split each run once per row.
    stripped = raw.select("line_no", "anime_id", "genre", clean_token("genre").alias("_s"))
    split = stripped.select("*", word_split(F.col("_s")).alias("_parts"))
    return split.select("line_no", "anime_id", "genre",
                        collapse_doubled(F.col("_s"), F.col("_parts")).alias("cleaned"))


def genre_names(cleaned: DataFrame) -> DataFrame:
    """One merged name per case-insensitive genre: its smallest spelling."""
    return (cleaned.where(F.col("cleaned").isNotNull())
            .groupBy(F.lower("cleaned").alias("genre_key"))
            .agg(F.min("cleaned").alias("genre_name")))


def genre_dimension(cleaned: DataFrame, stored_dim: DataFrame | None = None) -> DataFrame:
    """``genre_id, genre_name``: merged names of the cleaned rows, dense ids in
    binary order of the names; stored genres keep their ids."""
    return dense_ids(genre_names(cleaned), "genre_name", "genre_id", stored_dim)


def genre_bridge(cleaned: DataFrame, dim: DataFrame, titles: DataFrame,
                 stored_links: DataFrame | None = None) -> GenreLoad:
    """The title-genre bridge of the cleaned rows against a genre dimension."""
    keyed = dim.select("genre_id", F.lower("genre_name").alias("genre_key"))
    offered = (cleaned.join(keyed, F.lower(F.col("cleaned")) == F.col("genre_key"))
               .groupBy("anime_id", "genre_id").agg(F.min("line_no").alias("line_no")))
    kept = with_parent(offered, titles, "anime_id").select("anime_id", "genre_id")
    rejects = without_parent(cleaned, titles, "anime_id").select("line_no", "anime_id", "genre")
    links = insert_new(stored_links, kept, ["anime_id", "genre_id"])
    return GenreLoad(dim, links, rejects, offered.select("line_no", "anime_id", "genre_id"))


def cleaned_genre_rows(raw: DataFrame) -> DataFrame:
    """Raw genre rows that keep a genre after cleaning and have a title id."""
    return clean_genres(raw).where(F.col("cleaned").isNotNull() & F.col("anime_id").isNotNull())


def load_genres(raw: DataFrame, titles: DataFrame, stored_dim: DataFrame | None = None,
                stored_links: DataFrame | None = None) -> GenreLoad:
    cleaned = cleaned_genre_rows(raw)
    return genre_bridge(cleaned, genre_dimension(cleaned, stored_dim), titles, stored_links)


# ---------------------------------------------------------------- entities
def clean_entities(raw: DataFrame) -> DataFrame:
    """Strip type and name, map "no value" tokens to NULL, drop incomplete rows."""
    return (raw.select("line_no", "entity_id",
                       clean_token("entity_type").alias("entity_type"),
                       clean_token("name").alias("name"), "image_url")
            .where(F.col("entity_id").isNotNull() & F.col("entity_type").isNotNull()
                   & F.col("name").isNotNull()))


ENTITY_COLUMNS = ["entity_id", "entity_type", "name", "image_url"]


def first_copies(rows: DataFrame, order: str = "line_no") -> DataFrame:
    """Rows that are alike in all but ``order`` count once, as their first copy."""
    same = [c for c in rows.columns if c != order]
    return rows.groupBy(*same).agg(F.min(order).alias(order))


def load_entities(raw: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Entity table: of an id's distinct rows, the one that came last wins, whatever
    its type. A later copy of an earlier row does not bring that row back."""
    once, repeated = repeated_apart(raw, "entity_id")
    last = keep_one_per_key(first_copies(clean_entities(repeated)), ["entity_id"], "line_no", "last")
    return upsert(stored, clean_entities(once).select(*ENTITY_COLUMNS).unionByName(last.select(*ENTITY_COLUMNS)), ["entity_id"])


ROUTES = {"character": "character_entity", "voice_actor": "voice_actor",
          "studio": "company", "producer": "company"}


def route_entities(entities: DataFrame) -> DataFrame:
    """``target, id, entity_type, name, image_url``: entities split by type
    (compared ignoring case); only company rows keep their type."""
    kind = F.lower("entity_type")
    target = F.lit(None).cast("string")
    for source_type, table in ROUTES.items():
        target = F.when(kind == source_type, F.lit(table)).otherwise(target)
    routed = entities.select(target.alias("target"), F.col("entity_id").alias("id"),
                             "entity_type", "name", "image_url").where(F.col("target").isNotNull())
    return routed.withColumn("entity_type", F.when(F.col("target") == "company", F.col("entity_type")))


def routed_table(routed: DataFrame, target: str, id_col: str) -> DataFrame:
    cols = [F.col("id").alias(id_col)]
    if target == "company":
        cols.append("entity_type")
    return routed.where(F.col("target") == target).select(*cols, "name", "image_url")


# ---------------------------------------------------------------- companies
@dataclass
class CompanyLoad:
    companies: DataFrame  # company_id, entity_type, name, image_url
    links: DataFrame      # anime_id, company_id, role (stored bridge)
    offered: DataFrame    # line_no, anime_id, company_id, role before parent checks


def raw_companies(raw_entities: DataFrame) -> DataFrame:
    """Companies straight from the raw entity export: exact ``studio`` and
    ``producer`` rows, the last distinct row per id, names with "no value" tokens as NULL."""
    rows = (raw_entities.where(F.col("entity_type").isin("studio", "producer") & F.col("entity_id").isNotNull())
            .select("line_no", F.col("entity_id").alias("company_id"), "entity_type",
                    null_if_token("name").alias("name"), "image_url"))
    return keep_one_per_key(first_copies(rows), ["company_id"], "line_no", "last")


def offered_company_links(raw_links: DataFrame) -> DataFrame:
    """Complete link rows, one per (title, company, role ignoring case), the
    first in file order keeping its spelling."""
    rows = raw_links.where(F.col("anime_id").isNotNull() & F.col("company_id").isNotNull()
                           & F.col("role").isNotNull())
    keyed = rows.withColumn("role_key", F.lower("role"))
    picked = keep_one_per_key(keyed, ["anime_id", "company_id", "role_key"], "line_no", "first")
    return picked.select("line_no", "anime_id", "company_id", "role")


def load_companies(raw_entities: DataFrame, raw_links: DataFrame, titles: DataFrame,
                   stored_companies: DataFrame | None = None,
                   stored_links: DataFrame | None = None) -> CompanyLoad:
    companies = raw_companies(raw_entities).select("company_id", "entity_type", "name", "image_url")
    offered = offered_company_links(raw_links)
    kept = with_parent(with_parent(offered, titles, "anime_id"), companies, "company_id")
    links = insert_new(stored_links, kept.select("anime_id", "company_id", "role"),
                       ["anime_id", "company_id", "role"], any_case=["role"])
    return CompanyLoad(upsert(stored_companies, companies, ["company_id"]), links, offered)


# ---------------------------------------------------------------- characters
def offered_character_links(raw: DataFrame) -> DataFrame:
    rows = raw.where(F.col("anime_id").isNotNull() & F.col("character_id").isNotNull())
    return keep_one_per_key(rows, ["anime_id", "character_id"], "line_no", "first")


def load_characters(raw: DataFrame, titles: DataFrame, characters: DataFrame,
                    stored: DataFrame | None = None) -> DataFrame:
    """Title-character bridge: first row per pair keeps its role; both parents must exist."""
    offered = offered_character_links(raw)
    kept = with_parent(with_parent(offered, titles, "anime_id"), characters, "character_id")
    return insert_new(stored, kept.select("anime_id", "character_id", "role"), ["anime_id", "character_id"])


# ---------------------------------------------------------------- voice credits
def offered_voice_credits(raw: DataFrame) -> DataFrame:
    """Complete credits, NULL language as ``''``, one per (character, person,
    language ignoring case) with the spelling of the first row."""
    rows = (raw.where(F.col("character_id").isNotNull() & F.col("person_id").isNotNull())
            .withColumn("language", F.coalesce(F.col("language"), F.lit("")))
            .withColumn("language_key", F.lower("language")))
    picked = keep_one_per_key(rows, ["character_id", "person_id", "language_key"], "line_no", "first")
    return picked.select("line_no", "character_id", "person_id", "language")


def load_voice_actors(raw: DataFrame, character_links: DataFrame, persons: DataFrame,
                      stored: DataFrame | None = None) -> DataFrame:
    """Credit every voice row to each title that lists its character.

    Credits are reduced to one per key and checked against persons before the
    many-to-many join, so the join only fans out rows that are stored. Persons and
    characters with a large share of the credits or links are spread over tasks.
    """
    credits = spread_join(offered_voice_credits(raw), persons.select("person_id"), "person_id",
                          frequent_keys(raw, "person_id"), {}, "left_semi")
    titles_of = character_links.select("anime_id", "character_id")
    fanned = spread_join(credits, titles_of, "character_id", frequent_keys(raw, "character_id"),
                         frequent_keys(titles_of, "character_id"))
    fanned = fanned.select("anime_id", "character_id", "person_id", "language")
    return insert_new(stored, fanned, ["anime_id", "character_id", "person_id", "language"], any_case=["language"])


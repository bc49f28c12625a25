"""The full load: raw exports to the ten warehouse tables, parents first.

Tables are split into key buckets; a load writes only the buckets that it changes,
and every later step reads what was written rather than recomputing it (short
lineage, nothing lost with an executor). All tables of a run are committed at once:
readers see them as before the run or as after it, and a run that stops part-way
changes nothing. Running again applies the same idempotent upserts and inserts and
ends with the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.keyed import dense_ids, upsert
from marquee.plans import etl, quality
from marquee.session import scratch_path
from marquee.sources import raw as rawsrc
from marquee.sources.buckets import BucketStore, Change

# Written next to the loaded tables: links that lack a parent, and the companies
# that links may refer to (the company table also holds routed ones, which may not).
REJECTS = "load_rejects"
LINK_COMPANIES = "link_company"
TABLES = ["anime_dim", "genre_dim", "anime_genre_map", "entities", "company", "anime_company",
          "character_entity", "anime_character", "voice_actor", "anime_voice_actor"]
# The key of each table; text in keys ignores case.
KEYS = {"anime_dim": ["anime_id"], "genre_dim": ["genre_id"], "anime_genre_map": ["anime_id", "genre_id"],
        "entities": ["entity_id"], "company": ["company_id"], "anime_company": ["anime_id", "company_id", "role"],
        "character_entity": ["character_id"], "anime_character": ["anime_id", "character_id"], "voice_actor": ["person_id"],
        "anime_voice_actor": ["anime_id", "character_id", "person_id", "language"]}
ANY_CASE = ("role", "language")

# Column types of the ten tables, for starting a warehouse over empty.
WAREHOUSE_SCHEMAS = {
    "anime_dim": "anime_id bigint, title string, score decimal(4,2), mal_rank int, popularity int, members int, "
                 "synopsis string, start_date date, end_date date, type string, episodes int, image_url string",
    "genre_dim": "genre_id int, genre_name string",
    "anime_genre_map": "anime_id bigint, genre_id int",
    "entities": "entity_id bigint, entity_type string, name string, image_url string",
    "company": "company_id bigint, entity_type string, name string, image_url string",
    "anime_company": "anime_id bigint, company_id bigint, role string",
    "character_entity": "character_id bigint, name string, image_url string",
    "anime_character": "anime_id bigint, character_id bigint, role string",
    "voice_actor": "person_id bigint, name string, image_url string",
    "anime_voice_actor": "anime_id bigint, character_id bigint, person_id bigint, language string",
}


def reset_tables(spark: SparkSession, warehouse: str) -> None:
    """Start every table of a warehouse over as an empty one, at once. Those that are
    kept beside the ten, about rejected links and known companies, go as well."""
    change = BucketStore(spark, warehouse).begin()
    for name in TABLES:
        change.reset(name, WAREHOUSE_SCHEMAS[name])
    for name in (REJECTS, LINK_COMPANIES):
        change.state.pop(name, None)
    change.commit()


def load_tables(change: Change, spark: SparkSession, raw_dir: str) -> dict[str, int]:
    """Run every load against the tables as ``change`` sees them; returns the rows
    offered to each table. These are counted in what is written, so a task that runs
    twice counts once."""
    rows_in: dict[str, int] = {}

    def raw(name: str) -> DataFrame:
        return rawsrc.read_raw(spark, raw_dir, name)

    def kept_aside(name: str, df: DataFrame) -> DataFrame:
        """Rows written once for all their uses."""
        path = scratch_path(spark, name)
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def offered(name: str, df: DataFrame) -> DataFrame:
        """Rows before it is decided which of them are stored."""
        written = kept_aside(f"offered-{name}", df)
        rows_in[name] = rows_in.get(name, 0) + written.count()
        return written

    def replace(name: str, df: DataFrame) -> DataFrame:
        rows_in[name] = change.upsert(name, df, KEYS[name])
        return change.read(name)

    def add(name: str, df: DataFrame) -> DataFrame:
        columns = T.StructType.fromDDL(WAREHOUSE_SCHEMAS[name]).names
        change.insert(name, df.select(*columns), KEYS[name], [k for k in KEYS[name] if k in ANY_CASE])
        return change.read(name)

    # Titles: first row per id, then upserted.
    titles = replace("anime_dim", etl.load_titles(raw(rawsrc.TITLES)))
    title_ids = titles.select("anime_id")

    # Genres: the dimension (stored ids kept), then the bridge against it.
    cleaned_genres = etl.cleaned_genre_rows(raw(rawsrc.GENRES))
    names = offered("genre_dim", etl.genre_names(cleaned_genres))
    change.upsert("genre_dim", dense_ids(names, "genre_name", "genre_id", change.read("genre_dim")), KEYS["genre_dim"])
    dim = change.read("genre_dim")
    title_check = ("title", title_ids, "anime_id")
    genre_offered = offered("anime_genre_map", quality.with_missing(
        etl.genre_bridge(cleaned_genres, dim, titles).offered, [title_check]))
    add("anime_genre_map", quality.complete(genre_offered))

    # Entities and their routing.
    entity_rows = raw(rawsrc.ENTITIES)
    routed = etl.route_entities(replace("entities", etl.load_entities(entity_rows)))
    characters = replace("character_entity", etl.routed_table(routed, "character_entity", "character_id"))
    persons = replace("voice_actor", etl.routed_table(routed, "voice_actor", "person_id"))

    # Companies: raw studio and producer rows, then the routed rows win; the
    # bridge checks its companies against the raw rows and those of earlier loads.
    raw_companies = offered("company", etl.raw_companies(entity_rows).select("company_id", "entity_type", "name", "image_url"))
    routed_companies = offered("company", etl.routed_table(routed, "company", "company_id"))
    change.insert(LINK_COMPANIES, raw_companies.select("company_id"), ["company_id"])
    company_ids = change.read(LINK_COMPANIES)
    change.upsert("company", upsert(raw_companies, routed_companies, ["company_id"]), ["company_id"])
    company_offered = offered("anime_company", quality.with_missing(
        etl.offered_company_links(raw(rawsrc.COMPANIES)), [title_check, ("company", company_ids, "company_id")]))
    add("anime_company", quality.complete(company_offered))

    # Characters, then voice credits fanned out to every title of their character.
    character_check = ("character", characters.select("character_id"), "character_id")
    character_offered = offered("anime_character", quality.with_missing(
        etl.offered_character_links(raw(rawsrc.CHARACTERS)), [title_check, character_check]))
    links = add("anime_character", quality.complete(character_offered))
    credits = kept_aside("voice-credits", quality.with_missing(
        etl.offered_voice_credits(raw(rawsrc.VOICES)),
        [("title", links.select("character_id").distinct(), "character_id"), character_check,
         ("person", persons.select("person_id"), "person_id")]))
    fanned = offered("anime_voice_actor", credits.join(links.select("anime_id", "character_id"), "character_id")
                     .select("anime_id", "character_id", "person_id", "language", "missing"))
    add("anime_voice_actor", fanned.where(~F.array_contains("missing", "person")))

    # Quarantine: links that were not stored for want of a parent.
    rejects = (quality.rejected_links(genre_offered.join(dim, "genre_id"), "anime_genre_map", "genre_name")
               .unionByName(quality.rejected_links(company_offered, "anime_company", "role"))
               .unionByName(quality.rejected_links(character_offered, "anime_character", "role"))
               .unionByName(quality.rejected_links(credits, "anime_voice_actor", "language")))
    change.replace(REJECTS, rejects)
    return rows_in


def load_warehouse(spark: SparkSession, raw_dir: str, warehouse: str) -> DataFrame:
    """Run every load into ``warehouse``, commit and return the audit:
    ``table_name, rows_in, rows_stored``."""
    store = BucketStore(spark, warehouse)
    change = store.begin()
    rows_in = load_tables(change, spark, raw_dir)
    change.commit()
    store.expire()
    return spark.createDataFrame([(name, rows_in[name], change.count(name)) for name in TABLES],
                                 "table_name string, rows_in bigint, rows_stored bigint")


def run_etl(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """Entry point: load all ten tables (into a fresh folder under the shared
    folder unless ``warehouse`` is given) and return the per-table audit."""
    return load_warehouse(spark, raw_dir, warehouse or scratch_path(spark, "warehouse"))


def run_etl_rejects(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run the full load and return its quarantine table: every link that it could not
    store for lack of a parent, with its ids and the kinds of parent missing."""
    root = warehouse or scratch_path(spark, "warehouse")
    load_warehouse(spark, raw_dir, root)
    return BucketStore(spark, root).read(REJECTS)


def _per_table(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stored_text(spark: SparkSession, warehouse: str) -> DataFrame:
    """``table_name, rows_stored, text_length`` of the ten tables: how many characters
    their string columns hold, to see that texts came through a load unharmed."""
    store = BucketStore(spark, warehouse)
    parts = []
    for name in TABLES:
        df = store.read(name)
        length = F.lit(0).cast("long")
        for field in df.schema.fields:
            if field.dataType.simpleString() == "string":
                length = length + F.coalesce(F.char_length(field.name), F.lit(0))
        parts.append(df.agg(F.count(F.lit(1)).alias("rows_stored"), F.coalesce(F.sum(length), F.lit(0)).alias("text_length"))
                     .select(F.lit(name).alias("table_name"), "rows_stored", "text_length"))
    return _per_table(parts)


def load_delivery(spark: SparkSession, raw_dir: str, warehouse: str) -> DataFrame:
    """Load a further delivery into a filled warehouse and report what it did per
    table: ``table_name, stored_before, stored_after, changed``. ``changed`` counts
    the rows stored before whose other columns are different now; genres and links
    are only ever added."""
    store = BucketStore(spark, warehouse)
    change = store.begin()
    before = {name: change.count(name) for name in TABLES}
    load_tables(change, spark, raw_dir)
    change.commit()
    store.expire()
    return spark.createDataFrame([(name, before[name], change.count(name), change.changed.get(name, 0)) for name in TABLES],
                                 "table_name string, stored_before bigint, stored_after bigint, changed bigint")


def sync_full_export(spark: SparkSession, raw_dir: str, warehouse: str) -> DataFrame:
    """Bring a filled warehouse in line with a newer complete export. Afterwards it
    holds what the export alone would load, except that genres stored before keep
    their ids and new ones get ids above them; what the export no longer lists is
    gone. Returns ``table_name, added, removed, changed, rows_stored``.

    The export is loaded into new files next to the stored ones and compared with them
    bucket by bucket; buckets that differ change to the new files. A sync that stops midway
    leaves the old tables, and one that finds no difference keeps their files."""
    store = BucketStore(spark, warehouse)
    new = store.begin(empty=True)
    load_tables(new, spark, raw_dir)
    change = store.begin()
    names = new.read("genre_dim")
    kept = dense_ids(names, "genre_name", "genre_id", change.read("genre_dim")).select(F.lower("genre_name").alias("_name"), F.col("genre_id").alias("_id"))
    ids = names.join(kept, F.lower("genre_name") == F.col("_name")).select("genre_id", "_id", "genre_name")
    renumbered = {
        "genre_dim": ids.select(F.col("_id").alias("genre_id"), "genre_name"),
        "anime_genre_map": new.read("anime_genre_map").join(ids, "genre_id").select("anime_id", F.col("_id").alias("genre_id"))}
    for name in [*TABLES, LINK_COMPANIES]:
        keys = KEYS.get(name, ["company_id"])
        any_case = [k for k in keys if k in ANY_CASE]
        if name in renumbered:
            change.sync(name, renumbered[name], keys, any_case)
        else:
            change.take_over(name, new, keys, any_case)
    change.state[REJECTS] = new.state[REJECTS]
    change.commit()
    store.expire()
    return spark.createDataFrame(
        [(name, change.added[name], change.removed[name], change.changed[name], change.count(name)) for name in TABLES],
        "table_name string, added bigint, removed bigint, changed bigint, rows_stored bigint")

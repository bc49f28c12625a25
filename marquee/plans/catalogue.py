"""One raw export folder bound to its loaded tables.

``Catalogue`` runs each load once per session and keeps its result as a
Parquet table in a fresh folder below the shared folder
(``spark.checkpoint.dir``); every job that needs titles, links or parents
reads those stored tables. That is what a warehouse does for its reports, and
it keeps each job's lineage short: a lost executor recomputes from stored
files, never from the raw exports through every load. A table is built the
first time a job asks for it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import etl
from marquee.plans.features import feature_table
from marquee.session import ensure_checkpoint_dir, scratch_generation, scratch_path
from marquee.sources import raw as rawsrc


class Catalogue:
    def __init__(self, spark: SparkSession, raw_dir: str, root: str | None = None):
        self.spark = spark
        self.raw_dir = raw_dir
        self._root = root

    @cached_property
    def root(self) -> str:
        ensure_checkpoint_dir(self.spark)
        return self._root or scratch_path(self.spark, "catalogue")

    def stored(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` of this catalogue and read it back."""
        path = f"{self.root}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def raw(self, name: str) -> DataFrame:
        return rawsrc.read_raw(self.spark, self.raw_dir, name)

    @cached_property
    def titles(self) -> DataFrame:
        return self.stored("anime_dim", etl.load_titles(self.raw(rawsrc.TITLES)))

    @cached_property
    def genres(self) -> etl.GenreLoad:
        cleaned = etl.cleaned_genre_rows(self.raw(rawsrc.GENRES))
        dim = self.stored("genre_dim", etl.genre_dimension(cleaned))
        load = etl.genre_bridge(cleaned, dim, self.titles)
        return etl.GenreLoad(dim, self.stored("anime_genre_map", load.links),
                             self.stored("genre_link_rejects", load.rejects), load.offered)

    @cached_property
    def genre_links(self) -> DataFrame:
        """``anime_id, genre_id, genre_name`` of the stored bridge."""
        g = self.genres
        return g.links.join(g.dim, "genre_id").select("anime_id", "genre_id", "genre_name")

    @cached_property
    def entities(self) -> DataFrame:
        return self.stored("entities", etl.load_entities(self.raw(rawsrc.ENTITIES)))

    @cached_property
    def routed(self) -> DataFrame:
        """Entities by target table: a filter and projection of the stored entities."""
        return etl.route_entities(self.entities)

    @cached_property
    def character_entity(self) -> DataFrame:
        return etl.routed_table(self.routed, "character_entity", "character_id")

    @cached_property
    def voice_actor(self) -> DataFrame:
        return etl.routed_table(self.routed, "voice_actor", "person_id")

    @cached_property
    def companies(self) -> etl.CompanyLoad:
        load = etl.load_companies(self.raw(rawsrc.ENTITIES), self.raw(rawsrc.COMPANIES), self.titles)
        return etl.CompanyLoad(self.stored("raw_company", load.companies), self.stored("anime_company", load.links),
                               load.offered)

    @cached_property
    def company(self) -> DataFrame:
        """The company table: raw studio and producer rows, replaced by the
        routed company row where both exist."""
        routed = etl.routed_table(self.routed, "company", "company_id")
        return self.stored("company", etl.upsert(self.companies.companies, routed, ["company_id"]))

    @cached_property
    def company_links(self) -> DataFrame:
        return self.companies.links

    @cached_property
    def character_links(self) -> DataFrame:
        return self.stored("anime_character",
                           etl.load_characters(self.raw(rawsrc.CHARACTERS), self.titles, self.character_entity))

    @cached_property
    def voice_links(self) -> DataFrame:
        return self.stored("anime_voice_actor",
                           etl.load_voice_actors(self.raw(rawsrc.VOICES), self.character_links, self.voice_actor))

    @cached_property
    def features(self) -> DataFrame:
        return self.stored("feature_anime", feature_table(self.titles, self.genres.links, self.company_links,
                                                          self.voice_links))


_CATALOGUES: dict[tuple, Catalogue] = {}


def export_state(spark: SparkSession, raw_dir: str) -> tuple:
    """What identifies the tables kept of an export folder: the application, every
    file's path, size and time of change, and whether the kept tables were removed
    since. A replaced export has another state."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(raw_dir)
    listing = root.getFileSystem(conf).listFiles(root, True)
    files = []
    while listing.hasNext():
        f = listing.next()
        files.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return spark.sparkContext.applicationId, scratch_generation(), raw_dir, tuple(sorted(files))


def catalogue(spark: SparkSession, raw_dir: str) -> Catalogue:
    """The catalogue of ``raw_dir``, built once per application and state of its files."""
    key = export_state(spark, raw_dir)
    if key not in _CATALOGUES:
        _CATALOGUES[key] = Catalogue(spark, raw_dir)
    return _CATALOGUES[key]


def clear_catalogues() -> None:
    _CATALOGUES.clear()


__all__ = ["Catalogue", "catalogue", "clear_catalogues"]

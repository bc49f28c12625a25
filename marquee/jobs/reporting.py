"""Report jobs over the loaded tables and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import documents, reports
from marquee.plans import features as feat
from marquee.plans.catalogue import catalogue
from marquee.session import scratch_path


def build_feature_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One feature row per title (registered as the view ``feature_anime``)."""
    df = catalogue(spark, raw_dir).features
    df.createOrReplaceTempView("feature_anime")
    return df


def eda_export_frame(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The feature table with patched start dates, year and log members."""
    return feat.eda_frame(spark, build_feature_table(spark, raw_dir))


def summary_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.summary_by_type(catalogue(spark, raw_dir).titles)


def summary_by_genre_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.summary_by_genre_count(build_feature_table(spark, raw_dir))


def summary_by_cast_size(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.summary_by_cast_size(build_feature_table(spark, raw_dir))


def top_studios_by_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    cat = catalogue(spark, raw_dir)
    return reports.top_studios_by_volume(cat.company_links, cat.company)


def top_studios_by_score(spark: SparkSession, raw_dir: str) -> DataFrame:
    cat = catalogue(spark, raw_dir)
    return reports.top_studios_by_score(cat.company_links, cat.company, cat.titles)


def titles_missing_start_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.titles_missing_start_date(build_feature_table(spark, raw_dir))


def preview_titles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.preview(build_feature_table(spark, raw_dir), ["anime_id"],
                           ["anime_id", "title", "score", "members", "type"], 5)


def yearly_popularity_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.yearly_popularity_trend(eda_export_frame(spark, raw_dir))


def title_documents(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """One nested document per title, written as JSON lines (below the shared folder
    unless ``out_dir`` is given) and read back from there."""
    cat = catalogue(spark, raw_dir)
    docs = documents.title_documents(cat.titles, cat.genre_links, cat.company_links, cat.company, cat.character_links,
                                     cat.character_entity, cat.voice_links, cat.voice_actor)
    path = out_dir or scratch_path(spark, "title-documents")
    docs.write.option("ignoreNullFields", False).json(path)
    return spark.read.schema(docs.schema).json(path)

"""Per-title feature rows and the exploration export.

The feature table counts distinct genres, companies (overall, as studio, as
producer) and voice actors (overall, Japanese) per title. Joining the three
bridges to the titles literally would multiply them (genres x companies x
credits per title) and repair that with DISTINCT; instead each bridge is
reduced to one row per title first and then left-joined. That is exact because
every count reads a single bridge and the title key is unique, and all three
reductions are hash-partitioned on ``anime_id``, so the joins reuse them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TITLE_ATTRIBUTES = ["anime_id", "title", "score", "members", "type", "episodes", "start_date", "popularity"]
COUNT_COLUMNS = ["genre_count", "company_count", "studio_count", "producer_count",
                 "voice_actor_count", "japanese_va_count"]

# Start-date corrections applied by the exploration export: (anime_id, start_date).
DEFAULT_DATE_PATCHES = [(35129, "2003-01-01"), (39226, "1983-01-01")]


def genre_counts(genre_links: DataFrame) -> DataFrame:
    return genre_links.groupBy("anime_id").agg(F.count_distinct("genre_id").alias("genre_count"))


def company_counts(company_links: DataFrame) -> DataFrame:
    """Distinct companies per title, and those holding the Studio and Producer
    roles (roles compared ignoring case). Reduced to (title, company) first, so
    no distinct-aggregate expansion is needed."""
    role = F.lower("role")
    per_company = company_links.groupBy("anime_id", "company_id").agg(
        F.max((role == "studio").cast("int")).alias("is_studio"),
        F.max((role == "producer").cast("int")).alias("is_producer"))
    return per_company.groupBy("anime_id").agg(
        F.count("*").alias("company_count"),
        F.sum("is_studio").cast("long").alias("studio_count"),
        F.sum("is_producer").cast("long").alias("producer_count"))


def voice_counts(voice_links: DataFrame) -> DataFrame:
    """Distinct voice actors per title, and those with a Japanese credit."""
    per_person = voice_links.groupBy("anime_id", "person_id").agg(
        F.max((F.lower("language") == "japanese").cast("int")).alias("is_japanese"))
    return per_person.groupBy("anime_id").agg(
        F.count("*").alias("voice_actor_count"),
        F.sum("is_japanese").cast("long").alias("japanese_va_count"))


def feature_table(titles: DataFrame, genre_links: DataFrame, company_links: DataFrame,
                  voice_links: DataFrame) -> DataFrame:
    """One row per title: its attributes plus six distinct counts, 0 when it has no links."""
    out = (titles.select(*TITLE_ATTRIBUTES)
           .join(genre_counts(genre_links), "anime_id", "left")
           .join(company_counts(company_links), "anime_id", "left")
           .join(voice_counts(voice_links), "anime_id", "left"))
    return out.select(*TITLE_ATTRIBUTES,
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNT_COLUMNS])


def patch_values(spark: SparkSession, df: DataFrame, key: str, column: str,
                 corrections: Sequence[tuple[object, object]]) -> DataFrame:
    """Overwrite ``column`` for the listed keys, NULL or not; unknown keys are ignored.

    The corrections are a short literal list, so they join as a broadcast table.
    """
    if not corrections:
        return df
    dtype = df.schema[column].dataType
    fixes = spark.createDataFrame([(k, v) for k, v in corrections], f"{key} long, _fix string")
    fixes = fixes.select(key, F.col("_fix").cast(dtype).alias("_fix"), F.lit(True).alias("_hit"))
    joined = df.join(F.broadcast(fixes), key, "left")
    patched = F.when(F.col("_hit"), F.col("_fix")).otherwise(F.col(column))
    return joined.withColumn(column, patched).drop("_fix", "_hit").select(*df.columns)


def eda_frame(spark: SparkSession, features: DataFrame,
              patches: Sequence[tuple[object, object]] = DEFAULT_DATE_PATCHES) -> DataFrame:
    """The feature table with corrected start dates, ``year`` and ``log_members``."""
    fixes = [(k, v.isoformat() if isinstance(v, dt.date) else v) for k, v in patches]
    patched = patch_values(spark, features, "anime_id", "start_date", fixes)
    return (patched.withColumn("year", F.year("start_date"))
            .withColumn("log_members", F.log1p(F.col("members").cast("double"))))


def write_csv(df: DataFrame, path: str) -> str:
    """Write a header CSV folder (one file per partition). Texts keep their
    padding, and quotes inside them are doubled."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path

"""One nested document per title, for a catalogue site or a search index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_list(order: Sequence[str], fields: Sequence[str]) -> Column:
    """The group's rows as structs of ``fields``, sorted by ``order``."""
    rest = [f for f in fields if f not in order]
    return F.transform(F.sort_array(F.collect_list(F.struct(*order, *rest))), lambda row: F.struct(*[row[f].alias(f) for f in fields]))


def title_documents(titles: DataFrame, genres: DataFrame, company_links: DataFrame, companies: DataFrame,
                    character_links: DataFrame, characters: DataFrame, voice_links: DataFrame, persons: DataFrame) -> DataFrame:
    """``titles`` with their ``genres``, ``companies`` and ``characters``, the latter with
    their ``voices``. Links bring their names along before they are grouped, so each list
    is built by one aggregate; a title without links has empty lists."""
    names = lambda df, key: df.select(key, "name")
    genre_list = genres.groupBy("anime_id").agg(F.sort_array(F.collect_list("genre_name")).alias("genres"))
    company_list = (company_links.join(names(companies, "company_id"), "company_id", "left").groupBy("anime_id")
                    .agg(ordered_list(["company_id", "role"], ["company_id", "name", "role"]).alias("companies")))
    voices = (voice_links.join(names(persons, "person_id"), "person_id", "left").groupBy("anime_id", "character_id")
              .agg(ordered_list(["person_id", "language"], ["person_id", "name", "language"]).alias("voices")))
    cast = (character_links.join(names(characters, "character_id"), "character_id", "left")
            .join(voices, ["anime_id", "character_id"], "left")
            .withColumn("voices", F.coalesce("voices", F.array().cast(voices.schema["voices"].dataType))))
    character_list = cast.groupBy("anime_id").agg(
        ordered_list(["character_id"], ["character_id", "name", "role", "voices"]).alias("characters"))
    out = titles
    for part in (genre_list, company_list, character_list):
        column = part.columns[1]
        out = out.join(part, "anime_id", "left").withColumn(column, F.coalesce(column, F.array().cast(part.schema[column].dataType)))
    return out

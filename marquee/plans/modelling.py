"""Feature table to a numeric model frame, a deterministic split and saved splits.

The split orders titles by the MD5 of ``"<seed>:<anime_id>"``, so it depends
only on the keys: any partitioning, any engine, any rerun gives the same rows.
Positions in that order come from bucketed ranks (see ``operators.ordering``),
never from a one-task sort.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.ordering import global_positions

BASE_FEATURES = ["score", "genre_count", "producer_count", "studio_count", "voice_actor_count", "year"]
# A level that gets no indicator column; its rows stay and fall into the baseline.
FOLDED_LEVELS = ("TV Special",)
# Every level is a term of the models, whose cross products the driver solves.
MAX_LEVELS = 1_000


@dataclass
class ModelFrame:
    frame: DataFrame          # anime_id, log_members, features array<double>
    feature_names: list[str]


def model_frame(features: DataFrame, folded_levels=FOLDED_LEVELS) -> ModelFrame:
    """Year and log target, drop incomplete rows, one-hot the title type.

    Type levels are the distinct exact spellings of the remaining rows in binary
    order; the first is the baseline. The level list is the only value that
    reaches the driver. More than ``MAX_LEVELS`` spellings raise a ValueError: such
    a column does not hold title types.
    """
    kept = dated(features).where(F.col("score").isNotNull())
    levels = sorted(r["type"] for r in kept.select("type").distinct().limit(MAX_LEVELS + 1).collect())
    if len(levels) > MAX_LEVELS:
        raise ValueError(f"more than {MAX_LEVELS} title types; clean the column before fitting models on it")
    dummies = [lvl for lvl in levels[1:] if lvl not in folded_levels]
    names = BASE_FEATURES + [f"type_{lvl}" for lvl in dummies]
    return ModelFrame(kept.select("anime_id", "log_members", feature_array(names)), names)


def dated(features: DataFrame) -> DataFrame:
    """Titles with a year, a type and a log of their members."""
    base = (features.withColumn("year", F.year("start_date"))
            .withColumn("log_members", F.log1p(F.col("members").cast("double"))))
    return base.where(F.col("log_members").isNotNull() & F.col("year").isNotNull() & F.col("type").isNotNull())


def feature_array(names: list[str]) -> F.Column:
    """The columns called ``names`` as doubles; ``type_<level>`` is an indicator."""
    values = [(F.col("type") == F.lit(n[len("type_"):])).cast("double") if n.startswith("type_")
              else F.coalesce(F.col(n).cast("double"), F.lit(0.0)) for n in names]
    return F.array(*values).alias("features")


def score_frame(features: DataFrame, names: list[str]) -> DataFrame:
    """``anime_id, score, features`` of titles with or without a score: the features
    called ``names`` with the log of the members in place of the score."""
    swapped = ["log_members" if n == "score" else n for n in names]
    return dated(features).select("anime_id", F.col("score").cast("double").alias("score"), feature_array(swapped))


def earlier_record(titles: DataFrame, company_links: DataFrame) -> DataFrame:
    """``anime_id, earlier_titles, studio_record``: over all pairs of one of a title's
    studios and a title of that studio that started on an earlier day, their number and
    their mean ``log_members``. Titles without studios are left out.

    A studio's titles are first summed by day, so even the largest studio has no more
    rows to run over than days."""
    credits = company_links.where(F.lower("role") == "studio").select("anime_id", "company_id").distinct()
    linked = credits.join(titles.select("anime_id", "start_date", "log_members"), "anime_id")
    daily = linked.groupBy("company_id", "start_date").agg(F.count(F.lit(1)).alias("n"), F.sum("log_members").alias("total"))
    before = Window.partitionBy("company_id").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    so_far = daily.select("company_id", "start_date", F.sum("n").over(before).alias("n"), F.sum("total").over(before).alias("total"))
    per_title = linked.join(so_far, ["company_id", "start_date"]).groupBy("anime_id").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("earlier_titles"), F.sum("total").alias("total"))
    return per_title.select("anime_id", "earlier_titles", (F.col("total") / F.nullif("earlier_titles", F.lit(0))).alias("studio_record"))


def split_hash(key: str, seed: int) -> F.Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def split_assignment(frame: DataFrame, key: str = "anime_id", seed: int = 42,
                     test_size: float = 0.2) -> DataFrame:
    """``key, split, split_pos``: rows in ascending MD5 order; the first
    ceil(test_size * n) are ``test``. ``split_pos`` is the 1-based position."""
    hashed = frame.select(key, split_hash(key, seed).alias("_h"))
    proxy = F.conv(F.substring("_h", 1, 12), 16, 10).cast("double")
    ranked = global_positions(hashed, ["_h"], proxy, pos_col="split_pos")
    n = frame.count()
    n_test = math.ceil(test_size * n)
    split = F.when(F.col("split_pos") <= n_test, "test").otherwise("train")
    return ranked.select(key, split.alias("split"), "split_pos")


def dataset(mf: ModelFrame, seed: int = 42, test_size: float = 0.2) -> DataFrame:
    """Model frame rows with their split and position in the split order."""
    split = split_assignment(mf.frame, seed=seed, test_size=test_size)
    return mf.frame.join(split, "anime_id").select("anime_id", "split", "log_members", "features", "split_pos")


def write_dataset(spark: SparkSession, data: DataFrame, feature_names: list[str], path: str) -> str:
    """Save the splits (partitioned by ``split``) and the ordered feature names."""
    data.write.mode("overwrite").partitionBy("split").parquet(f"{path}/data")
    write_feature_names(spark, feature_names, path)
    return path


def write_feature_names(spark: SparkSession, feature_names: list[str], path: str) -> None:
    names = spark.createDataFrame([(i + 1, n) for i, n in enumerate(feature_names)], "position int, feature string")
    names.coalesce(1).write.mode("overwrite").parquet(f"{path}/features")


def read_dataset(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Reread saved splits; non-numeric or missing feature values become 0."""
    data = spark.read.parquet(f"{path}/data")
    names = [r["feature"] for r in spark.read.parquet(f"{path}/features").orderBy("position").collect()]
    clean = F.transform(F.col("features"), lambda x: F.coalesce(F.nanvl(x.try_cast("double"), F.lit(0.0)), F.lit(0.0)))
    data = data.withColumn("features", clean)
    return data.select("anime_id", "split", "log_members", "features", "split_pos"), names


def assign_folds(train: DataFrame, n_test: int, k: int = 5, pos_col: str = "split_pos") -> DataFrame:
    """Contiguous, unshuffled folds over training rows in split order: the
    first ``n % k`` folds take one extra row. Training positions follow the
    test rows, so the rank within training is ``split_pos - n_test``."""
    n = train.count()
    q, rem = divmod(n, k)
    r = F.col(pos_col) - F.lit(n_test) - 1
    big = F.lit(rem * (q + 1))
    fold = F.when(r < big, F.floor(r / F.lit(q + 1))).otherwise(
        F.lit(rem) + F.floor((r - big) / F.lit(max(q, 1))))
    return train.withColumn("fold", fold.cast("int"))


def standardization(mean_x, std_x) -> list[tuple[int, float, float, float]]:
    """``position, mean, std, scale`` with scale 1 where std is 0."""
    return [(i + 1, float(m), float(s), float(s) if s > 0 else 1.0) for i, (m, s) in enumerate(zip(mean_x, std_x))]

"""Keyed loads: dedupe, upsert, insert-if-absent, parent checks and dense ids.

Dedupe is an aggregate (``min_by`` / ``max_by`` of the whole row), not a window:
aggregates combine partially on the map side, so a key that holds a third of
all rows is reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import scratch_path

# Repeated keys that are sent to every task, about 100 MB of them.
REPEATED_KEYS = 2_000_000


def _order(order: str | Column | Sequence[str | Column]) -> Column:
    if isinstance(order, (str, Column)):
        return F.col(order) if isinstance(order, str) else order
    parts = [F.col(o) if isinstance(o, str) else o for o in order]
    return parts[0] if len(parts) == 1 else F.struct(*parts)


def keep_one_per_key(df: DataFrame, keys: Sequence[str], order: str | Column | Sequence[str | Column],
                     keep: str = "first") -> DataFrame:
    """One row per key: the row with the smallest (``first``) or largest
    (``last``) ``order`` value, taken whole. NULL order values never win."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    pick = F.min_by if keep == "first" else F.max_by
    row = pick(F.struct(*[F.col(c) for c in others]), _order(order)).alias("_row")
    return df.groupBy(*keys).agg(row).select(*keys, *[F.col("_row").getField(c).alias(c) for c in others])


def repeated_apart(df: DataFrame, key: str, most: int = REPEATED_KEYS) -> tuple[DataFrame, DataFrame]:
    """Rows whose key occurs once, and all others; rows without a key are dropped.

    Only the second part needs a choice between rows. The first is neither sorted nor
    sent to other tasks, which matters for wide rows. If more than ``most`` keys are
    repeated, too many for every task to know them, all rows are in the second part."""
    keyed, path = df.where(F.col(key).isNotNull()), scratch_path(df.sparkSession, "repeated-keys")
    keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(key).write.parquet(path)
    repeated = df.sparkSession.read.parquet(path)
    if repeated.count() > most:
        return keyed.where(F.lit(False)), keyed
    known = F.broadcast(repeated)
    return keyed.join(known, key, "left_anti"), keyed.join(known, key, "left_semi")


def upsert(stored: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-or-replace: every key of ``source`` takes the source row in every
    column (NULLs included); stored keys absent from ``source`` stay.

    ``source`` must already hold one row per key. The result is a new frame;
    write it to a new table version, never over the one being read.
    """
    if stored is None:
        return source
    kept = stored.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*stored.columns))


def insert_new(stored: DataFrame | None, source: DataFrame, keys: Sequence[str],
               any_case: Sequence[str] = ()) -> DataFrame:
    """Insert-if-absent: stored keys keep their rows; only unseen keys are added.
    Keys in ``any_case`` are the same whatever their letter case."""
    if stored is None:
        return source
    folded = lambda k: F.lower(F.col(k)) if k in any_case else F.col(k)
    known = stored.select(*[folded(k).alias(f"_stored_{k}") for k in keys])
    same = [folded(k) == F.col(f"_stored_{k}") for k in keys]
    fresh = source.join(known, same, "left_anti")
    return stored.unionByName(fresh.select(*stored.columns))


def with_parent(df: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows whose ``key`` exists in ``parent`` (a semi join; the parent is not duplicated)."""
    pk = parent_key or key
    ids = parent.select(F.col(pk).alias(key))
    return df.join(ids, key, "left_semi")


def without_parent(df: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows whose ``key`` is missing from ``parent`` (an anti join)."""
    pk = parent_key or key
    ids = parent.select(F.col(pk).alias(key))
    return df.join(ids, key, "left_anti")


def dense_ids(names: DataFrame, name_col: str, id_col: str, stored: DataFrame | None = None) -> DataFrame:
    """Give each distinct name a dense integer id in binary order of the names.

    Names already in ``stored`` (compared ignoring case) keep their ids; new
    names are numbered after the stored maximum, in binary order. Names are spread
    over ranges whose split points come from the names themselves; each range is
    numbered by itself and shifted by the number of names before it.
    """
    distinct = names.select(name_col).where(F.col(name_col).isNotNull()).distinct()
    start = 0
    if stored is not None:
        known = stored.select(F.lower(name_col).alias("_k"))
        distinct = distinct.join(known, F.lower(F.col(name_col)) == F.col("_k"), "left_anti")
        start = stored.agg(F.max(id_col)).first()[0] or 0
    # Written out, because a range's number must not change between the two readings.
    ranges = distinct.repartitionByRange(name_col).withColumn("_range", F.spark_partition_id()).checkpoint()
    before, offsets = 0, []
    for r in ranges.groupBy("_range").count().orderBy("_range").collect():
        offsets.append((r["_range"], before))
        before += r["count"]
    shifts = names.sparkSession.createDataFrame(offsets, "_range int, _before long")
    within = F.row_number().over(Window.partitionBy("_range").orderBy(name_col))
    ranked = ranges.withColumn("_row", within).join(F.broadcast(shifts), "_range").withColumn("_pos", F.col("_row") + F.col("_before"))
    fresh = ranked.select((F.col("_pos") + F.lit(start)).cast("int").alias(id_col), name_col)
    if stored is None:
        return fresh
    return stored.select(id_col, name_col).unionByName(fresh)

"""Global order without a single-partition sort.

An unpartitioned window (``row_number() over (order by x)``) moves every row to
one task. These operators instead cut the value range into buckets from an
approximate quantile sketch, count rows per bucket (a tiny table), turn the
counts into offsets and rank rows only within their bucket.

Bucket numbering: a value equal to one of the sketch's split points gets an odd
bucket of its own, values strictly between two split points get the even bucket
between them. A value that holds a large share of all rows therefore always
sits alone in an odd bucket, which is spread over salted sub-buckets. The number of split points grows
with the row count, so that an even bucket holds about ``TARGET_BUCKET_ROWS`` rows
at every size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows an even bucket should hold, and the fewest split points.
TARGET_BUCKET_ROWS = 1_000_000
MIN_GRID = 8
# Sub-buckets for a single value that holds many rows, for callers whose proxy is
# the order value itself (ties are then spread over the sub-buckets).
HEAVY_VALUE_SALT = 64


def with_bucket(df: DataFrame, value: str, splits: np.ndarray, out: str) -> DataFrame:
    """Add the bucket number of ``value`` against the sorted ``splits``: twice the
    number of splits below the value, plus one when the value equals a split.

    The count comes from a binary search written as one small projection per
    halving step, so it stays inside generated code (no per-element lambda)
    and each step reads the previous step's column instead of repeating it.
    """
    max_splits = max(len(splits), 1)
    splits = F.lit(splits)
    v = F.col(value)
    pos = "_bsearch"
    d = df.withColumn(pos, F.lit(0))
    step = 1
    while step * 2 <= max_splits:
        step *= 2
    while step >= 1:
        probe = F.try_element_at(splits, F.col(pos) + F.lit(step))
        d = d.withColumn(pos, F.when(probe < v, F.col(pos) + F.lit(step)).otherwise(F.col(pos)))
        step //= 2
    exact = F.coalesce(F.try_element_at(splits, F.col(pos) + F.lit(1)) == v, F.lit(False)).cast("int")
    return d.withColumn(out, F.col(pos) * 2 + exact).drop(pos)


def grid_for(rows: int) -> int:
    """Split points for ``rows`` values: about ``TARGET_BUCKET_ROWS`` per bucket."""
    return max(MIN_GRID, math.ceil(rows / TARGET_BUCKET_ROWS))


def split_points(df: DataFrame, value: str, grid: int) -> np.ndarray:
    """At most ``grid`` distinct values of ``value`` that cut the rows into about equal parts."""
    probs = [(i + 0.5) / grid for i in range(grid)]
    found = df.agg(F.percentile_approx(value, probs, grid * 10)).first()[0]
    return np.unique(np.array(found or [], dtype=float))


def global_positions(df: DataFrame, order: Sequence[str], proxy: Column, pos_col: str = "pos",
                     tiebreak: Sequence[str] | None = None, grid: int | None = None,
                     salt: int = 1) -> DataFrame:
    """Add a 1-based position in ascending ``order`` across the whole frame.

    ``proxy`` is a non-NULL double that never decreases along ``order`` (the
    value itself for a numeric order, leading digits for a hash). With
    ``salt > 1`` (only valid when the proxy is the order value itself), rows
    whose value equals a heavy split value are spread over ``salt`` sub-buckets
    by a hash of ``tiebreak``, so equal values come in a fixed but hashed order
    and no single task ranks them all. The input is checkpointed once, then
    read three times.
    """
    tiebreak = list(tiebreak or order)
    # Read three times below: checkpoint once so the input plan runs once.
    d = df.withColumn("_p", proxy).checkpoint()
    if grid is None:
        grid = grid_for(d.count())
    d = with_bucket(d, "_p", split_points(d, "_p", grid), "_b")
    b = F.col("_b")
    if salt > 1:
        salted = F.when(b % 2 == 1, F.pmod(F.xxhash64(*[F.col(c) for c in tiebreak]), F.lit(salt))).otherwise(0)
    else:
        salted = F.lit(0)
    d = d.withColumn("_s", salted)

    counts = d.groupBy("_b", "_s").agg(F.count("*").alias("_c"))
    w = Window.orderBy("_b", "_s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # At most (2 * grid + 1) * salt rows: the offset table has a proven size bound.
    offsets = counts.withColumn("_off", F.sum("_c").over(w) - F.col("_c")).select("_b", "_s", "_off")
    ranked = d.withColumn("_rn", F.row_number().over(Window.partitionBy("_b", "_s").orderBy(*order)))
    out = ranked.join(F.broadcast(offsets), ["_b", "_s"]).withColumn(
        pos_col, (F.col("_off") + F.col("_rn")).cast("long"))
    return out.drop("_p", "_b", "_s", "_rn", "_off")

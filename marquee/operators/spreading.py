"""Joins on keys that may hold a large share of the rows of either side.

A hash join sends all rows of a key to one task. Here a sketch finds the frequent keys
of both sides. Their rows are dealt over parts, and each part meets every part of the
other side: with ``a`` parts on the left and ``b`` on the right, a left row is repeated
``b`` times and a right row ``a`` times. All other rows are sent once, as usual.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is frequent if it holds more than one in PARTS rows, so there are fewer than PARTS
# such keys, and a part of one holds about one in PARTS rows.
PARTS = 128
# Values that the sketch follows. Its counts are off by less than a tenth of 1 / PARTS.
TRACKED = 8_192


def frequent_keys(df: DataFrame, key: str) -> dict[int, int]:
    """The keys that hold more than one in ``PARTS`` rows, and the number of parts to deal
    their rows over. Reads nothing but the key column."""
    keys = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("_k"))
    rows, top = keys.agg(F.count(F.lit(1)), F.expr(f"approx_top_k(_k, {PARTS}, {TRACKED})")).first()
    return {t["item"]: math.ceil(t["count"] * PARTS / rows) for t in top or [] if t["count"] * PARTS > rows}


def parts_of(key: str, frequent: dict[int, int]) -> Column:
    """The number of parts of each row's key."""
    if not frequent:
        return F.lit(1)
    known = F.create_map(*[F.lit(x) for item in frequent.items() for x in item])
    return F.coalesce(F.try_element_at(known, F.col(key).cast("long")), F.lit(1))


def spread_join(left: DataFrame, right: DataFrame, key: str, left_frequent: dict[int, int],
                right_frequent: dict[int, int], how: str = "inner") -> DataFrame:
    """``left.join(right, key, how)`` for inner and, if no right key is frequent, left semi joins.
    Frequent keys may be counted before rows are filtered out: that only makes smaller parts."""
    if how not in ("inner", "left_semi") or (how == "left_semi" and right_frequent):
        raise ValueError("only inner joins can spread both sides, and left semi joins the left one")
    if not left_frequent and not right_frequent:
        return left.join(right, key, how)

    def dealt(df: DataFrame, own: str, own_parts: Column, other: str, other_parts: Column) -> DataFrame:
        # By the row's content, so that a repeated task deals its rows alike.
        part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), own_parts).cast("int")
        return df.select("*", part.alias(own), F.explode(F.sequence(F.lit(0), other_parts - 1)).alias(other))

    a, b = parts_of(key, left_frequent), parts_of(key, right_frequent)
    joined = dealt(left, "_left", a, "_right", b).join(dealt(right, "_right", b, "_left", a), [key, "_left", "_right"], how)
    return joined.drop("_left", "_right")

"""Exact quantiles by selection on the leading bits of the numbers.

A double is turned into a whole number that sorts alike. In each round every task
counts its rows by the next ``DIGIT_BITS`` bits, only the counts are exchanged, and
each wanted rank is narrowed down to the rows that share the bits found so far. After
at most four rounds, and mostly after two, a rank's value is known. No row is moved
or sorted, and what is exchanged doesn't grow with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import scratch_path

DIGIT_BITS = 16
LOW_BITS = (1 << 63) - 1


def number_bits(value: Column) -> Column:
    """The 64 bits of a number as a long; NULL for NULL and NaN. Both zeros are the same."""
    v = value.cast("double")
    filled = F.coalesce(v, F.lit(0.0)) + F.lit(0.0)
    bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), filled)
    return F.when(v.isNotNull() & ~F.isnan(v), bits.cast("long"))


def sort_key(bits: Column) -> Column:
    """A long that sorts as the number with these bits; applied twice, the bits again."""
    return bits.bitwiseXOR(F.shiftright(bits, 63).bitwiseAND(F.lit(LOW_BITS)))


def number_of(key: Column) -> Column:
    """The number that a sort key stands for."""
    bits = sort_key(key)
    exponent = F.shiftright(bits, 52).bitwiseAND(F.lit(2047))
    fraction = bits.bitwiseAND(F.lit((1 << 52) - 1)).cast("double")
    size = (F.when(exponent == 0, fraction * F.lit(2.0 ** -1074))
            .otherwise((F.lit(1.0) + fraction * F.lit(2.0 ** -52)) * F.pow(F.lit(2.0), exponent - 1023)))
    return F.when(bits < 0, -size).otherwise(size)


def digit_counts(rows: DataFrame, key: str, by: Sequence[str], place: int, above: int,
                 wanted: DataFrame | None = None) -> DataFrame:
    """``by..., parent, prefix, c, lo, hi``: rows and smallest and largest key per
    ``prefix``, the key's bits from ``place`` up. ``parent`` are those from ``above`` up;
    if ``wanted`` is given, only its parents are counted."""
    parent = F.shiftright(key, above) if above < 64 else F.lit(0).cast("long")
    rows = rows.select(*by, parent.alias("parent"), F.shiftright(key, place).alias("prefix"), F.col(key).alias("_k"))
    if wanted is not None:
        rows = rows.join(wanted.select(*by, "parent"), [*by, "parent"], "left_semi")
    return rows.groupBy(*by, "parent", "prefix").agg(
        F.count(F.lit(1)).alias("c"), F.min("_k").alias("lo"), F.max("_k").alias("hi"))


def key_quantiles(rows: DataFrame, key: str, probs: Sequence[float], by: Sequence[str],
                  digit_bits: int = DIGIT_BITS) -> DataFrame:
    """``by..., p, q, n, _pi`` from sort keys, for callers that read ``rows`` from a
    stored table: they are read once per round. Rows with a NULL key or group count nowhere."""
    spark, by = rows.sparkSession, list(by)
    rows = rows.where(F.col(key).isNotNull())

    def kept(df: DataFrame) -> DataFrame:
        # Two rows per group and probability. Read from files, so that Spark knows
        # their size and sends them to the rows, or joins by shuffling if there are many.
        path = scratch_path(spark, "ranks")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    before = Window.partitionBy(*by, "parent").orderBy("prefix").rowsBetween(Window.unboundedPreceding, 0)
    ranks, found, above = None, [], 64
    while above > 0:
        place = max(above - digit_bits, 0)
        counts = digit_counts(rows, key, by, place, above, ranks)
        if ranks is None:
            counts = kept(counts)
            ranks = wanted_ranks(counts.groupBy(*by).agg(F.sum("c").alias("n")), by, probs)
        placed = counts.withColumn("end", F.sum("c").over(before)).withColumn("start", F.col("end") - F.col("c"))
        ranks = kept(ranks.join(placed, [*by, "parent"]).where("left >= start AND left < end").select(
            *by, "n", "p", "_pi", "upper", "share", (F.col("left") - F.col("start")).alias("left"),
            F.col("prefix").alias("parent"), "lo", "hi"))
        found.append(ranks.where("lo = hi"))
        ranks, above = ranks.where("lo < hi").drop("lo", "hi"), place
        if ranks.isEmpty():
            break
    ends = reduce(DataFrame.unionByName, found).withColumn("x", number_of(F.col("lo")))
    low, high = F.max(F.when(~F.col("upper"), F.col("x"))), F.max(F.when(F.col("upper"), F.col("x")))
    between = F.when(F.col("_x0") == F.col("_x1"), F.col("_x0")).otherwise(
        F.col("_x0") + (F.col("_x1") - F.col("_x0")) * F.col("share"))
    return (ends.groupBy(*by, "n", "p", "_pi", "share").agg(low.alias("_x0"), high.alias("_x1"))
            .select(*by, "p", between.alias("q"), "n", "_pi"))


def wanted_ranks(sizes: DataFrame, by: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """The rank below and above each quantile of groups of ``n`` rows, and the quantile's
    ``share`` of the way between them."""
    at = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.lit(i).alias("_pi"), F.lit(upper).alias("upper"))
                   for i, p in enumerate(probs) for upper in (False, True)])
    position = (F.col("n") - 1) * F.col("p")
    return (sizes.select(*by, "n", F.inline(at))
            .withColumn("share", position - F.floor(position))
            .withColumn("left", F.when(F.col("upper"), F.ceil(position)).otherwise(F.floor(position)))
            .withColumn("parent", F.lit(0).cast("long")))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    digit_bits: int = DIGIT_BITS) -> DataFrame:
    """Exact quantiles of ``value`` per ``by`` group, linearly interpolated between the
    order statistics at rank ``(n - 1) * p`` (0-based), the rule of NumPy's and pandas'
    default: ``by..., p, q, n, _pi``, one row per group and probability (``_pi`` is its
    place in ``probs``). NULL and NaN values are ignored, and so are NULL groups. The
    values are checkpointed once."""
    keys = list(by) or ["_all"]
    base = df if by else df.withColumn("_all", F.lit(0))
    bits = base.select(*keys, number_bits(F.col(value)).alias("_bits")).checkpoint()
    found = key_quantiles(bits.select(*keys, sort_key(F.col("_bits")).alias("_key")), "_key", probs, keys, digit_bits)
    return found.select(*by, "p", "q", "n", "_pi")

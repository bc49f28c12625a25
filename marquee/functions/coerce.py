"""Type coercions that never fail a job: a value that does not parse becomes NULL
(or a stated default) instead of raising under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def iso_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text written exactly as ``yyyy-MM-dd`` with a real calendar day.

    Month-only and year-only values, other layouts, words and impossible days
    (``2019-02-30``) are NULL. The shape check keeps lenient forms such as
    ``2006-2-3`` out.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, fmt))


def truncated_int(c: Column | str, default: int | None = 0) -> Column:
    """Read text as a number and truncate it toward zero (``'12.0'`` is 12).

    NULL, non-numeric text, NaN, infinities and values beyond the int range give
    ``default``.
    """
    d = F.when(is_numeric_text(c), _col(c).try_cast("double"))
    ok = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(2147483648.0))
    value = F.when(ok, d.try_cast("int"))
    return value if default is None else F.coalesce(value, F.lit(default))


def is_numeric_text(c: Column | str) -> Column:
    """True when the text is a decimal number, maybe with an exponent. Words and
    suffixes that a cast would accept (``nan``, ``12d``) are not numbers."""
    return F.coalesce(_col(c).cast("string").rlike(NUMBER_PATTERN), F.lit(False))


def to_decimal(c: Column | str, precision: int = 4, scale: int = 2) -> Column:
    """Cast to ``decimal(precision, scale)``; out-of-range values become NULL."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def nan_to_null(c: Column | str) -> Column:
    """Spark's NaN is a value, not a missing one; turn it into NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)

"""Text cleaning expressions, all JVM-side (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow no-break
# space, medium mathematical space and ideographic space.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}]"
)

# Text values that exports use for "no value".
NULL_TOKENS = ["", "nan", "NaN", "None"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove Unicode white space from both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def null_if_token(c: Column | str, tokens: list[str] | None = None) -> Column:
    """NULL when the value is one of the "no value" tokens, else the value."""
    c = _col(c)
    return F.when(~c.isin(tokens if tokens is not None else NULL_TOKENS), c)


def clean_token(c: Column | str) -> Column:
    """Strip, then map "no value" tokens to NULL."""
    return null_if_token(strip(c))


def collapse_repeated_word(c: Column | str) -> Column:
    """Clean a genre-like label.

    Strip; NULL, empty and the "no value" tokens give NULL; a value made of
    exactly two white-space separated tokens that are equal ignoring case
    (``Action Action``, ``ACTION Action``) becomes its first token; anything else
    is returned stripped.
    """
    s = clean_token(c)
    return collapse_doubled(s, word_split(s))


def word_split(s: Column) -> Column:
    """Split on runs of Unicode white space."""
    return F.split(s, f"{WHITESPACE_CLASS}+")


def collapse_doubled(s: Column, parts: Column) -> Column:
    """The doubled-token rule of ``collapse_repeated_word`` on an already
    cleaned value ``s`` and its ``word_split`` parts. Pass both as columns of an
    earlier projection so that the regular expressions run once per row."""
    first = F.get(parts, 0)
    doubled = (F.size(parts) == 2) & (F.lower(first) == F.lower(F.get(parts, 1)))
    return F.when(s.isNull(), F.lit(None).cast("string")).when(doubled, first).otherwise(s)


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points (``length`` counts characters, which is the same)."""
    return F.char_length(_col(c))

"""String expressions. Missing values are treated as empty, and strings are never implicitly trimmed or case-folded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that have the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def or_blank(*texts: Column | str) -> Column:
    """Return the first non-null string, even if empty, defaulting to an empty string."""
    return F.coalesce(*texts, F.lit(""))


def default_if_blank(text: Column, default: str) -> Column:
    """Replace an empty or null string with `default`."""
    return F.when(text != "", text).otherwise(default)


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` alone would leave tabs."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def words(text: Column | str) -> Column:
    """Tokenize a string into distinct lowercase words, excluding years and other numbers."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0))


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Return whether the string contains any of `substrings`.

    Replaces every other substring with the first, then searches for that one. This evaluates `text` once,
    whereas a filter with multiple `contains` calls would evaluate it once per substring.
    """
    first, *rest = substrings
    for substring in rest:
        text = F.replace(text, F.lit(substring), F.lit(first))
    return text.contains(first)

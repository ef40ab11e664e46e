"""Text predicates and list splitting.

Catalogue text is dirty (mixed case, padding), so predicates on text ignore
case by lower-casing both sides, while grouping, joining and sorting stay
exact (binary) comparisons.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space.
_OUTER_BLANKS = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blank(col) -> Column:
    """Remove outer white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(col), _OUTER_BLANKS, "")


def contains_ci(col, needle: str) -> Column:
    """``needle`` occurs in ``col``, ignoring case; null when ``col`` is null."""
    return F.lower(_col(col)).contains(needle.lower())


def equals_ci(col, value: str) -> Column:
    """``col`` equals ``value`` ignoring case, without trimming."""
    return F.lower(_col(col)) == F.lit(value.lower())


def starts_with_ci(col, prefix: str) -> Column:
    """``col`` starts with ``prefix`` ignoring case, without trimming."""
    return F.lower(_col(col)).startswith(prefix.lower())


def starts_with_word_ci(col, word: str) -> Column:
    """``col`` starts with the whole word ``word`` (then white space or end)."""
    pattern = "^" + re.escape(word.lower()) + r"(\s|$)"
    return F.lower(_col(col)).rlike(pattern)


def list_items(col) -> Column:
    """Split a comma-separated list into trimmed, non-empty items (an array)."""
    items = F.transform(F.split(_col(col), ","), strip_blank)
    return F.filter(items, lambda s: s != "")


# A colon and the subtitle after it, and a trailing sequel number: digits, or a Roman numeral, optionally after "part".
_SUBTITLE = r"\s*:.*$"
_SEQUEL_NUMBER = r"\s+(part\s+)?(\d+|[ivx]+)$"


def title_stem(col) -> Column:
    """The title a series shares: lower-cased, trimmed, without subtitle or sequel number.

    'Echo 2', 'Echo II' and 'Echo: The Return' all give 'echo'.
    """
    t = F.lower(strip_blank(col))
    return strip_blank(F.regexp_replace(F.regexp_replace(t, _SUBTITLE, ""), _SEQUEL_NUMBER, ""))

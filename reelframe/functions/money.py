"""Parsing the gross-income text into a currency code and a whole amount.

The income column holds text such as ``$ 12345`` or ``INR 500``.  After removing
outer white space, the currency is the text before the first blank and the
amount is the rest, read as a whole number of at most 18 digits.  Amounts are
never converted between currencies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelframe.functions.text import strip_blank

# A whole number that fits a signed 64-bit integer.
_WHOLE_NUMBER = r"^[0-9]{1,18}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def income_currency(col="worlwide_gross_income") -> Column:
    """Currency code: text before the first blank; null for null or blank text."""
    text = strip_blank(_col(col))
    return F.when(text != "", F.regexp_extract(text, r"^(\S+)", 1))


def income_amount(col="worlwide_gross_income") -> Column:
    """Whole amount after the currency code, or null if it is not a number."""
    text = strip_blank(_col(col))
    rest = strip_blank(F.regexp_extract(text, r"(?s)^\S+\s+(.*)$", 1))
    return F.when(rest.rlike(_WHOLE_NUMBER), rest.cast("long"))

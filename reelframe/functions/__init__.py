"""Column-level building blocks: exact rounding, text predicates, money and bands."""

from reelframe.functions.bands import bucketize, rating_band
from reelframe.functions.money import income_amount, income_currency
from reelframe.functions.numeric import (
    int_div,
    mean_half_up,
    ratio_half_up,
    weighted_rating,
    wr_denominator,
    wr_numerator,
)
from reelframe.functions.text import (
    contains_ci,
    equals_ci,
    list_items,
    starts_with_ci,
    starts_with_word_ci,
    strip_blank,
)

__all__ = [
    "bucketize",
    "rating_band",
    "income_amount",
    "income_currency",
    "int_div",
    "mean_half_up",
    "ratio_half_up",
    "weighted_rating",
    "wr_denominator",
    "wr_numerator",
    "contains_ci",
    "equals_ci",
    "list_items",
    "starts_with_ci",
    "starts_with_word_ci",
    "strip_blank",
]

"""Collapsing the labels of a key into one sorted list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_joined(values: Column, sep: str = ",") -> Column:
    """Aggregate: the non-null values joined by ``sep`` in ascending order.

    Repeats are kept; the result is null when every value is null (an empty
    group never yields an empty string).
    """
    items = F.array_sort(F.collect_list(values))
    return F.when(F.size(items) > 0, F.array_join(items, sep))


def sorted_distinct(values: Column) -> Column:
    """Aggregate: the distinct non-null values as an ascending array.

    ``collect_set`` merges partial sets per task, so repeated rows are dropped
    before the shuffle.
    """
    return F.array_sort(F.collect_set(values))


def collapse_labels(
    df: DataFrame, keys: Sequence[str], label: str, alias: str | None = None, sep: str = ","
) -> DataFrame:
    """One row per ``keys`` with its non-null ``label`` values joined and sorted."""
    return df.groupBy(*keys).agg(sorted_joined(F.col(label), sep).alias(alias or label))


def label_arrays(df: DataFrame, key: str, label: str, alias: str) -> DataFrame:
    """One row per ``key`` with the sorted array of its distinct non-null labels."""
    return df.groupBy(key).agg(sorted_distinct(F.col(label)).alias(alias))


def empty_if_null(col: str) -> Column:
    """An array column with null replaced by the empty array of strings."""
    return F.coalesce(F.col(col), F.array().cast("array<string>"))

"""Profiling operators: row counts, null profiles, ranges, keys and repeats."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelframe.operators.spread import tasks_for


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack DataFrames with equal column names."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact row count of each table: ``table_name, table_rows``.

    One row per table even when a table is empty (a global aggregate always
    yields one row).
    """
    return union_all(
        [
            df.agg(F.count(F.lit(1)).alias("table_rows")).select(
                F.lit(name).alias("table_name"), "table_rows"
            )
            for name, df in tables.items()
        ]
    )


def null_profile(df: DataFrame, declared: T.StructType, table: str | None = None) -> DataFrame:
    """Declared nullability and actual null count of every declared column.

    The counts come from one scan (a single aggregate), then the one wide row
    is unpivoted into ``column_name, is_nullable, null_count``.  With ``table``
    given, a leading ``table_name`` column is added.
    """
    counts = df.agg(
        *[
            F.count_if(F.col(f.name).isNull()).cast("long").alias(f"c{i}")
            for i, f in enumerate(declared.fields)
        ]
    )
    pairs = ", ".join(
        f"'{f.name}', '{'YES' if f.nullable else 'NO'}', c{i}"
        for i, f in enumerate(declared.fields)
    )
    stacked = counts.selectExpr(
        f"stack({len(declared.fields)}, {pairs}) as (column_name, is_nullable, null_count)"
    )
    if table is not None:
        stacked = stacked.select(F.lit(table).alias("table_name"), "*")
    return stacked


def column_ranges(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """One row with ``min_<alias>`` and ``max_<alias>`` for each column.

    ``columns`` maps an output alias to a column name.  Nulls are ignored and
    an all-null column gives nulls.
    """
    aggs = []
    for alias, col in columns.items():
        aggs.append(F.min(col).alias(f"min_{alias}"))
        aggs.append(F.max(col).alias(f"max_{alias}"))
    return df.agg(*aggs)


def frequency(df: DataFrame, keys: Sequence, name: str = "count") -> DataFrame:
    """Rows per combination of ``keys`` (nulls form groups), as a bigint."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def key_profile(
    child: DataFrame, fk: str, parent: DataFrame, pk: str, relationship: str
) -> DataFrame:
    """Measures one foreign key: child rows, distinct keys, orphans, fan-out.

    Each side is first reduced to one row per key value (partial aggregation
    absorbs hot keys).  The two are then stacked and grouped where they lie,
    which finds the keys on both sides without sorting them for a join.
    """
    counts = child.groupBy(F.col(fk).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    # A null key refers to nothing, not even to a null in the parent.
    parents = parent.filter(F.col(pk).isNotNull()).select(F.col(pk).alias("_k")).distinct()
    sides = counts.withColumn("_hit", F.lit(False)).unionByName(
        parents.withColumns({"_n": F.lit(0).cast("long"), "_hit": F.lit(True)})
    )
    per_key = sides.groupBy("_k").agg(F.sum("_n").alias("_n"), F.max("_hit").alias("_hit"))
    return per_key.filter("_n > 0").agg(
        F.lit(relationship).alias("relationship"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("child_rows"),
        F.count("_k").cast("long").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(~F.col("_hit"), F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.max(F.when(F.col("_k").isNotNull(), F.col("_n"))).cast("long").alias("max_fanout"),
    )


def repeat_profile(df: DataFrame, key: Sequence[str], table: str) -> DataFrame:
    """Exact repeats and key conflicts of one table.

    ``rows``, ``distinct_rows`` (whole rows, nulls equal), ``repeated_rows`` and
    ``key_conflicts``: key values held by two or more distinct whole rows.
    The rows are dealt out by key once, to tasks of a fixed number of rows.
    There whole rows are collapsed and then counted per key, so a row repeated
    many times takes the memory of one.
    """
    df = df.repartition(tasks_for(df), *key)
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = whole.groupBy(*key).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants")
    )
    return per_key.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("_variants"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count_if(F.col("_variants") > 1).cast("long").alias("key_conflicts"),
    ).select(
        "table_name",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "key_conflicts",
    )

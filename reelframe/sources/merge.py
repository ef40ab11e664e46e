"""Merging a later batch of rows into a table by key (an upsert).

Rows of the batch replace the table's rows with the same key, and rows with
new keys are added.  The table side is reduced with an anti join against the
batch's keys, so no window or sort runs over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(batch: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One batch row per key: the greatest by ``order`` (an aggregate, not a window).

    ``max_by`` over a struct is a partial aggregate, so a key repeated many
    times in the batch is reduced per task before the shuffle.
    """
    cols = [c for c in batch.columns if c not in key]
    winner = F.max_by(F.struct(*cols), F.struct(*order))
    return batch.groupBy(*key).agg(winner.alias("_row")).select(*key, "_row.*")


def upsert(table: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """The table after merging ``batch`` into it.

    A batch that may hold several versions of a key needs ``order``, the
    columns that tell which is the latest; only that one is merged.  Without
    it, every batch row is taken as it is.
    """
    if order:
        batch = latest_per_key(batch, key, order)
    kept = table.join(batch.select(*key), list(key), "left_anti")
    return kept.unionByName(batch.select(*table.columns))


def upsert_summary(table: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Counts of the merge: rows updated (changed), unchanged, inserted, and kept untouched."""
    t = table.select(*key, F.struct(*[c for c in table.columns if c not in key]).alias("_old"))
    b = batch.select(*key, F.struct(*[c for c in table.columns if c not in key]).alias("_new"))
    both = t.join(b, list(key), "full_outer")
    status = (
        F.when(F.col("_old").isNull(), "inserted")
        .when(F.col("_new").isNull(), "untouched")
        .when(F.col("_old").eqNullSafe(F.col("_new")), "unchanged")
        .otherwise("updated")
    )
    return both.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))

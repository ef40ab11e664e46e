"""Counting pairs of members that share groups (co-stars of a film, labels of a film).

Pairs are the result itself, so every pair a group contributes has to be
produced once.  What must not happen is one task producing all pairs of a
very large group: adaptive execution cannot see that skew, because the
group's input rows are few while its output is quadratic.  Groups whose
pair count exceeds ``hot_pairs`` are therefore salted: one side is split into
``buckets`` slices by a hash of the member, the other side is copied once per
slice, and each (group, slice) joins in its own task.  All other groups are
dealt out once, to tasks of a fixed number of memberships, and are told apart
and joined where they lie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.operators.spread import tasks_for


def shared_group_pairs(
    left: DataFrame,
    right: DataFrame,
    group: str,
    left_item: str,
    right_item: str,
    count_col: str,
    ordered: bool = False,
    hot_pairs: int = 1_000_000,
    buckets: int = 64,
    left_cols: Sequence[str] = (),
    aggs: Sequence[Column] = (),
) -> DataFrame:
    """Pairs (left_item, right_item) with the number of distinct groups both belong to.

    ``left`` and ``right`` hold (group, item) memberships, repeats allowed.
    With ``ordered`` the pair must satisfy left_item < right_item (pairs of one
    member set, each unordered pair once).  ``left_cols`` are further columns
    of ``left`` that depend only on the group (such as a film's rating); they
    travel with every pair of the group, so ``aggs`` can summarise them per
    pair next to the count.  ``right`` is counted first to find the number of
    tasks, so it should be the larger side and cheap to count, like a stored table.
    """
    tasks = tasks_for(right)
    lhs = left.select(group, left_item, *left_cols).repartition(tasks, group)
    rhs = right.select(group, right_item).repartition(tasks, group)
    # Repeats count here too: at worst a group is salted without need.
    sizes = rhs.groupBy(group).agg(F.count(F.lit(1)).alias("_nr"))
    if ordered:
        sizes = sizes.withColumn("_nl", F.col("_nr"))
    else:
        sizes = sizes.join(lhs.groupBy(group).agg(F.count(F.lit(1)).alias("_nl")), group)
    # Each has thousands of memberships, so these are few.
    hot = F.broadcast(sizes.filter(F.col("_nl") * F.col("_nr") > hot_pairs).select(group))

    plain = lhs.join(hot, group, "left_anti").distinct().join(rhs.distinct(), group)
    slices = F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("_slice")
    sliced = lhs.join(hot, group, "left_semi").distinct().withColumn("_slice", F.pmod(F.xxhash64(left_item), F.lit(buckets)).cast("int"))
    copied = rhs.join(hot, group, "left_semi").distinct().select("*", slices)
    pairs = plain.unionByName(sliced.join(copied, [group, "_slice"]).drop("_slice"))
    if ordered:
        pairs = pairs.filter(F.col(left_item) < F.col(right_item))
    return pairs.groupBy(left_item, right_item).agg(F.count(F.lit(1)).alias(count_col), *aggs)

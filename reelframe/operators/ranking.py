"""Leaderboards and top-k selections that stay distributed.

A global ranking window (``ORDER BY`` with no ``PARTITION BY``) moves every row
into one task.  These operators avoid that:

* ``leaderboard`` takes the first ``k`` rows with a top-k sort (each task keeps
  only its best ``k``), then ranks those rows.  Ranks within a sorted prefix
  equal the global ranks, because every row ranked above a kept row is kept.
  Without ``k`` all rows are ranked, range by range (see ``ordered``).
* ``dense_rank_bounded`` ranks a column whose values come from a small, known
  domain (such as ratings rounded to one decimal) by ranking the distinct
  values and joining the ranks back.
* ``top_n_per_group`` keeps the rank filter right above a partitioned window,
  so Spark trims each group to ``n`` rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.operators.ordered import number_rows

_RANKERS = {
    "row_number": F.row_number,
    "rank": F.rank,
    "dense_rank": F.dense_rank,
}


def leaderboard(
    df: DataFrame,
    order: Sequence[Column],
    k: int | None,
    method: str = "row_number",
    rank_col: str | None = None,
    tiebreak: Sequence[Column] = (),
) -> DataFrame:
    """The first ``k`` rows by ``order`` then ``tiebreak``, or all rows if ``k`` is None, optionally ranked.

    ``rank_col`` receives ``method`` (row_number, rank or dense_rank) over
    ``order``; row_number also uses ``tiebreak`` so it is deterministic.  The
    tie-break decides which tied rows survive the cut but never changes a rank
    or dense rank.
    """
    if k is None and rank_col is not None:
        names = {"row_number": "_row_number"} | {method: rank_col}
        return number_rows(df, order, tiebreak, **names).select(*df.columns, rank_col)
    top = df.orderBy(*order, *tiebreak)
    top = top if k is None else top.limit(k)
    if rank_col is None:
        return top
    ranking = list(order) + (list(tiebreak) if method == "row_number" else [])
    # At most k rows remain, so a single-partition window is cheap here.
    return top.withColumn(rank_col, _RANKERS[method]().over(Window.orderBy(*ranking)).cast("long"))


def dense_rank_bounded(
    df: DataFrame, value: str, rank_col: str, descending: bool = True, nulls_last: bool = True
) -> DataFrame:
    """Dense rank of ``value`` over all rows, for a column with few distinct values.

    A global window would move every row into one task.  Instead the distinct
    values are aggregated (partially, per task), ranked in one small window and
    broadcast back with a null-safe join.  Use only where the value domain is
    bounded by construction: a rating rounded to one decimal place has at most
    91 values plus null, so the broadcast side never grows with the data.
    """
    values = df.select(F.col(value).alias("_v")).distinct()
    ranked = values.withColumn(
        rank_col, F.dense_rank().over(Window.orderBy(sort_key("_v", descending, nulls_last))).cast("long")
    )
    return df.join(F.broadcast(ranked), F.col(value).eqNullSafe(F.col("_v")), "inner").drop("_v")


def sort_key(name: str, descending: bool, nulls_last: bool) -> Column:
    """Sort expression for ``name`` with an explicit null placement."""
    if descending:
        return F.desc_nulls_last(name) if nulls_last else F.desc_nulls_first(name)
    return F.asc_nulls_last(name) if nulls_last else F.asc_nulls_first(name)


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    method: str = "row_number",
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked at most ``n`` within their group.

    The filter sits directly above the window so that Spark's group-limit
    optimisation trims each group before the exchange.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, _RANKERS[method]().over(w).cast("long"))
    return ranked.filter(F.col(rank_col) <= n)


def within_top_k(df: DataFrame, key: str, top: DataFrame, top_key: str | None = None) -> DataFrame:
    """Keep rows of ``df`` whose ``key`` is among the keys of ``top`` (null matches null).

    ``top`` is a top-k result (at most k rows), so broadcasting it is safe at
    any data size.
    """
    top_key = top_key or key
    keys = top.select(F.col(top_key).alias("_top_key"))
    return df.join(F.broadcast(keys), F.col(key).eqNullSafe(F.col("_top_key")), "left_semi")

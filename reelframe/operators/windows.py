"""Ordered computations: running statistics and gaps between events.

Running statistics of small ordered inputs (one row per genre label) take a
single window partition; large tables are summed range by range.  Event gaps
run over every credit, so they avoid a window partitioned by a possibly hot
entity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions.numeric import ratio_half_up_units
from reelframe.operators.ordered import moving, number_rows


def running_stats(
    df: DataFrame,
    order: Sequence[Column],
    units: str,
    scale_in: int,
    scale_out: int,
    total_col: str,
    mean_col: str,
    preceding: int | None = None,
    large: bool = False,
) -> DataFrame:
    """Running total and cumulative (or moving) mean of an exact fixed-point column.

    ``units`` holds integers in units of ``10**-scale_in``.  The total covers
    this and every earlier row; the mean covers the same rows, or only this
    row and ``preceding`` rows before it.  Both skip nulls and are rounded half
    up to ``scale_out`` places from the exact sums.  By default one task holds
    all rows, which suits one row per small category.  With ``large`` the rows
    are dealt into ranges; ``order`` should then tell them apart.
    """
    shift = 10 ** (scale_in - scale_out)

    def shown(rows: DataFrame, total: Column, mean_num: Column, mean_den: Column) -> DataFrame:
        total = ratio_half_up_units(total, F.lit(shift), 0) / F.lit(float(10**scale_out))
        mean = ratio_half_up_units(mean_num, mean_den * shift, 0) / F.lit(float(10**scale_out))
        return rows.select(*df.columns, total.alias(total_col), mean.alias(mean_col))

    if large:
        counted = df.withColumn("_one", F.when(F.col(units).isNotNull(), 1))
        rows = number_rows(counted, order, row_number="_at", totals={"_total": units, "_count": "_one"})
        if preceding is None:
            return shown(rows, F.col("_total"), F.col("_total"), F.col("_count"))
        rows = moving(rows, "_at", preceding, {"_num": F.sum(units), "_den": F.count(units)})
        return shown(rows, F.col("_total"), F.col("_num"), F.col("_den"))
    cumulative = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    frame = (
        cumulative
        if preceding is None
        else Window.orderBy(*order).rowsBetween(-preceding, Window.currentRow)
    )
    return shown(df, F.sum(units).over(cumulative), F.sum(units).over(frame), F.count(units).over(frame))


def event_gaps(
    events: DataFrame, entity: str, date: str, tiebreak: str, gap_col: str = "gap_days"
) -> DataFrame:
    """Days from each event to the entity's previous event in (date, tiebreak) order.

    The first event of an entity gets null; events after another on the same
    date get 0.  Only the first event of each (entity, date) can have a
    positive gap, and it equals the distance to the entity's previous distinct
    date.  So the ordered window runs over distinct (entity, date) pairs, whose
    number per entity is bounded by the calendar, not by the entity's event
    count; a prolific entity never lands in one task in full.
    """
    per_date = events.groupBy(entity, date).agg(F.min(tiebreak).alias("_first"))
    w = Window.partitionBy(entity).orderBy(date)
    per_date = per_date.withColumn("_prev", F.lag(date).over(w))
    joined = events.join(per_date, [entity, date], "inner")
    gap = F.when(F.col(tiebreak) == F.col("_first"), F.datediff(F.col(date), F.col("_prev"))).otherwise(
        F.lit(0)
    )
    return joined.withColumn(gap_col, gap.cast("int")).drop("_first", "_prev")

"""Ranks, running totals and moving windows over all rows of a large table.

A window without a partition key moves every row into one task.  Here the rows
are dealt into ranges of their order first, each range is numbered and summed
on its own, and a small table with one row per range then says what lies
before it.  No task holds more than its range, and a value that very many rows
share may span several ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.runtime import work_dir

#: Rows that a task of ``moving`` holds, besides those carried over from the range before.
BLOCK_ROWS = 1_000_000


def _plus(before: Column, own: Column) -> Column:
    """The sum of two running totals, of which either may be null for want of values."""
    return F.coalesce(before + own, before, own)


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    tiebreak: Sequence[Column] = (),
    row_number: str = "position",
    rank: str | None = None,
    dense_rank: str | None = None,
    totals: Mapping[str, str] | None = None,
    parts: int | None = None,
) -> DataFrame:
    """``df`` with the place of every row in the order of the whole table.

    ``order`` and ``tiebreak`` are sort expressions and should together tell
    rows apart; rows that they don't tell apart are numbered in any order.
    ``row_number``, ``rank`` and ``dense_rank`` name the new columns; the ranks
    follow ``order`` alone.  ``totals`` maps further new columns to the columns
    that they sum up to and including each row, nulls left out.  The rows are
    dealt into ``parts`` ranges, by default the session's number of shuffle
    partitions, and written once under the shared checkpoint folder.
    """
    spark, totals = df.sparkSession, dict(totals or {})
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order, *tiebreak).withColumn("_part", F.spark_partition_id())
    rows = Window.partitionBy("_part").orderBy(*order, *tiebreak)
    peers = Window.partitionBy("_part").orderBy(*order)
    so_far = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = {"_row": F.row_number().over(rows), "_rank": F.rank().over(peers), "_dense": F.dense_rank().over(peers)}
    local |= {f"_sum{i}": F.sum(f"`{column}`").over(so_far) for i, column in enumerate(totals.values())}
    path = work_dir(spark, "ordered")
    ranged.select("*", *(column.alias(name) for name, column in local.items())).write.parquet(path)
    placed = spark.read.parquet(path)

    # From here to ``before`` there are at most two rows per range.
    sums = [f"_sum{i}" for i in range(len(totals))]
    last = placed.groupBy("_part").agg(F.max("_row").alias("_row"))
    ends = placed.join(F.broadcast(last), ["_part", "_row"], "left_semi").withColumn("_end", F.lit(True))
    starts = placed.filter("_row = 1").withColumn("_end", F.lit(False))
    edges = starts.unionByName(ends).withColumn("_value", F.dense_rank().over(Window.orderBy(*order)))
    edges = edges.select("_part", "_end", "_value", "_row", "_rank", "_dense", *sums)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = edges.filter("_end").select(
        "_part",
        F.coalesce(F.sum("_row").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_dense").over(earlier), F.lit(0)).alias("_values_before"),
        F.lag("_value").over(Window.orderBy("_part")).alias("_value_before"),
        *(F.sum(name).over(earlier).alias(f"{name}_before") for name in sums),
    )
    # A value that spans ranges has the rank of its first row, which is the start or lies before the end of a range.
    first_of_value = F.min(F.col("_rows_before") + F.col("_rank")).over(Window.partitionBy("_value"))
    first = edges.join(whole, "_part").withColumn("_first", first_of_value).filter("NOT _end")
    goes_on = F.coalesce(F.col("_value") == F.col("_value_before"), F.lit(False)).cast("long")
    repeated = F.sum(goes_on).over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = first.select(
        "_part", "_rows_before", "_first", (F.col("_values_before") - repeated).alias("_values_before"),
        *(f"{name}_before" for name in sums),
    )

    found = placed.join(F.broadcast(before), "_part")
    new = {row_number: F.col("_rows_before") + F.col("_row")}
    if rank:
        new[rank] = F.when(F.col("_rank") == 1, F.col("_first")).otherwise(F.col("_rows_before") + F.col("_rank"))
    if dense_rank:
        new[dense_rank] = F.col("_values_before") + F.col("_dense")
    new |= {name: _plus(F.col(f"{part}_before"), F.col(part)) for name, part in zip(totals, sums)}
    return found.select(*(f"`{name}`" for name in df.columns), *(column.alias(name) for name, column in new.items()))


def moving(
    df: DataFrame, position: str, preceding: int, aggregates: Mapping[str, Column], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``df`` with aggregates over each row and the ``preceding`` rows before it.

    ``position`` numbers the rows from 1 without gaps, as ``number_rows`` does.
    The rows are cut into blocks; the last rows of a block are copied to the
    next one, whose first rows need them.
    """
    size = max(block_rows, preceding)
    block, inside = F.floor((F.col(position) - 1) / size), (F.col(position) - 1) % size
    needed_next = inside >= size - preceding
    copies = F.when(needed_next, F.array(block, block + 1)).otherwise(F.array(block))
    spread = df.withColumn("_own", block).withColumn("_block", F.explode(copies))
    frame = Window.partitionBy("_block").orderBy(position).rowsBetween(-preceding, Window.currentRow)
    found = spread.select("*", *(column.over(frame).alias(name) for name, column in aggregates.items()))
    return found.filter("_block = _own").drop("_block", "_own")

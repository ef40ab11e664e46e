"""Ranks and sums over range-partitioned rows equal an unpartitioned window."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelframe.operators.ordered import moving, number_rows
from reelframe.operators.ranking import leaderboard
from reelframe.operators.windows import running_stats


def order():
    return [F.desc_nulls_last("score")]


def tiebreak():
    return [F.asc("id")]


def table(spark, rows, values):
    """Few different scores, of which one belongs to a third of the rows; some are null."""
    hot = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 31 == 1, None).otherwise(F.pmod(F.xxhash64("id"), F.lit(values)))
    amount = F.when(F.col("id") % 5 > 0, F.pmod(F.xxhash64("id"), F.lit(1000)))
    return spark.range(rows).select("id", hot.cast("int").alias("score"), amount.alias("amount"))


@pytest.mark.parametrize("rows,values,parts", [(1_000_000, 50, 16), (5_000, 3, 40), (5_000, 100_000, 7), (3, 2, 8), (0, 1, 4)])
def test_equals_a_window(spark, rows, values, parts):
    df = table(spark, rows, values)
    got = number_rows(df, order(), tiebreak(), "n", "r", "d", {"total": "amount"}, parts)
    rows_, peers = Window.orderBy(*order(), *tiebreak()), Window.orderBy(*order())
    total = F.sum("amount").over(rows_.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    wanted = df.select(
        "*", F.row_number().over(rows_).cast("long").alias("n"), F.rank().over(peers).cast("long").alias("r"),
        F.dense_rank().over(peers).cast("long").alias("d"), total.alias("total"),
    )
    assert got.columns == wanted.columns and got.count() == rows
    assert got.exceptAll(wanted).isEmpty()


def test_the_first_rows_without_values_have_no_total(spark):
    df = spark.createDataFrame([(i, None if i < 6 else i) for i in range(12)], "id long, amount long")
    got = {r["id"]: r["total"] for r in number_rows(df, [F.asc("id")], totals={"total": "amount"}, parts=5).collect()}
    assert got == {i: None if i < 6 else sum(range(6, i + 1)) for i in range(12)}


@pytest.mark.parametrize("preceding,block", [(2, 10), (9, 10), (25, 10), (0, 10)])
def test_moving_windows_cross_blocks(spark, preceding, block):
    df = table(spark, 400, 9).withColumn("position", F.col("id") + 1)
    aggregates = {"s": F.sum("amount"), "m": F.max("score")}
    frame = Window.orderBy("position").rowsBetween(-preceding, Window.currentRow)
    wanted = df.select("*", *(a.over(frame).alias(name) for name, a in aggregates.items()))
    got = moving(df, "position", preceding, aggregates, block)
    assert got.columns == wanted.columns and got.count() == 400 and got.exceptAll(wanted).isEmpty()


@pytest.mark.parametrize("method", ["row_number", "rank", "dense_rank"])
def test_leaderboard_of_all_rows(spark, method):
    df = table(spark, 2_000, 20)
    some = leaderboard(df, order(), 2_000, method, "place", tiebreak())
    every = leaderboard(df, order(), None, method, "place", tiebreak())
    assert every.columns == some.columns and every.count() == 2_000 and every.exceptAll(some).isEmpty()


@pytest.mark.parametrize("preceding", [None, 2])
def test_running_stats_of_a_large_table(spark, preceding):
    df = table(spark, 3_000, 20)
    one, many = (
        running_stats(df, tiebreak(), "amount", 2, 2, "total", "mean", preceding, large=large) for large in (False, True)
    )
    assert many.columns == one.columns and many.count() == 3_000 and many.exceptAll(one).isEmpty()

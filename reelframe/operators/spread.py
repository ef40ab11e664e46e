"""Dealing rows out by key to as many tasks as there is work for.

Adaptive execution sizes tasks by the compressed bytes that they read.  Ids and
labels compress so well that one such task can hold many millions of rows, and
the memory for sorting and telling them apart grows with the table.  Here the
number of tasks follows the number of rows, so a task's share stays the same.
Frames dealt out by the same column to equally many tasks also join, and are
grouped by that column, without being shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def tasks_for(*frames: DataFrame, rows_per_task: int = 250_000) -> int:
    """How many tasks the rows of ``frames`` need: at least one for every core.

    Counting is cheap for stored tables, whose files carry their number of rows.
    """
    rows = sum(frame.count() for frame in frames)
    return max(frames[0].sparkSession.sparkContext.defaultParallelism, -(-rows // rows_per_task))

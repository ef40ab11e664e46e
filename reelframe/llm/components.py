"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node, root``, with the smallest node as root.

    ``links`` has the columns ``a`` and ``b``.  In each round a node takes the
    smallest label among its neighbours, and then the label of that label, so
    chains shorten by more than half per round.  Labels only fall, so the
    rounds end by themselves.  Every round reads and writes tables in the
    shared folder: joins then start from plain shuffles, which Spark splits
    when one node has very many links, and a lost executor repeats one round.
    Null ends are ignored; no links give no rows.
    """
    ends = links.filter("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    both = ends.select("a", "b").union(ends.select("b", "a")).distinct()
    both = stored(both, "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("root").alias("near"))
        step = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("root")
        )
        target = labels.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = step.join(target, "root").select(
            "node", F.least("root", "next").alias("root"), (F.least("root", "next") != F.col("old")).alias("moved")
        )
        moved = stored(moved, "labels")
        labels = moved.select("node", "root")
        if moved.filter("moved").isEmpty():
            return labels

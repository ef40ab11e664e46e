"""Connected components of people linked through shared groups (films).

The graph is kept bipartite, person to film, instead of materialising every
pair of people on a film: a film with ``c`` people costs ``c`` rows, not
``c**2``.  In each round every person points to the smallest person of their
films, the pointers are followed to their ends, and the people are merged into
those ends.  Films left with a single end link nobody any more and drop out,
so only the first round handles all memberships and the later ones little.

Each round's tables are written to the shared checkpoint folder, so lineage
stays short and a lost executor only repeats the current round.  Joins start
from plain shuffles, which Spark splits where one person has very many films.
The job removes only tables it wrote itself in this run.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.runtime import remove_own_folder, work_dir


def _cut(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under ``folder`` and read it back.

    The written table cuts the lineage like a checkpoint, but is read with the
    vectorised columnar reader; it lives in the shared checkpoint folder, so
    it survives the loss of any executor.
    """
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _ends(pointers: DataFrame, folder: str) -> DataFrame:
    """Where each node of ``pointers`` (``_n`` to a smaller ``_l``) arrives by following them to the end."""
    for hop in itertools.count(1):
        onward = pointers.select(F.col("_n").alias("_l"), F.col("_l").alias("_next"))
        # Each hop doubles the distance, so long chains take few.
        followed = pointers.join(onward, "_l", "left").select(
            "_n", F.coalesce("_next", "_l").alias("_l"), F.col("_next").isNotNull().alias("_moved")
        )
        followed = _cut(followed, folder, f"ends-{hop}")
        pointers = followed.drop("_moved")
        if followed.filter("_moved").isEmpty():
            return pointers


def _linking(links: DataFrame) -> DataFrame:
    """The smallest node of each group that has more than one."""
    return links.groupBy("_g").agg(F.min("_n").alias("_l"), F.max("_n").alias("_last")).filter("_l < _last").drop("_last")


def min_label_components(
    members: DataFrame, node: str, group: str
) -> DataFrame:
    """Component of every node: ``node, component_id, component_size``.

    ``members`` holds (node, group) memberships; two nodes are linked when they
    share a group.  ``component_id`` is the smallest node id of the component.
    """
    spark = members.sparkSession
    folder = work_dir(spark, "components")
    links = _cut(members.select(F.col(node).alias("_n"), F.col(group).alias("_g")).distinct(), folder, "links-0")
    labels = links.select("_n", F.col("_n").alias("_l")).distinct()
    # Every group with two nodes or more merges some, so the rounds end by themselves.
    for turn in itertools.count(1):
        passing = f"{folder}/round-{turn}"
        smallest = _cut(_linking(links), passing, "smallest")
        if smallest.isEmpty():
            break
        links = links.join(smallest, "_g")
        pointers = links.groupBy("_n").agg(F.min("_l").alias("_l")).filter("_l < _n")
        ends = _ends(_cut(pointers, passing, "pointers"), passing)
        merged = links.drop("_l").join(ends, "_n", "left")
        links = _cut(merged.select(F.coalesce("_l", "_n").alias("_n"), "_g").distinct(), folder, f"links-{turn}")
        onward = ends.select(F.col("_n").alias("_l"), F.col("_l").alias("_end"))
        labels = labels.join(onward, "_l", "left").select("_n", F.coalesce("_end", "_l").alias("_l"))
        labels = _cut(labels, folder, f"labels-{turn}")
        for done in (passing, f"{folder}/links-{turn - 1}", f"{folder}/labels-{turn - 1}"):
            remove_own_folder(spark, done)
    sizes = labels.groupBy("_l").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "_l").select(
        F.col("_n").alias(node), F.col("_l").alias("component_id"), "component_size"
    )

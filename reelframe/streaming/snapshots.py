"""Exactly-once result tables for streaming aggregations.

A streaming aggregation in update mode emits, per micro-batch, the new totals
of the keys that changed; Spark keeps the running totals in its checkpointed
state store.  Each batch is merged into the previous result snapshot and
written as a new snapshot folder named by the batch id.  A batch replayed after
a failure rewrites the same folder from the same predecessor, so nothing is
counted twice, and readers always see a complete snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SNAPSHOT = "batch="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def completed_batches(spark: SparkSession, results: str) -> list[int]:
    """Ids of the snapshots under ``results`` that were written completely."""
    fs, root = _fs(spark, results)
    if not fs.exists(root):
        return []
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(_SNAPSHOT) and fs.exists(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            done.append(int(name[len(_SNAPSHOT) :]))
    return sorted(done)


def merge_batch(updates: DataFrame, batch_id: int, results: str, keys: Sequence[str]) -> None:
    """Write snapshot ``batch_id``: the previous snapshot with ``updates`` replacing its keys."""
    spark = updates.sparkSession
    earlier = [b for b in completed_batches(spark, results) if b < batch_id]
    merged = updates
    if earlier:
        previous = spark.read.parquet(f"{results}/{_SNAPSHOT}{earlier[-1]}")
        same_key = reduce(
            lambda a, b: a & b, [previous[k].eqNullSafe(updates[k]) for k in keys]
        )
        kept = previous.join(updates, same_key, "left_anti")
        merged = kept.unionByName(updates)
    merged.write.mode("overwrite").parquet(f"{results}/{_SNAPSHOT}{batch_id}")


def latest_snapshot(spark: SparkSession, results: str, schema: str) -> DataFrame:
    """The newest complete result snapshot, or an empty frame before the first batch."""
    done = completed_batches(spark, results)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{results}/{_SNAPSHOT}{done[-1]}")


def run_available(
    aggregated: DataFrame, keys: Sequence[str], job: str, query_name: str | None = None
) -> None:
    """Process every file available now through ``aggregated`` and merge the updates.

    ``job`` holds ``checkpoint`` (offsets and state) and ``results``
    (snapshots).  Rerunning resumes from the checkpoint: files already
    processed are skipped and totals continue from the stored state.
    """
    results = f"{job}/results"
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", f"{job}/checkpoint")
        .foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, results, keys))
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()


def drop_columns(df: DataFrame, prefix: str) -> DataFrame:
    """``df`` without helper columns whose names start with ``prefix``."""
    return df.select(*[F.col(c) for c in df.columns if not c.startswith(prefix)])

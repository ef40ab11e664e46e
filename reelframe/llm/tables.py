"""Reading the corpus tables and cutting long plans with written tables."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from reelframe.runtime import work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table ``table`` of a data folder, as stored."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and read back.

    The written table cuts the lineage, can be read several times without
    repeating the work, and survives the loss of any executor.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not have yet, whatever its columns are called."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def portions(sizes: list[int], most: int) -> Iterator[slice]:
    """Slices of neighbouring items whose sizes sum to about ``most``, each with one item at least."""
    start = total = 0
    for at, size in enumerate(sizes):
        if total and total + size > most:
            yield slice(start, at)
            start, total = at, 0
        total += size
    if sizes:
        yield slice(start, len(sizes))

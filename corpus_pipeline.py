"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as written to
Parquet, and returns documents again; the last one returns the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.llm import decontaminate, packing, quality, secrets, simhash
from reelframe.llm.queries import vocabulary
from reelframe.llm.tables import read, stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that satisfy the quality policy."""
    return quality.keep_good(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_first(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.without_leaks(docs, read(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with credentials blanked out."""
    return secrets.redact(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of the documents, packed into training sequences."""
    return packing.pack_texts(docs, vocabulary())


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", uncontaminated),
    ("secret scan", without_secrets),
    ("sequence packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the ``documents`` table; each result is written before the next stage reads it."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

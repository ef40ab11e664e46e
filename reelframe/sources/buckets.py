"""The catalogue stored in buckets by film, so that tables meet without being shuffled.

Nearly every analysis joins films, ratings, labels and credits on the film's
id.  Stored in the same number of buckets by that id, and sorted within them,
the rows of a film lie in the same bucket of every table, and a join reads
bucket by bucket.  The cost of a shuffle is paid once, when the tables are
stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelframe import schema as S
from reelframe.operators.profile import row_counts
from reelframe.runtime import filesystem, hadoop_path, input_tag, job_dir, latest_version, publish, remove_own_folder, work_dir
from reelframe.sources.catalog import Catalog, table_path

#: The column with the film's id; people have none and are stored by their own.
BUCKET_KEYS = {table: "id" if "id" in schema.names else "movie_id" for table, schema in S.SCHEMAS.items()}


def store_in_buckets(catalog: Catalog, out: str, buckets: int) -> str:
    """Write all tables in ``buckets`` buckets as a new version under ``out``; returns the version's folder.

    A bucket should hold a few hundred megabytes of the largest table.
    """
    spark = catalog.movies.sparkSession

    def write(staged: str) -> None:
        for table, df in catalog.items():
            key, name = BUCKET_KEYS[table], f"writing_{staged.rsplit('/', 1)[1]}_{table}"
            # As many tasks as buckets, each with its own, so that a bucket becomes one file.
            rows = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
            rows.option("path", f"{staged}/{table}").saveAsTable(name)
            # The table's files lie outside the warehouse and stay.
            spark.sql(f"DROP TABLE {name}")

    return publish(spark, f"{out}/{buckets}", write)


def open_buckets(spark: SparkSession, out: str, buckets: int) -> Catalog:
    """The latest version that ``store_in_buckets`` wrote under ``out`` with so many buckets."""
    folder = latest_version(spark, f"{out}/{buckets}")
    if folder is None:
        raise FileNotFoundError(f"no catalogue in {buckets} buckets under {out}")
    tables = {}
    for table, schema in S.SCHEMAS.items():
        name, key = f"{folder.rsplit('/', 1)[1].replace('-', '_')}_{table}", BUCKET_KEYS[table]
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{folder}/{table}'"
        )
        tables[table] = spark.table(name)
    return Catalog.from_tables(tables)


def bucketed_catalogue(spark: SparkSession, folder: str, out: str | None = None, buckets: int = 32) -> Catalog:
    """The catalogue in ``folder``, stored in buckets under ``out`` (this job's shared folder by default) and opened."""
    out = out or f"{job_dir(spark, 'buckets')}/{input_tag(folder)}"
    store_in_buckets(Catalog.load(spark, folder), out, buckets)
    return open_buckets(spark, out, buckets)


@contextmanager
def passing_buckets(spark: SparkSession, folder: str, bucket_bytes: int = 32 << 20) -> Iterator[Catalog]:
    """The catalogue in ``folder`` in buckets for as long as the block runs, for many analyses of the same tables.

    There is a bucket for every ``bucket_bytes`` of all tables together, so a
    task's share stays the same however large the catalogue is.
    """
    paths = [table_path(folder, table) for table in S.TABLES]
    size = sum(filesystem(spark, path).getContentSummary(hadoop_path(spark, path)).getLength() for path in paths)
    buckets = max(spark.sparkContext.defaultParallelism, -(-size // bucket_bytes))
    out = work_dir(spark, "buckets")
    try:
        store_in_buckets(Catalog.load(spark, folder), out, buckets)
        yield open_buckets(spark, out, buckets)
    finally:
        remove_own_folder(spark, out)


def catalogue_buckets(spark: SparkSession, folder: str, out: str | None = None, buckets: int = 32) -> DataFrame:
    """Store the catalogue in buckets; returns the rows that each stored table holds: ``table_name, table_rows``."""
    return row_counts(dict(bucketed_catalogue(spark, folder, out, buckets).items()))

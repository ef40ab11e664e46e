"""Loading raw catalogue files into clean tables, with bad rows quarantined.

Each table is read with its declared schema.  A row is bad when a key column
is null, or, for tables keyed by one id (films, ratings, people), when its id
occurs in more than one row; every row holding such an id is bad.  All other
rows are written unchanged, since analyses count rows as stored.  Outputs are
replaced on every run, so a rerun after a stop never duplicates rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.runtime import input_tag, job_dir
from reelframe.sources.catalog import read_table

# Columns that must not be null for a row to be loaded.
LOAD_KEYS: dict[str, tuple[str, ...]] = {
    "movies": ("id",),
    "ratings": ("movie_id",),
    "genre": ("movie_id",),
    "people": ("id",),
    "director_mapping": ("movie_id", "name_id"),
    "role_mapping": ("movie_id", "name_id"),
}


def flag_bad_rows(df: DataFrame, table: str) -> DataFrame:
    """``df`` with a ``reason`` column: null for good rows, else why the row is bad.

    Repeated ids are found by counting rows per id (partially aggregated, so a
    hot id never gathers in one task) and joining the repeated ids back.
    """
    keys = LOAD_KEYS[table]
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    flagged = df
    if table in S.UNIQUE_KEY_TABLES:
        (key,) = keys
        repeated = (
            df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1)
            .select(F.col(key).alias("_dup"), F.lit(True).alias("_repeated"))
        )
        flagged = df.join(repeated, F.col(key) == F.col("_dup"), "left").drop("_dup")
        reason = F.when(null_key, "null_key").when(F.col("_repeated"), "duplicate_key")
        return flagged.withColumn("reason", reason).drop("_repeated")
    return flagged.withColumn("reason", F.when(null_key, "null_key"))


def load_table(spark: SparkSession, folder: str, table: str, out: str) -> dict[str, int]:
    """Write ``table``'s clean rows to ``out/clean/table`` and bad ones to ``out/quarantine/table``."""
    raw = read_table(spark, folder, table)
    flagged = flag_bad_rows(raw, table)
    clean_path = f"{out}/clean/{table}"
    bad_path = f"{out}/quarantine/{table}"
    flagged.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    flagged.filter(F.col("reason").isNotNull()).select(
        F.lit(table).alias("table_name"), "reason", *raw.columns
    ).write.mode("overwrite").parquet(bad_path)
    return {
        "rows_read": raw.count(),
        "rows_written": spark.read.parquet(clean_path).count(),
        "rows_quarantined": spark.read.parquet(bad_path).count(),
    }


def load_catalogue(spark: SparkSession, folder: str, out: str, concurrency: int = 3) -> DataFrame:
    """Load all six tables from ``folder`` into ``out``; one summary row per table.

    The tables are independent, so up to ``concurrency`` loads run at once.
    """
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        results = list(pool.map(lambda t: (t, *load_table(spark, folder, t, out).values()), S.TABLES))
    summary = results
    return spark.createDataFrame(
        summary, "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint"
    )


def catalogue_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the catalogue in ``folder``; ``out`` defaults to this job's shared folder."""
    return load_catalogue(spark, folder, out or f"{job_dir(spark, 'catalogue_load')}/{input_tag(folder)}")


# Reference query: rows read, written and quarantined per table under the load rules.
CATALOGUE_LOAD_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
       CAST(COUNT(*) FILTER (WHERE NOT bad) AS BIGINT) AS rows_written,
       CAST(COUNT(*) FILTER (WHERE bad) AS BIGINT) AS rows_quarantined
FROM (SELECT ({' OR '.join(f'{k} IS NULL' for k in keys)}
             {f"OR COUNT(*) OVER (PARTITION BY {keys[0]}) > 1" if t in S.UNIQUE_KEY_TABLES else ""}) AS bad
      FROM {t})"""
    for t, keys in LOAD_KEYS.items()
)

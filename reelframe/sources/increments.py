"""Totals over files that keep arriving, without reading all of them again.

The sums of each file are kept beside its size and time.  A later run lists the
files, reads those that are new or changed, drops the sums of those that are
gone, and adds up the rest.  The kept sums are replaced as a whole, by one
rename, so a run that stops halfway leaves the former ones in force and no file
is ever counted twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelframe import schema as S
from reelframe.functions.numeric import weighted_rating, wr_denominator, wr_numerator
from reelframe.runtime import hadoop_path, input_tag, job_dir, latest_version, publish
from reelframe.sources.catalog import table_path

_FILE = ("path", "length", "modified")


def refreshed_sums(
    spark: SparkSession, source: str, schema: StructType, keys: Sequence[str], sums: Mapping[str, Column], out: str
) -> DataFrame:
    """The ``sums`` per ``keys`` of all Parquet files under ``source``, reading only new and changed ones.

    ``sums`` are aggregates that may be added up, such as counts and sums.
    ``out`` keeps the state between runs and must not be shared by jobs with
    other keys or sums.
    """
    # Without its content, a file costs this reader no more than its entry in the listing.
    listing = spark.read.format("binaryFile").load(source)
    present = listing.select("path", "length", F.unix_millis("modificationTime").alias("modified"))
    last = latest_version(spark, out)
    known = spark.read.parquet(last) if last else None
    changed = (present if known is None else present.join(known, list(_FILE), "left_anti")).collect()
    gone = known is not None and not known.join(present, list(_FILE), "left_anti").isEmpty()

    if changed or gone or known is None:
        # Rows know their file by its address, in which special characters are escaped.
        named = [(*row, hadoop_path(spark, row["path"]).toUri().toString()) for row in changed]
        files = spark.createDataFrame(named, "path string, length long, modified long, _file string")
        rows = spark.read.schema(schema).parquet(source).withColumn("_file", F.col("_metadata.file_path"))
        if known is not None:
            rows = rows.filter(F.col("_file").isin([row[-1] for row in named]))
        partial = rows.groupBy("_file", *keys).agg(*(column.alias(name) for name, column in sums.items()))
        # A file without rows is remembered too, with nulls, or it would count as new each time.
        read = files.join(partial.withColumn("_any", F.lit(True)), "_file", "left").drop("_file")
        state = read if known is None else known.join(present, list(_FILE), "left_semi").unionByName(read)
        last = publish(spark, out, lambda staged: state.write.parquet(staged))
    kept = spark.read.parquet(last).filter("_any")
    return kept.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in sums))


def rating_totals_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Films, votes and vote-weighted rating per median rating, kept current as rating files are delivered.

    ``out`` keeps the state between runs; it defaults to this job's shared folder.
    """
    out = out or f"{job_dir(spark, 'rating_totals_refresh')}/{input_tag(folder)}"
    sums = {"no_of_movies": F.count(F.lit(1)), "total_votes": wr_denominator(), "weighted": wr_numerator()}
    totals = refreshed_sums(spark, table_path(folder, "ratings"), S.RATINGS, ["median_rating"], sums, out)
    return totals.withColumn("avg_rating", weighted_rating("weighted", "total_votes")).drop("weighted")


RATING_TOTALS_REFRESH_SQL = """
SELECT median_rating, CAST(COUNT(*) AS BIGINT) AS no_of_movies, CAST(SUM(total_votes) AS BIGINT) AS total_votes,
       CAST((2 * SUM(CAST(avg_rating * 10 AS BIGINT) * total_votes) + SUM(total_votes)) // NULLIF(2 * SUM(total_votes), 0) AS DOUBLE)
         / 10 AS avg_rating
FROM ratings GROUP BY median_rating
"""

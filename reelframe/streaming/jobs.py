"""Streaming versions of two catalogue aggregates.

Both read new Parquet files from a landing folder (``movies*.parquet`` or
``ratings*.parquet``), in whatever split into files and batches they arrive,
keep running totals in Spark's state store and publish exactly-once result
snapshots.  No watermark is set: a late film, such as one registered a year
after release, is counted like any other, and the grouping keys (months,
companies) are bounded by the catalogue, not by time.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.runtime import input_tag, job_dir
from reelframe.sources.catalog import read_table
from reelframe.streaming.snapshots import latest_snapshot, run_available


def _stream(spark: SparkSession, landing: str, table: str, files_per_batch: int | None) -> DataFrame:
    """The files of ``table``: single files or folders of part files whose names begin with the table's."""
    reader = spark.readStream.schema(S.SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{landing}/{table}*.parquet")


def _job(spark: SparkSession, name: str, landing: str, job: str | None) -> str:
    return job or f"{job_dir(spark, name)}/{input_tag(landing)}"


def monthly_counts_stream(stream: DataFrame) -> DataFrame:
    """Running films per stored year and release month name of a film stream."""
    return stream.groupBy("year", F.date_format("date_published", "MMMM").alias("month")).agg(
        F.count(F.lit(1)).alias("no_of_movies")
    )


def release_stream_monthly_counts(
    spark: SparkSession, landing: str, job: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Films per stored year and month, maintained over film files arriving in ``landing``.

    Runs the stream over every file present, then returns the current result.
    """
    job = _job(spark, "release_stream_monthly_counts", landing, job)
    counts = monthly_counts_stream(_stream(spark, landing, "movies", files_per_batch))
    run_available(counts, ["year", "month"], job)
    return latest_snapshot(
        spark, f"{job}/results", "year int, month string, no_of_movies bigint"
    ).select("year", "month", "no_of_movies")


def studio_votes_stream(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Running votes per production company of a rating stream joined to the static films."""
    films = movies.select(F.col("id").alias("movie_id"), "production_company")
    return (
        ratings.select("movie_id", "total_votes")
        .join(films, "movie_id", "inner")
        .groupBy("production_company")
        .agg(F.sum("total_votes").alias("vote_count"))
    )


def ratings_stream_studio_votes(
    spark: SparkSession,
    landing: str,
    movies_folder: str | None = None,
    job: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Votes per company, maintained over rating files arriving in ``landing``.

    The film table is read as a static table from ``movies_folder`` (by default
    the landing folder itself).
    """
    job = _job(spark, "ratings_stream_studio_votes", landing, job)
    movies = read_table(spark, movies_folder or landing, "movies")
    votes = studio_votes_stream(_stream(spark, landing, "ratings", files_per_batch), movies)
    run_available(votes, ["production_company"], job)
    return latest_snapshot(
        spark, f"{job}/results", "production_company string, vote_count bigint"
    ).select("production_company", F.col("vote_count").cast("long"))


# Reference queries: the final streamed results equal these batch aggregates.
RELEASE_STREAM_MONTHLY_COUNTS_SQL = """
SELECT year, monthname(date_published) AS month, CAST(COUNT(*) AS BIGINT) AS no_of_movies FROM movies GROUP BY 1, 2
"""

RATINGS_STREAM_STUDIO_VOTES_SQL = """
SELECT m.production_company, CAST(SUM(r.total_votes) AS BIGINT) AS vote_count
FROM ratings r JOIN movies m ON r.movie_id = m.id GROUP BY 1
"""

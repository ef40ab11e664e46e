"""The wide film table: one row per film with its rating, labels, directors and cast size."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelframe.operators.labels import empty_if_null, label_arrays
from reelframe.plans.genres import film_genre_arrays
from reelframe.runtime import input_tag, job_dir
from reelframe.sources.catalog import Catalog, analysis

FACT_COLUMNS = (
    "id",
    "title",
    "year",
    "date_published",
    "duration",
    "production_company",
    "avg_rating",
    "total_votes",
    "median_rating",
    "genres",
    "director_ids",
    "cast_count",
)


@analysis
def movie_fact_table(catalog):
    """One row per film: its columns, ratings, sorted labels, sorted director ids and cast size.

    Every side is first reduced to one row per film id, then all are joined on
    that id; Spark shuffles each side once on the id and chains the joins on
    the shared partitioning.
    """
    m = catalog.movies.select("id", "title", "year", "date_published", "duration", "production_company")
    r = catalog.ratings.select(
        F.col("movie_id").alias("id"),
        F.col("avg_rating").cast("double"),
        "total_votes",
        "median_rating",
    )
    genres = film_genre_arrays(catalog).withColumnRenamed("movie_id", "id")
    directors = label_arrays(catalog.director_mapping, "movie_id", "name_id", "director_ids").withColumnRenamed(
        "movie_id", "id"
    )
    cast = (
        catalog.role_mapping.select("movie_id", "name_id")
        .distinct()
        .groupBy(F.col("movie_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("cast_count"))
    )
    joined = m.join(r, "id", "left").join(genres, "id", "left").join(directors, "id", "left").join(
        cast, "id", "left"
    )
    return joined.select(
        "id",
        "title",
        "year",
        "date_published",
        "duration",
        "production_company",
        "avg_rating",
        "total_votes",
        "median_rating",
        empty_if_null("genres").alias("genres"),
        empty_if_null("director_ids").alias("director_ids"),
        F.coalesce("cast_count", F.lit(0)).cast("long").alias("cast_count"),
    )


MOVIE_FACT_TABLE_SQL = """
WITH g AS (SELECT movie_id, list_sort(list(DISTINCT genre)) AS genres FROM genre WHERE genre IS NOT NULL GROUP BY 1),
d AS (SELECT movie_id, list_sort(list(DISTINCT name_id)) AS director_ids FROM director_mapping GROUP BY 1),
c AS (SELECT movie_id, COUNT(DISTINCT name_id) AS cast_count FROM role_mapping GROUP BY 1)
SELECT m.id, m.title, m.year, m.date_published, m.duration, m.production_company,
       CAST(r.avg_rating AS DOUBLE) AS avg_rating, r.total_votes, r.median_rating,
       COALESCE(g.genres, []::VARCHAR[]) AS genres, COALESCE(d.director_ids, []::VARCHAR[]) AS director_ids,
       CAST(COALESCE(c.cast_count, 0) AS BIGINT) AS cast_count
FROM movies m LEFT JOIN ratings r ON m.id = r.movie_id LEFT JOIN g ON m.id = g.movie_id
     LEFT JOIN d ON m.id = d.movie_id LEFT JOIN c ON m.id = c.movie_id
"""


def write_movie_fact_table(catalog: Catalog, path: str) -> None:
    """Write the wide film table as Parquet under ``path``, partitioned by stored year.

    Partitioning by year lets year filters prune whole folders.  The write
    replaces the folder, so a rerun after a failure leaves no duplicates.
    """
    movie_fact_table(catalog).write.mode("overwrite").partitionBy("year").parquet(path)


def read_movie_fact_table(spark, path: str):
    """Read a written wide film table back, columns in their standard order."""
    return spark.read.parquet(path).select(
        *[F.col("year").cast("int") if c == "year" else F.col(c) for c in FACT_COLUMNS]
    )


def publish_movie_fact_table(spark, folder: str, out: str | None = None):
    """Build the wide film table from the catalogue in ``folder``, write it and return it.

    ``out`` defaults to this job's folder for this catalogue under the
    session's shared checkpoint folder.
    """
    out = out or f"{job_dir(spark, 'movie_fact_table')}/{input_tag(folder)}"
    write_movie_fact_table(Catalog.load(spark, folder), out)
    return read_movie_fact_table(spark, out)

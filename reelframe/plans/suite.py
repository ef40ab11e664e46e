"""Running every catalogue analysis and writing each result to its own folder.

A result is written to a staging folder first and renamed into place only
when the write has committed, so a result folder is either absent or
complete.  A restart skips analyses whose folder already exists and holds the
commit marker, and continues with the rest.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from reelframe.plans import crew, genres, market, profiling, ratings, releases
from reelframe.runtime import filesystem, hadoop_path, input_tag, job_dir, remove_own_folder, tables_tag, work_dir
from reelframe.sources.buckets import passing_buckets
from reelframe.sources.catalog import Catalog
from reelframe.sources.shared import SharingCatalog

# The standard analyses, answering the catalogue questions with their default parameters.
STANDARD_ANALYSES = {
    "table_row_counts": profiling.table_row_counts,
    "movie_null_columns": profiling.movie_null_columns,
    "releases_by_month": releases.releases_by_month,
    "country_release_count": releases.country_release_count,
    "distinct_genres": genres.distinct_genres,
    "top_genre": genres.top_genre,
    "single_genre_count": genres.single_genre_count,
    "genre_avg_duration": genres.genre_avg_duration,
    "genre_avg_duration_precise": genres.genre_avg_duration_precise,
    "genre_rank": genres.genre_rank,
    "rating_ranges": profiling.rating_ranges,
    "top_rated_movies": ratings.top_rated_movies,
    "median_rating_histogram": ratings.median_rating_histogram,
    "top_hit_studio": ratings.top_hit_studio,
    "genre_releases_in_month": ratings.genre_releases_in_month,
    "prefix_hits": ratings.prefix_hits,
    "prefix_hits_by_genre": ratings.prefix_hits_by_genre,
    "name_null_columns": profiling.name_null_columns,
    "top_genre_directors": crew.top_genre_directors,
    "top_actors_by_median": crew.top_actors_by_median,
    "top_studios_by_votes": ratings.top_studios_by_votes,
    "actor_ranking": crew.actor_ranking,
    "top_actresses": crew.top_actresses,
    "rating_categories": ratings.rating_categories,
    "genre_duration_running": genres.genre_duration_running,
    "top_grossing_by_genre_year": market.top_grossing_by_genre_year,
    "top_multilingual_studios": ratings.top_multilingual_studios,
    "top_genre_actresses": crew.top_genre_actresses,
    "director_profiles": crew.director_profiles,
    "market_genre_summary": market.market_genre_summary,
    "market_genre_directors": crew.market_genre_directors,
    "market_multilingual_hits": market.market_multilingual_hits,
    "relationship_profile": profiling.relationship_profile,
    "release_trend": releases.release_trend,
    "first_word_hits": ratings.first_word_hits,
    "top_genre_hit_directors": crew.top_genre_hit_directors,
    "top_two_actors": crew.top_two_actors,
    "genre_duration_moving": genres.genre_duration_moving,
    "top_grossing_by_year": market.top_grossing_by_year,
    "top_superhit_actresses": crew.top_superhit_actresses,
    "market_hit_directors": crew.market_hit_directors,
    "market_top_grossing": market.market_top_grossing,
    "content_shortlist": market.content_shortlist,
}


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` holds a committed result."""
    return filesystem(spark, folder).exists(hadoop_path(spark, f"{folder}/_SUCCESS"))


def write_result(df: DataFrame, out: str, name: str) -> str:
    """Write ``df`` to ``out/name`` through a staging folder; returns the final folder."""
    spark = df.sparkSession
    final = f"{out}/{name}"
    staging = f"{out}/_staging/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    fs = filesystem(spark, final)
    fs.mkdirs(hadoop_path(spark, out))
    if not fs.rename(hadoop_path(spark, staging), hadoop_path(spark, final)):
        if not is_complete(spark, final):
            raise RuntimeError(f"could not move the result of {name} into {final}")
    return final


def run_suite(
    spark: SparkSession,
    catalog: Catalog,
    out: str,
    analyses: dict | None = None,
    concurrency: int = 8,
) -> DataFrame:
    """Run each analysis not yet complete under ``out``; one row per analysis with its row count.

    Analyses are independent Spark jobs, so up to ``concurrency`` of them are
    submitted at once from driver threads and share the cluster's executors.
    Steps that several of them start from are computed once for the run.
    """
    analyses = analyses or STANDARD_ANALYSES
    steps = work_dir(spark, "shared_steps")
    catalog = SharingCatalog(catalog, steps)

    def run(name: str) -> tuple[str, int]:
        final = f"{out}/{name}"
        if not is_complete(spark, final):
            write_result(analyses[name](catalog), out, name)
        return name, spark.read.parquet(final).count()

    try:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            counts = list(pool.map(run, analyses))
    finally:
        remove_own_folder(spark, steps)
    return spark.createDataFrame(counts, "analysis string, row_count bigint")


def analysis_suite_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run every standard analysis on the catalogue in ``folder``.

    ``out`` defaults to this job's folder under the session's shared checkpoint
    folder, one for each state of the tables: an interrupted run resumes, and
    replaced tables are analysed anew.  The tables are stored in buckets by film
    first: they are shuffled once, not again by each analysis that joins them.
    """
    out = out or f"{job_dir(spark, 'analysis_suite_run')}/{input_tag(folder)}-{tables_tag(spark, folder)}"
    if all(is_complete(spark, f"{out}/{name}") for name in STANDARD_ANALYSES):
        return run_suite(spark, Catalog.load(spark, folder), out)
    with passing_buckets(spark, folder) as catalog:
        return run_suite(spark, catalog, out)

"""Judging people on merit: their own effect on ratings, and whether past ratings foretell later ones."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelframe.functions.numeric import weighted_rating, wr_denominator, wr_numerator
from reelframe.operators.effects import member_effects
from reelframe.operators.profile import union_all
from reelframe.operators.spread import tasks_for
from reelframe.plans.sql import WR
from reelframe.sources.catalog import analysis


def _teams(catalog):
    """Every (film, person) credit of either kind."""
    return catalog.director_mapping.select("movie_id", "name_id").unionByName(
        catalog.role_mapping.select("movie_id", "name_id")
    )


@analysis
def talent_rating_effect(catalog, penalty: float = 10.0):
    """Per person, the rating that their films would have if everybody else on them were average.

    A plain mean praises whoever works beside a star.  Here a film's rating is
    explained by all people credited on it together, and ``adjusted_rating`` is
    the mean rating plus the person's own part.  ``penalty`` counts like that
    many films without any effect, so few films move a person little.
    """
    rated = catalog.ratings.select("movie_id", "avg_rating")
    effects = member_effects(_teams(catalog), rated, "name_id", "movie_id", "avg_rating", penalty, base=None)
    return effects.select(
        "name_id", F.col("group_count").alias("movie_count"), (F.col("base") + F.col("effect")).alias("adjusted_rating")
    )


def _past_category(rating):
    """The rating band of a contributor's past; unlike a film's it can be missing."""
    return (
        F.when(rating.isNull(), "None").when(rating > 8, "SuperHit").when(rating >= 7, "Hit")
        .when(rating >= 5, "One time watch").otherwise("Flop")
    )


@analysis
def past_rating_backtest(catalog):
    """Whether directors, cast, studios and labels with high past ratings go on to make better films.

    Per dimension, year and band of past rating: credits, hits and mean rating
    of that year's films.  A past rating is vote-weighted over all earlier
    years, so a film never counts for itself or for others of its year.  All
    credits are dealt out by film once, and are told apart and meet their films
    there.  The window runs over one row per contributor and year.
    """
    tasks = tasks_for(catalog.role_mapping, catalog.director_mapping, catalog.genre, rows_per_task=100_000)
    films = catalog.movies.filter(F.col("year").isNotNull()).select(F.col("id").alias("movie_id"), "year", "production_company")
    ratings = catalog.ratings.filter(F.col("avg_rating").isNotNull()).select("movie_id", "avg_rating", "total_votes")
    films = films.repartition(tasks, "movie_id").join(ratings.repartition(tasks, "movie_id"), "movie_id")
    measures = ("year", "avg_rating", "total_votes")
    by = {
        "director": catalog.director_mapping.select("movie_id", F.col("name_id").alias("who")),
        "cast": catalog.role_mapping.select("movie_id", F.col("name_id").alias("who")),
        "genre": catalog.genre.select("movie_id", F.col("genre").alias("who")),
    }
    credits = union_all([df.filter("who IS NOT NULL").withColumn("dimension", F.lit(name)) for name, df in by.items()])
    credits = credits.repartition(tasks, "movie_id").distinct()
    parts = [credits.join(films, "movie_id").select("dimension", "who", *measures)]
    studios = films.filter("production_company IS NOT NULL")
    parts.append(studios.select(F.lit("studio").alias("dimension"), F.col("production_company").alias("who"), *measures))
    per_year = union_all(parts).groupBy("dimension", "who", "year").agg(
        F.count(F.lit(1)).alias("credits"),
        F.count_if(F.col("avg_rating") > 8).alias("hits"),
        F.sum("avg_rating").cast("decimal(30,1)").alias("ratings"),
        wr_numerator().alias("weighted"),
        wr_denominator().alias("votes"),
    )
    earlier = Window.partitionBy("dimension", "who").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    # Named first, or the window would sum once more for each use in the bands below.
    sums = per_year.withColumns({f"past_{name}": F.sum(name).over(earlier) for name in ("weighted", "votes")})
    placed = sums.withColumn("past_category", _past_category(weighted_rating(F.col("past_weighted"), F.col("past_votes"))))
    return placed.groupBy("dimension", "year", "past_category").agg(
        F.sum("credits").alias("credits"),
        F.sum("hits").alias("hits"),
        (F.sum("ratings").cast("double") / F.sum("credits")).alias("mean_rating"),
    )


PAST_RATING_BACKTEST_SQL = f"""
WITH f AS (
  SELECT m.id AS movie_id, m.year, m.production_company, r.avg_rating, r.total_votes
  FROM movies m JOIN ratings r ON m.id = r.movie_id WHERE m.year IS NOT NULL AND r.avg_rating IS NOT NULL),
c AS (
  SELECT DISTINCT 'director' AS dimension, movie_id, name_id AS who FROM director_mapping
  UNION ALL SELECT DISTINCT 'cast', movie_id, name_id FROM role_mapping
  UNION ALL SELECT DISTINCT 'genre', movie_id, genre FROM genre WHERE genre IS NOT NULL
  UNION ALL SELECT 'studio', movie_id, production_company FROM f WHERE production_company IS NOT NULL),
e AS (SELECT c.dimension, c.who, f.* FROM c JOIN f USING (movie_id)),
y AS (SELECT DISTINCT dimension, who, year FROM e),
p AS (
  SELECT y.dimension, y.who, y.year, {WR} AS past
  FROM y LEFT JOIN e r ON r.dimension = y.dimension AND r.who = y.who AND r.year < y.year GROUP BY 1, 2, 3)
SELECT e.dimension, e.year,
       CASE WHEN past IS NULL THEN 'None' WHEN past > 8 THEN 'SuperHit' WHEN past >= 7 THEN 'Hit'
            WHEN past >= 5 THEN 'One time watch' ELSE 'Flop' END AS past_category,
       CAST(COUNT(*) AS BIGINT) AS credits, CAST(COUNT(*) FILTER (WHERE avg_rating > 8) AS BIGINT) AS hits,
       CAST(SUM(avg_rating) AS DOUBLE) / COUNT(*) AS mean_rating
FROM e JOIN p USING (dimension, who, year) GROUP BY 1, 2, 3
"""

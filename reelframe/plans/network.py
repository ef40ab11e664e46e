"""Collaboration networks: co-star pairs, director and cast pairs, connected groups."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelframe.operators.graph import min_label_components
from reelframe.operators.pairs import shared_group_pairs
from reelframe.plans.ratings import wr_aggs, wr_value
from reelframe.plans.sql import WR
from reelframe.sources.catalog import analysis


@analysis
def actor_costar_pairs(catalog):
    """Pairs of cast members credited on the same films, with the number of shared films.

    One row per pair is the result, so each film contributes its
    ``c * (c - 1) / 2`` pairs exactly once.  Each task pairs the casts of a
    fixed number of credits, and films with very large casts are spread over
    many tasks (see ``shared_group_pairs``).  The hot placeholder
    cast member concentrates no join key, since the join is on films.
    """
    cast = catalog.role_mapping.select("movie_id", "name_id")
    return shared_group_pairs(
        cast.withColumnRenamed("name_id", "name_a"),
        cast.withColumnRenamed("name_id", "name_b"),
        "movie_id",
        "name_a",
        "name_b",
        "shared_films",
        ordered=True,
    )


ACTOR_COSTAR_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT movie_id, name_id FROM role_mapping)
SELECT a.name_id AS name_a, b.name_id AS name_b, CAST(COUNT(*) AS BIGINT) AS shared_films
FROM c a JOIN c b ON a.movie_id = b.movie_id AND a.name_id < b.name_id GROUP BY 1, 2
"""


@analysis
def director_actor_pairs(catalog):
    """Director and cast member pairs with the number of distinct films they share."""
    return shared_group_pairs(
        catalog.director_mapping.select("movie_id", F.col("name_id").alias("director_id")),
        catalog.role_mapping.select("movie_id", F.col("name_id").alias("actor_id")),
        "movie_id",
        "director_id",
        "actor_id",
        "shared_films",
    )


DIRECTOR_ACTOR_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT movie_id, name_id FROM director_mapping),
c AS (SELECT DISTINCT movie_id, name_id FROM role_mapping)
SELECT d.name_id AS director_id, c.name_id AS actor_id, CAST(COUNT(*) AS BIGINT) AS shared_films
FROM d JOIN c ON d.movie_id = c.movie_id GROUP BY 1, 2
"""


@analysis
def proven_creative_teams(catalog, min_films: int = 3, above: float = 8):
    """Director and cast member pairs with at least ``min_films`` films together, and their record.

    For hiring teams that have worked well together: per pair, the shared
    films, how many were hits, their votes and vote-weighted rating.  Credits
    are distinct (film, person) pairs.  Each film's rating is joined to the
    directing credits, the smaller side, before the pair join, so it reaches
    every pair of the film without a join at pair grain; films with very
    large casts are salted as in ``director_actor_pairs``.  Names are joined
    only to the pairs that pass the threshold.
    """
    r = catalog.ratings.select("movie_id", "avg_rating", "total_votes")
    directors = (
        catalog.director_mapping.select("movie_id", F.col("name_id").alias("director_id"))
        .distinct()
        .join(r, "movie_id", "left")
    )
    cast = catalog.role_mapping.select("movie_id", F.col("name_id").alias("actor_id"))
    pairs = shared_group_pairs(
        directors,
        cast,
        "movie_id",
        "director_id",
        "actor_id",
        "shared_films",
        left_cols=("avg_rating", "total_votes"),
        aggs=(F.count_if(F.col("avg_rating") > above).cast("long").alias("hit_count"), *wr_aggs()),
    )
    directors_named = catalog.people.select(F.col("id").alias("director_id"), F.col("name").alias("director_name"))
    actors_named = catalog.people.select(F.col("id").alias("actor_id"), F.col("name").alias("actor_name"))
    return (
        pairs.filter(F.col("shared_films") >= min_films)
        .join(directors_named, "director_id", "left")
        .join(actors_named, "actor_id", "left")
        .select(
            "director_id",
            "director_name",
            "actor_id",
            "actor_name",
            "shared_films",
            "hit_count",
            F.col("total_votes").cast("long"),
            wr_value().alias("avg_rating"),
        )
    )


PROVEN_CREATIVE_TEAMS_SQL = f"""
WITH d AS (SELECT DISTINCT movie_id, name_id FROM director_mapping),
c AS (SELECT DISTINCT movie_id, name_id FROM role_mapping),
t AS (
  SELECT d.name_id AS director_id, c.name_id AS actor_id, COUNT(*) AS shared_films,
         COUNT(*) FILTER (WHERE r.avg_rating > 8) AS hit_count, SUM(r.total_votes) AS total_votes, {WR} AS avg_rating
  FROM d JOIN c ON d.movie_id = c.movie_id LEFT JOIN ratings r ON d.movie_id = r.movie_id
  GROUP BY 1, 2 HAVING COUNT(*) >= 3)
SELECT t.director_id, pd.name AS director_name, t.actor_id, pa.name AS actor_name,
       CAST(t.shared_films AS BIGINT) AS shared_films, CAST(t.hit_count AS BIGINT) AS hit_count,
       CAST(t.total_votes AS BIGINT) AS total_votes, t.avg_rating
FROM t LEFT JOIN people pd ON t.director_id = pd.id LEFT JOIN people pa ON t.actor_id = pa.id
"""


@analysis
def person_collaboration_components(catalog):
    """Connected groups of people linked by working on the same films, as director or cast."""
    credits = catalog.director_mapping.select("name_id", "movie_id").unionByName(
        catalog.role_mapping.select("name_id", "movie_id")
    )
    return min_label_components(credits, "name_id", "movie_id")

"""The hit model scores every film and learns a real signal on held-out films."""

import datetime
import random

from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.plans.model import film_features, hit_likelihood_model, score_films, train_hit_model
from reelframe.sources.catalog import Catalog


def test_scores_every_film(spark, sf001):
    catalog = Catalog.load(spark, sf001)
    scored = hit_likelihood_model(catalog)
    assert scored.count() == catalog.movies.count()
    assert scored.select("id").distinct().count() == catalog.movies.count()
    bounds = scored.agg(F.min("hit_probability"), F.max("hit_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_scoring_does_not_join_the_tables_again(spark, sf001):
    scored = hit_likelihood_model(Catalog.load(spark, sf001))
    assert "Join" not in scored._jdf.queryExecution().toString()


def test_no_worse_than_majority_on_catalogue(spark, sf001):
    features = film_features(Catalog.load(spark, sf001)).filter(F.col("is_hit").isNotNull())
    train, test = features.randomSplit([0.8, 0.2], seed=7)
    scored = score_films(train_hit_model(train), test)
    base = test.agg(F.avg("is_hit")).first()[0]
    accuracy = scored.agg(F.avg((F.col("predicted_hit") == F.col("is_hit")).cast("double"))).first()[0]
    assert accuracy >= max(base, 1 - base) - 0.02


def _signal_catalogue(spark, n=1200):
    # Made-up films for the test: hits come from one studio's dramas, plus noise.
    rng = random.Random(3)
    movies, ratings, genre = [], [], []
    for i in range(n):
        fid = f"tt{i:010d}"
        studio = rng.choice(["Alpha Films", "Beta Pictures", "Gamma Studio", "Delta Works"])
        label = rng.choice(["Drama", "Comedy", "Horror"])
        hit = studio == "Alpha Films" and label == "Drama"
        if rng.random() < 0.03:
            hit = not hit
        movies.append(
            (fid, f"Film {i}", 2018, datetime.date(2018, 1, 1), 90 + i % 40, "USA", None, "English", studio)
        )
        ratings.append((fid, 9 if hit else 6, 100, 7))
        genre.append((fid, label))
    tables = {
        "movies": spark.createDataFrame(movies, S.MOVIES),
        "ratings": spark.createDataFrame(ratings, "movie_id string, r int, total_votes long, median_rating int")
        .select("movie_id", F.col("r").cast("decimal(3,1)").alias("avg_rating"), "total_votes", "median_rating"),
        "genre": spark.createDataFrame(genre, "movie_id string, genre string"),
        "people": spark.createDataFrame([], S.PEOPLE),
        "director_mapping": spark.createDataFrame([], S.DIRECTOR_MAPPING),
        "role_mapping": spark.createDataFrame([], S.ROLE_MAPPING),
    }
    return Catalog.from_tables(tables)


def test_learns_signal_on_held_out_films(spark):
    features = film_features(_signal_catalogue(spark))
    train, test = features.randomSplit([0.75, 0.25], seed=11)
    scored = score_films(train_hit_model(train), test)
    accuracy = scored.agg(F.avg((F.col("predicted_hit") == F.col("is_hit")).cast("double"))).first()[0]
    assert accuracy >= 0.9

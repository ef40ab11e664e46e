"""How likely a film is to be a hit, learnt from genre, duration, country, language and studio.

A logistic regression over hashed features: hashing needs no vocabulary pass
and no driver-side dictionary, so the feature space stays fixed however many
studios, countries or languages appear.  Training and scoring are distributed
MLlib jobs; the only thing collected is the coefficient vector.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions.text import list_items, strip_blank
from reelframe.plans.genres import film_genre_arrays
from reelframe.runtime import work_dir
from reelframe.sources.catalog import analysis

HIT_ABOVE = 8


def film_features(catalog) -> DataFrame:
    """One row per film: id, label inputs and the raw feature columns.

    ``is_hit`` is null for unrated films.  Text is trimmed and lower-cased so
    spelling variants of one studio or language share a feature.
    """
    genres = film_genre_arrays(catalog).withColumnRenamed("movie_id", "id")
    r = catalog.ratings.select(F.col("movie_id").alias("id"), "avg_rating")
    m = catalog.movies.select(
        "id",
        F.coalesce(F.col("duration"), F.lit(0)).cast("double").alias("duration_min"),
        F.col("duration").isNull().cast("double").alias("duration_missing"),
        F.coalesce(
            F.transform(list_items("country"), lambda x: F.lower(strip_blank(x))), F.array().cast("array<string>")
        ).alias("country_items"),
        F.coalesce(
            F.transform(list_items("languages"), lambda x: F.lower(x)), F.array().cast("array<string>")
        ).alias("language_items"),
        F.lower(strip_blank("production_company")).alias("studio"),
    )
    return (
        m.join(genres, "id", "left")
        .join(r, "id", "left")
        .select(
            "*",
            F.coalesce(F.col("genres"), F.array().cast("array<string>")).alias("genre_items"),
            F.when(F.col("avg_rating").isNotNull(), (F.col("avg_rating") > HIT_ABOVE).cast("double")).alias(
                "is_hit"
            ),
        )
        .drop("genres", "avg_rating")
    )


def hit_pipeline(num_features: int = 1 << 14, reg: float = 0.01) -> Pipeline:
    """Feature hashing of the studio, term hashing of countries, genres and languages, logistic regression."""
    return Pipeline(
        stages=[
            FeatureHasher(inputCols=["studio"], outputCol="_studio", numFeatures=num_features),
            HashingTF(inputCol="country_items", outputCol="_countries", numFeatures=1 << 10, binary=True),
            HashingTF(inputCol="genre_items", outputCol="_genres", numFeatures=1 << 10, binary=True),
            HashingTF(inputCol="language_items", outputCol="_langs", numFeatures=1 << 10, binary=True),
            VectorAssembler(
                inputCols=["_studio", "_countries", "_genres", "_langs", "duration_min", "duration_missing"],
                outputCol="features",
            ),
            LogisticRegression(
                featuresCol="features",
                labelCol="is_hit",
                regParam=reg,
                elasticNetParam=0.0,
                maxIter=25,
                standardization=True,
            ),
        ]
    )


def train_hit_model(features: DataFrame) -> PipelineModel:
    """Fit the pipeline on the rated films of ``features``."""
    return hit_pipeline().fit(features.filter(F.col("is_hit").isNotNull()))


def score_films(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Hit probability of every film: ``id, is_hit, hit_probability, predicted_hit``."""
    scored = model.transform(features)
    return scored.select(
        "id",
        (F.col("is_hit") == 1.0).alias("is_hit"),
        vector_to_array("probability")[1].alias("hit_probability"),
        (F.col("prediction") == 1.0).alias("predicted_hit"),
    )


@analysis
def hit_likelihood_model(catalog):
    """Train on every rated film and score every film of the catalogue.

    Training passes over the features more than once and scoring once again,
    so they are written first and not joined anew for each pass.
    """
    spark = catalog.movies.sparkSession
    folder = work_dir(spark, "hit-features")
    film_features(catalog).write.parquet(folder)
    features = spark.read.parquet(folder)
    model = train_hit_model(features)
    return score_films(model, features)

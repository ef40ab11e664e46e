"""How the market is made up: where income comes from, how few films carry it, and any part of it at a glance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.money import income_amount, income_currency
from reelframe.functions.numeric import weighted_rating, wr_denominator, wr_numerator
from reelframe.functions.text import list_items
from reelframe.operators.ordered import number_rows
from reelframe.operators.profile import union_all
from reelframe.plans.sql import INCOME_TRIMMED, WR
from reelframe.runtime import work_dir
from reelframe.sources.catalog import Catalog, analysis

_ITEMS = r"list_filter(list_transform(string_split({0}, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')"


@analysis
def market_concentration(catalog):
    """Every film in order of votes and of dollar income, with the running share of the total.

    Shows how few films carry the market.  ``measure`` is 'votes' or 'income';
    incomes in other currencies are left out.  Both are complete rankings, so
    the films are dealt into ranges and no task sees them all.
    """
    dollars = catalog.movies.filter(income_currency() == "$").select(F.col("id").alias("movie_id"), income_amount().alias("amount"))
    votes = catalog.ratings.select("movie_id", F.col("total_votes").alias("amount"))

    def ranked(films: DataFrame, measure: str) -> DataFrame:
        films = films.filter("amount IS NOT NULL").withColumn("_exact", F.col("amount").cast("decimal(20,0)"))
        order = [F.desc("amount")], [F.asc("movie_id")]
        return number_rows(films, *order, totals={"running_total": "_exact"}).withColumn("measure", F.lit(measure))

    both = ranked(votes, "votes").unionByName(ranked(dollars, "income"))
    whole = both.groupBy("measure").agg(F.sum("_exact").alias("_all"))
    share = F.col("running_total").cast("double") / F.nullif(F.col("_all").cast("double"), F.lit(0.0))
    return both.join(F.broadcast(whole), "measure").select(
        "measure", "movie_id", "position", "amount", F.col("running_total").cast("decimal(38,0)"), share.alias("running_share")
    )


MARKET_CONCENTRATION_SQL = rf"""
WITH a AS (
  SELECT 'votes' AS measure, movie_id, total_votes AS amount FROM ratings WHERE total_votes IS NOT NULL
  UNION ALL
  SELECT 'income', m.id, CAST(regexp_extract({INCOME_TRIMMED}, '[0-9]+$') AS BIGINT) FROM movies m
  WHERE regexp_full_match({INCOME_TRIMMED}, '\$\s+[0-9]{{1,18}}')),
w AS (
  SELECT *, row_number() OVER o AS position, CAST(SUM(amount) OVER o AS DECIMAL(38,0)) AS running_total,
         SUM(amount) OVER (PARTITION BY measure) AS whole
  FROM a WINDOW o AS (PARTITION BY measure ORDER BY amount DESC, movie_id ROWS UNBOUNDED PRECEDING))
SELECT measure, movie_id, position, amount, running_total,
       CAST(running_total AS DOUBLE) / NULLIF(CAST(whole AS DOUBLE), 0) AS running_share
FROM w
"""


@analysis
def income_drivers(catalog):
    """Total and typical gross income per genre label, country, language and for multilingual films.

    Tells what kinds of film earn.  Currencies are never converted, so each
    has rows of its own, and a film counts once per label.  ``median_amount``
    is the income of one of the films, from a sketch that is off by one film in
    ten thousand at most.
    """
    films = catalog.movies.select(
        F.col("id").alias("movie_id"), income_currency().alias("currency"), income_amount().alias("amount"), "country", "languages"
    ).filter("amount IS NOT NULL")

    def labelled(dimension: str, labels: Column) -> Column:
        return F.transform(labels, lambda label: F.struct(F.lit(dimension).alias("dimension"), label.alias("label")))

    several = F.when(F.col("languages").isNotNull(), F.array(F.when(F.col("languages").contains(","), "yes").otherwise("no")))
    lists = {"country": list_items("country"), "language": list_items("languages"), "multilingual": several}
    none = F.array().cast("array<struct<dimension:string,label:string>>")
    own = F.flatten(F.array(*(F.coalesce(labelled(name, F.array_distinct(labels)), none) for name, labels in lists.items())))
    genres = catalog.genre.filter(F.col("genre").rlike(r"\S")).distinct()
    columns = ("dimension", "label", "currency", "amount")
    rows = union_all([
        films.select("currency", "amount", F.inline(own)).select(*columns),
        genres.join(films, "movie_id").select(F.lit("genre").alias("dimension"), F.col("genre").alias("label"), "currency", "amount"),
    ])
    return rows.groupBy("dimension", "label", "currency").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.sum(F.col("amount").cast("decimal(20,0)")).cast("decimal(38,0)").alias("total_amount"),
        F.percentile_approx("amount", 0.5, 10_000).alias("median_amount"),
    )


INCOME_DRIVERS_SQL = rf"""
WITH f AS (
  SELECT m.id AS movie_id, regexp_extract({INCOME_TRIMMED}, '^\S+') AS currency, m.country, m.languages,
         CAST(regexp_extract({INCOME_TRIMMED}, '^\S+\s+([0-9]{{1,18}})$', 1) AS BIGINT) AS amount
  FROM movies m WHERE regexp_full_match({INCOME_TRIMMED}, '\S+\s+[0-9]{{1,18}}')),
l AS (
  SELECT DISTINCT 'genre' AS dimension, f.movie_id, g.genre AS label, currency, amount
  FROM f JOIN genre g USING (movie_id) WHERE regexp_matches(g.genre, '\S')
  UNION ALL SELECT DISTINCT 'country', movie_id, unnest({_ITEMS.format('country')}), currency, amount FROM f
  UNION ALL SELECT DISTINCT 'language', movie_id, unnest({_ITEMS.format('languages')}), currency, amount FROM f
  UNION ALL SELECT 'multilingual', movie_id, CASE WHEN contains(languages, ',') THEN 'yes' ELSE 'no' END, currency, amount
  FROM f WHERE languages IS NOT NULL)
SELECT dimension, label, currency, CAST(COUNT(*) AS BIGINT) AS movie_count, CAST(SUM(amount) AS DECIMAL(38,0)) AS total_amount,
       list_sort(list(amount))[(COUNT(*) + 1) // 2] AS median_amount
FROM l GROUP BY 1, 2, 3
"""


@analysis
def market_cube(catalog):
    """Films, hits, votes and weighted rating for every combination of year, country, language and genre label.

    Null in one of the four columns stands for all films.  Every film is laid
    out once per combination that it fits, so nothing has to be counted
    distinctly and partial sums shrink the rows before they are shuffled.
    """
    labels = catalog.genre.filter("genre IS NOT NULL").groupBy("movie_id").agg(F.collect_set("genre").alias("genres"))
    films = catalog.movies.select(F.col("id").alias("movie_id"), "year", "country", "languages")
    films = films.join(labels, "movie_id", "left").join(catalog.ratings, "movie_id", "left")

    def and_all(values: Column, kind: str) -> Column:
        """The film's values and null; a film without any has null alone."""
        every = F.array(F.lit(None).cast(kind))
        return F.explode(F.concat(F.coalesce(values, F.array().cast(f"array<{kind}>")), every))

    cells = films.withColumn("year", and_all(F.when(F.col("year").isNotNull(), F.array("year")), "int"))
    cells = cells.withColumn("country", and_all(F.array_distinct(list_items("country")), "string"))
    cells = cells.withColumn("language", and_all(F.array_distinct(list_items("languages")), "string"))
    cells = cells.withColumn("genre", and_all(F.col("genres"), "string"))
    sums = cells.groupBy("year", "country", "language", "genre").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.count_if(F.col("avg_rating") > 8).alias("hit_count"),
        wr_denominator().alias("total_votes"),
        wr_numerator().alias("_weighted"),
    )
    return sums.withColumn("avg_rating", weighted_rating("_weighted", "total_votes")).drop("_weighted")


MARKET_CUBE_SQL = f"""
WITH f AS (
  SELECT m.id, list_append(CASE WHEN year IS NULL THEN [] ELSE [year] END, NULL) AS years,
         list_append(coalesce(list_distinct({_ITEMS.format('m.country')}), []), NULL) AS countries,
         list_append(coalesce(list_distinct({_ITEMS.format('m.languages')}), []), NULL) AS languages,
         list_append(coalesce((SELECT list(DISTINCT genre) FROM genre g WHERE g.movie_id = m.id AND genre IS NOT NULL), []), NULL) AS genres
  FROM movies m),
y AS (SELECT id, unnest(years) AS year, countries, languages, genres FROM f),
c AS (SELECT id, year, unnest(countries) AS country, languages, genres FROM y),
l AS (SELECT id, year, country, unnest(languages) AS language, genres FROM c),
g AS (SELECT id, year, country, language, unnest(genres) AS genre FROM l)
SELECT year, country, language, genre, CAST(COUNT(*) AS BIGINT) AS movie_count,
       CAST(COUNT(*) FILTER (WHERE r.avg_rating > 8) AS BIGINT) AS hit_count, CAST(SUM(r.total_votes) AS BIGINT) AS total_votes,
       {WR} AS avg_rating
FROM g LEFT JOIN ratings r ON r.movie_id = g.id GROUP BY 1, 2, 3, 4
"""


def publish_market_cube(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """``market_cube`` of the catalogue in ``folder``, written to ``out`` and read from there.

    ``out`` must not exist yet; by default it is a new folder under the shared
    checkpoint folder.
    """
    out = out or work_dir(spark, "market_cube")
    market_cube(Catalog.load(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)

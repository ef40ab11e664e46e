"""Release trends, countries, languages and gross income of films."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelframe.functions.money import income_amount, income_currency
from reelframe.functions.numeric import ratio_half_up_units
from reelframe.functions.text import contains_ci, list_items
from reelframe.sources.catalog import analysis


@analysis
def releases_by_month(catalog):
    """Films per stored year and full English month name of the release date.

    Sorted by year, then month name alphabetically, nulls first.
    """
    m = catalog.movies
    return (
        m.groupBy("year", F.date_format("date_published", "MMMM").alias("month"))
        .agg(F.count("id").alias("no_of_movies"))
        .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))
    )


RELEASES_BY_MONTH_SQL = """
SELECT year, monthname(date_published) AS month, CAST(COUNT(id) AS BIGINT) AS no_of_movies
FROM movies GROUP BY 1, 2 ORDER BY year NULLS FIRST, month NULLS FIRST
"""


@analysis
def release_trend(catalog):
    """Films per stored year and month number, with one total row per year.

    A rollup over (year, month) yields both levels in one aggregation; its
    grand-total row is dropped.
    """
    m = catalog.movies.select("year", F.month("date_published").alias("month"))
    return (
        m.rollup("year", "month")
        .agg(
            F.count(F.lit(1)).alias("no_of_movies"),
            F.grouping("year").alias("_gy"),
            F.grouping("month").alias("_gm"),
        )
        .filter(F.col("_gy") == 0)
        .select(
            "year",
            F.col("month").cast("int"),
            (F.col("_gm") == 1).alias("is_total"),
            "no_of_movies",
        )
    )


RELEASE_TREND_SQL = """
SELECT year, CAST(month(date_published) AS INT) AS month, FALSE AS is_total, CAST(COUNT(*) AS BIGINT) AS no_of_movies
FROM movies GROUP BY 1, 2
UNION ALL
SELECT year, CAST(NULL AS INT) AS month, TRUE AS is_total, CAST(COUNT(*) AS BIGINT) AS no_of_movies
FROM movies GROUP BY 1
"""


@analysis
def country_release_count(catalog, year: int = 2019, countries: Sequence[str] = ("USA", "India")):
    """Films of ``year`` produced in any of ``countries``, each film counted once.

    Grouped by year, so no qualifying film gives no row rather than a zero.
    """
    m = catalog.movies
    match = None
    for c in countries:
        p = contains_ci("country", c)
        match = p if match is None else (match | p)
    return (
        m.filter((F.col("year") == year) & match)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("movie_count"))
        .select("movie_count")
    )


COUNTRY_RELEASE_COUNT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS movie_count FROM movies
WHERE year = 2019 AND (contains(lower(country), 'usa') OR contains(lower(country), 'india'))
GROUP BY year
"""


@analysis
def country_film_counts(catalog):
    """Films per country, reading the comma-separated country column as a list.

    Items are trimmed; a film counts once per distinct item it lists.
    """
    items = catalog.movies.select("id", F.explode(list_items("country")).alias("country"))
    return (
        items.distinct()
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("movie_count"))
    )


COUNTRY_FILM_COUNTS_SQL = r"""
WITH items AS (
  SELECT id, regexp_replace(unnest(string_split(country, ',')), '^\s+|\s+$', '', 'g') AS country
  FROM movies WHERE country IS NOT NULL)
SELECT country, CAST(COUNT(DISTINCT id) AS BIGINT) AS movie_count FROM items WHERE country <> '' GROUP BY country
"""


@analysis
def language_film_counts(catalog):
    """Films per language, and how many of them list two or more languages."""
    m = catalog.movies.select("id", list_items("languages").alias("_items"))
    per_film = m.select(
        "id", F.explode("_items").alias("language"), (F.size("_items") >= 2).alias("_multi")
    ).distinct()
    return per_film.groupBy("language").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.count_if("_multi").cast("long").alias("multilingual_count"),
    )


LANGUAGE_FILM_COUNTS_SQL = r"""
WITH lists AS (
  SELECT id, list_filter(list_transform(string_split(languages, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                         lambda x: x <> '') AS items
  FROM movies WHERE languages IS NOT NULL),
items AS (SELECT DISTINCT id, unnest(items) AS language, len(items) >= 2 AS multi FROM lists)
SELECT language, CAST(COUNT(*) AS BIGINT) AS movie_count,
       CAST(COUNT(*) FILTER (WHERE multi) AS BIGINT) AS multilingual_count
FROM items GROUP BY language
"""


@analysis
def income_parsed(catalog):
    """Each film's gross income split into currency code and whole amount."""
    return catalog.movies.select(
        "id",
        income_currency().alias("currency"),
        income_amount().alias("amount"),
    )


INCOME_PARSED_SQL = r"""
WITH t AS (SELECT id, regexp_replace(worlwide_gross_income, '^\s+|\s+$', '', 'g') AS s FROM movies)
SELECT id,
       CASE WHEN s IS NULL OR s = '' THEN NULL ELSE regexp_extract(s, '^(\S+)', 1) END AS currency,
       CASE WHEN regexp_matches(regexp_replace(regexp_extract(s, '^\S+\s+(.*)$', 1), '^\s+|\s+$', '', 'g'), '^[0-9]{1,18}$')
            THEN CAST(regexp_replace(regexp_extract(s, '^\S+\s+(.*)$', 1), '^\s+|\s+$', '', 'g') AS BIGINT) END AS amount
FROM t
"""


@analysis
def release_window_competition(catalog):
    """Per release week: films released, rated films, votes drawn, and films released nearby.

    Finds release windows with little competition.  Weeks start on Monday;
    ``nearby_movie_count`` counts the films released in the week itself and
    in the weeks just before and after it.  Films without a release date are
    left out; unrated films count as films without votes.  The nearby count
    spreads each week's count to itself and its two neighbours and sums by
    target week, an aggregate instead of a window over all weeks, so no single
    task sees the whole calendar.
    """
    r = catalog.ratings.select(F.col("movie_id").alias("id"), F.lit(True).alias("_rated"), "total_votes")
    films = catalog.movies.filter(F.col("date_published").isNotNull()).select(
        "id", F.to_date(F.date_trunc("week", "date_published")).alias("week_start")
    )
    weekly = (
        films.join(r, "id", "left")
        .groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.count("_rated").alias("rated_count"),
            F.sum("total_votes").alias("total_votes"),
        )
    )
    week = F.col("week_start")
    spread = weekly.select(
        F.explode(F.array(F.date_sub(week, 7), week, F.date_add(week, 7))).alias("week_start"), "movie_count"
    )
    nearby = spread.groupBy("week_start").agg(F.sum("movie_count").alias("nearby_movie_count"))
    return weekly.join(nearby, "week_start", "inner").select(
        "week_start",
        "movie_count",
        "rated_count",
        F.col("total_votes").cast("long"),
        F.col("nearby_movie_count").cast("long"),
    )


RELEASE_WINDOW_COMPETITION_SQL = """
WITH w AS (
  SELECT CAST(date_trunc('week', m.date_published) AS DATE) AS week_start, r.movie_id AS rated, r.total_votes
  FROM movies m LEFT JOIN ratings r ON m.id = r.movie_id WHERE m.date_published IS NOT NULL),
k AS (
  SELECT week_start, COUNT(*) AS movie_count, COUNT(rated) AS rated_count, SUM(total_votes) AS total_votes
  FROM w GROUP BY 1),
n AS (
  SELECT a.week_start, SUM(b.movie_count) AS nearby
  FROM k a JOIN k b ON b.week_start BETWEEN a.week_start - 7 AND a.week_start + 7 GROUP BY 1)
SELECT k.week_start, CAST(k.movie_count AS BIGINT) AS movie_count, CAST(k.rated_count AS BIGINT) AS rated_count,
       CAST(k.total_votes AS BIGINT) AS total_votes, CAST(n.nearby AS BIGINT) AS nearby_movie_count
FROM k JOIN n ON k.week_start = n.week_start
"""


@analysis
def studio_release_cadence(catalog):
    """Per company, the mean and spread of days between its consecutive releases.

    Films on one date are no days apart, so only a company's distinct dates are
    ordered; their number is bounded by the calendar however many films it has.
    Both measures come from whole sums and are null for a single film.
    """
    dated = catalog.movies.filter(F.col("production_company").isNotNull() & F.col("date_published").isNotNull())
    dates = dated.groupBy("production_company", "date_published").agg(F.count(F.lit(1)).alias("films"))
    before = F.lag("date_published").over(Window.partitionBy("production_company").orderBy("date_published"))
    gap = F.datediff("date_published", before).cast("long")
    sums = dates.withColumn("gap", gap).groupBy("production_company").agg(
        F.sum("films").alias("movie_count"),
        F.coalesce(F.sum("gap"), F.lit(0)).alias("days"),
        F.coalesce(F.sum(F.col("gap") * F.col("gap")), F.lit(0)).alias("squares"),
    )
    gaps = F.col("movie_count") - 1
    spread = F.sqrt((gaps * F.col("squares") - F.col("days") * F.col("days")).cast("double")) / gaps
    return sums.select(
        "production_company",
        "movie_count",
        ratio_half_up_units("days", gaps, 0).alias("mean_gap_days"),
        F.when(gaps > 0, spread).alias("stddev_gap_days"),
    )


STUDIO_RELEASE_CADENCE_SQL = """
WITH g AS (
  SELECT production_company AS c,
         date_published - lag(date_published) OVER (PARTITION BY production_company ORDER BY date_published, id) AS gap
  FROM movies WHERE production_company IS NOT NULL AND date_published IS NOT NULL)
SELECT c AS production_company, CAST(COUNT(*) AS BIGINT) AS movie_count,
       CAST((2 * SUM(gap) + COUNT(gap)) // NULLIF(2 * COUNT(gap), 0) AS BIGINT) AS mean_gap_days,
       STDDEV_POP(gap) AS stddev_gap_days
FROM g GROUP BY c
"""

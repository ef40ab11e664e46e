"""Regional market and box office: genre summaries, top grossing films and a shortlist."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from reelframe.functions.bands import duration_band
from reelframe.functions.money import income_amount, income_currency
from reelframe.functions.numeric import ratio_half_up
from reelframe.functions.text import list_items
from reelframe.operators.labels import sorted_joined
from reelframe.operators.profile import frequency, union_all
from reelframe.operators.ranking import leaderboard, top_n_per_group, within_top_k
from reelframe.plans.crew import actor_ranking, market_films, market_hit_directors, top_actresses
from reelframe.plans.ratings import performance_aggs, performance_cols, rated, rated_films, wr_aggs, wr_value
from reelframe.plans.sql import INCOME_TRIMMED, PERFORMANCE, WR, ratio_sql
from reelframe.sources.catalog import analysis
from reelframe.sources.shared import shared

_MARKET = "contains(lower(m.country), 'india') AND contains(lower(m.languages), 'hindi')"


@shared
def _market_genres(catalog, country, language):
    films = market_films(catalog, country, language)
    r = catalog.ratings.select("movie_id", "avg_rating", "total_votes").join(films, "movie_id", "left_semi")
    rows = catalog.genre.select("movie_id", "genre").join(r, "movie_id", "inner")
    return (
        rows.groupBy("genre")
        .agg(F.count(F.lit(1)).alias("movie_count"), *wr_aggs())
        .select(
            "genre", "movie_count", F.col("total_votes").cast("long"), wr_value().alias("avg_rating")
        )
    )


@analysis
def market_genre_summary(catalog, country: str = "India", language: str = "Hindi"):
    """Count, votes and weighted rating per label for the market's rated films."""
    return _market_genres(catalog, country, language).orderBy(
        F.desc_nulls_last("total_votes"), F.desc_nulls_last("avg_rating")
    )


MARKET_GENRE_SUMMARY_SQL = f"""
SELECT g.genre, CAST(COUNT(*) AS BIGINT) AS movie_count, CAST(SUM(r.total_votes) AS BIGINT) AS total_votes, {WR} AS avg_rating
FROM genre g JOIN movies m ON g.movie_id = m.id JOIN ratings r ON m.id = r.movie_id
WHERE {_MARKET}
GROUP BY g.genre ORDER BY total_votes DESC NULLS LAST, avg_rating DESC NULLS LAST
"""


@shared
def _multilingual_hits(catalog, country, language, above):
    films = market_films(catalog, country, language, multilingual=True)
    m = catalog.movies.filter(F.col("worlwide_gross_income").isNotNull()).select(
        F.col("id").alias("movie_id"), "production_company", "title", "languages", "worlwide_gross_income"
    ).join(films, "movie_id", "left_semi")
    r = catalog.ratings.filter(F.col("avg_rating") > above).select("movie_id", "avg_rating", "total_votes")
    g = catalog.genre.select("movie_id", "genre")
    per_film = (
        m.join(r, "movie_id", "inner")
        .join(g, "movie_id", "inner")
        .groupBy("movie_id", "production_company", "title", "languages", "worlwide_gross_income")
        .agg(sorted_joined(F.col("genre")).alias("genre"), *wr_aggs())
    )
    return per_film.select(
        F.col("movie_id").alias("id"),
        "production_company",
        "title",
        "genre",
        "languages",
        wr_value().alias("final_avg_rating"),
        "worlwide_gross_income",
    )


@analysis
def market_multilingual_hits(catalog, country: str = "India", language: str = "Hindi", above: float = 8):
    """The market's multilingual hits with an income, one row per film with its labels joined."""
    return (
        _multilingual_hits(catalog, country, language, above)
        .drop("id")
        .orderBy(F.asc_nulls_first("final_avg_rating"), F.desc_nulls_last("worlwide_gross_income"))
    )


_HITS_CTE = f"""
WITH h AS (
  SELECT m.id, m.production_company, m.title, string_agg(g.genre, ',' ORDER BY g.genre) AS genre, m.languages,
         {WR} AS final_avg_rating, m.worlwide_gross_income
  FROM movies m JOIN genre g ON m.id = g.movie_id JOIN ratings r ON m.id = r.movie_id
  WHERE {_MARKET} AND contains(m.languages, ',') AND r.avg_rating > 8 AND m.worlwide_gross_income IS NOT NULL
  GROUP BY m.id, m.production_company, m.title, m.languages, m.worlwide_gross_income)
"""

MARKET_MULTILINGUAL_HITS_SQL = (
    _HITS_CTE
    + """
SELECT production_company, title, genre, languages, final_avg_rating, worlwide_gross_income
FROM h ORDER BY final_avg_rating NULLS FIRST, worlwide_gross_income DESC NULLS LAST
"""
)


@analysis
def market_top_grossing(
    catalog, country: str = "India", language: str = "Hindi", above: float = 8, currency: str = "$"
):
    """The market's multilingual hits with an income in ``currency``, largest amount first."""
    hits = _multilingual_hits(catalog, country, language, above)
    return (
        hits.filter(income_currency() == currency)
        .withColumn("amount", income_amount())
        .filter(F.col("amount").isNotNull())
        .select(
            "id",
            "production_company",
            "title",
            "genre",
            "languages",
            "final_avg_rating",
            "worlwide_gross_income",
            "amount",
        )
        .orderBy(F.desc("amount"), "id")
    )


_PARSED = f"""
  regexp_extract({INCOME_TRIMMED}, '^(\\S+)', 1) AS currency,
  CASE WHEN regexp_matches(regexp_replace(regexp_extract({INCOME_TRIMMED}, '^\\S+\\s+(.*)$', 1), '^\\s+|\\s+$', '', 'g'),
                           '^[0-9]{{1,18}}$')
       THEN CAST(regexp_replace(regexp_extract({INCOME_TRIMMED}, '^\\S+\\s+(.*)$', 1), '^\\s+|\\s+$', '', 'g') AS BIGINT)
  END AS amount"""

MARKET_TOP_GROSSING_SQL = (
    _HITS_CTE
    + f"""
SELECT id, production_company, title, genre, languages, final_avg_rating, worlwide_gross_income, amount FROM (
  SELECT m.*, {_PARSED} FROM h AS m)
WHERE currency = '$' AND amount IS NOT NULL ORDER BY amount DESC, id
"""
)


@shared
def _top_labels_by_rows(catalog, genres):
    counts = frequency(catalog.genre, ["genre"], "_rows")
    return leaderboard(counts, [F.desc("_rows")], genres, tiebreak=[F.asc_nulls_first("genre")])


@analysis
def top_grossing_by_genre_year(catalog, genres: int = 3, n: int = 5):
    """Highest-grossing films per stored year in each of the most common labels.

    Ranks compare the income text as stored.  The rank filter sits right above
    the window, so each task keeps only its best rows per (label, year) before
    the shuffle, however few such groups there are.
    """
    labels = within_top_k(catalog.genre.select("movie_id", "genre"), "genre", _top_labels_by_rows(catalog, genres))
    m = catalog.movies.filter(F.col("worlwide_gross_income").isNotNull()).select(
        F.col("id").alias("movie_id"), "year", "title", "worlwide_gross_income"
    )
    rows = m.join(labels, "movie_id", "inner")
    ranked = top_n_per_group(
        rows, ["genre", "year"], [F.desc("worlwide_gross_income")], n, method="dense_rank", rank_col="movie_rank"
    )
    return ranked.select("genre", "year", "title", "worlwide_gross_income", "movie_rank").orderBy(
        F.asc_nulls_first("genre"), F.asc_nulls_first("year"), "movie_rank"
    )


TOP_GROSSING_BY_GENRE_YEAR_SQL = """
WITH top AS (SELECT genre FROM genre GROUP BY genre ORDER BY COUNT(*) DESC, genre NULLS FIRST LIMIT 3),
ranked AS (
  SELECT g.genre, m.year, m.title, m.worlwide_gross_income,
         CAST(DENSE_RANK() OVER (PARTITION BY g.genre, m.year ORDER BY m.worlwide_gross_income DESC) AS BIGINT)
           AS movie_rank
  FROM movies m JOIN genre g ON m.id = g.movie_id
  WHERE m.worlwide_gross_income IS NOT NULL AND EXISTS (SELECT 1 FROM top t WHERE t.genre IS NOT DISTINCT FROM g.genre))
SELECT * FROM ranked WHERE movie_rank <= 5 ORDER BY genre NULLS FIRST, year NULLS FIRST, movie_rank
"""


@analysis
def top_grossing_by_year(catalog, genres: int = 3, n: int = 5, currency: str = "$"):
    """Top ``n`` distinct films per stored year by parsed amount in ``currency``.

    Films qualify with at least one of the most common labels, each film once.
    """
    labels = within_top_k(catalog.genre.select("movie_id", "genre"), "genre", _top_labels_by_rows(catalog, genres))
    films = (
        catalog.movies.select("id", "year", "title", "worlwide_gross_income")
        .join(labels.select(F.col("movie_id").alias("id")), "id", "left_semi")
        .filter(income_currency() == currency)
        .withColumn("amount", income_amount())
        .filter(F.col("amount").isNotNull())
    )
    ranked = top_n_per_group(films, ["year"], [F.desc("amount")], n, method="dense_rank", rank_col="movie_rank")
    return ranked.select("year", "id", "title", "amount", "movie_rank")


TOP_GROSSING_BY_YEAR_SQL = f"""
WITH top AS (SELECT genre FROM genre GROUP BY genre ORDER BY COUNT(*) DESC, genre NULLS FIRST LIMIT 3),
f AS (
  SELECT m.id, m.year, m.title, {_PARSED}
  FROM movies m
  WHERE EXISTS (SELECT 1 FROM genre g JOIN top t ON t.genre IS NOT DISTINCT FROM g.genre WHERE g.movie_id = m.id)),
ranked AS (
  SELECT year, id, title, amount, CAST(DENSE_RANK() OVER (PARTITION BY year ORDER BY amount DESC) AS BIGINT) AS movie_rank
  FROM f WHERE currency = '$' AND amount IS NOT NULL)
SELECT * FROM ranked WHERE movie_rank <= 5
"""


def _shortlist_part(df, dimension, label, score, k):
    scored = df.select(F.col(label).alias("label"), F.col(score).cast("double").alias("score"))
    top = leaderboard(
        scored,
        [F.desc_nulls_last("score")],
        k,
        method="row_number",
        rank_col="position",
        tiebreak=[F.asc_nulls_first("label")],
    )
    return top.select(F.lit(dimension).alias("dimension"), "position", "label", "score")


@analysis
def content_shortlist(catalog, country: str = "India", language: str = "Hindi", k: int = 3):
    """Top ``k`` genres, directors, actors, actresses, films and studios for one market.

    Each list is a top-k cut of its own analysis, so every part is small.
    """
    grossing = market_top_grossing(catalog, country=country, language=language)
    studios = (
        grossing.filter(F.col("production_company").isNotNull())
        .groupBy("production_company")
        .agg(F.sum("amount").alias("amount"))
    )
    parts = [
        _shortlist_part(market_genre_summary(catalog, country, language), "genre", "genre", "total_votes", k),
        _shortlist_part(
            market_hit_directors(catalog, country, language), "director", "director_name", "new_avg_rating", k
        ),
        _shortlist_part(actor_ranking(catalog, country), "actor", "name", "avg_rating", k),
        _shortlist_part(top_actresses(catalog, country, language), "actress", "name", "avg_rating", k),
        _shortlist_part(grossing, "film", "title", "amount", k),
        _shortlist_part(studios, "studio", "production_company", "amount", k),
    ]
    return union_all(parts)


def _film_items(col: str):
    """The distinct trimmed, non-empty items of a film's comma-separated ``col``.

    Film ids are unique, so removing repeats within the film's own list gives
    distinct (film, item) pairs without a shuffle.
    """
    return F.explode(F.array_distinct(list_items(col)))


@analysis
def language_market_summary(catalog, above: float = 8, scale: int = 4):
    """Per language: films, rated films, hits, hit rate, votes and weighted rating.

    Compares the audiences a production could aim at.  The languages column
    is read as a list (items trimmed, compared exactly); a film counts once
    for each language it lists.  Ratings are joined at film grain before the
    lists are exploded, and the per-language aggregate combines partially per
    task, so a language carried by a third of all films is summed map-side.
    ``hit_rate`` is hits over rated films, rounded half up to ``scale`` places.
    """
    films = rated_films(catalog, "languages")
    items = films.select(_film_items("languages").alias("language"), "_rated", "avg_rating", "total_votes")
    return (
        items.groupBy("language")
        .agg(*performance_aggs(above))
        .select("language", *performance_cols(scale))
    )


def _items_sql(col: str) -> str:
    return (
        rf"list_distinct(list_filter(list_transform(string_split(m.{col}, ','), "
        rf"lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''))"
    )


LANGUAGE_MARKET_SUMMARY_SQL = f"""
WITH items AS (
  SELECT m.id, unnest({_items_sql('languages')}) AS language FROM movies m WHERE m.languages IS NOT NULL)
SELECT i.language, {PERFORMANCE}
FROM items i LEFT JOIN ratings r ON i.id = r.movie_id GROUP BY i.language
"""


@analysis
def release_month_performance(catalog, above: float = 8, scale: int = 4):
    """Per release month (1-12): films, rated films, hits, hit rate, votes and weighted rating.

    Tells which months' releases fare best, for choosing a release date.  The
    month comes from ``date_published``; films without a date form the null
    month.  One aggregate over films joined to their ratings, at most thirteen
    groups, each combined partially per task.
    """
    films = rated_films(catalog, "date_published")
    return (
        films.groupBy(F.month("date_published").alias("month"))
        .agg(*performance_aggs(above))
        .select("month", *performance_cols(scale))
    )


RELEASE_MONTH_PERFORMANCE_SQL = f"""
SELECT CAST(month(m.date_published) AS INTEGER) AS month, {PERFORMANCE}
FROM movies m LEFT JOIN ratings r ON m.id = r.movie_id GROUP BY 1
"""


@analysis
def country_genre_summary(catalog):
    """Per producing country and genre label: films, votes and weighted rating.

    Shows which kinds of film each country makes and how they are received.
    The country column is read as a list (items trimmed, compared exactly)
    and genre rows are reduced to distinct (film, label) pairs, so a film
    counts once per country and label it has.  Unrated films count as films
    without votes.  Labels and ratings are joined at film grain; only then
    are countries exploded, and the aggregate combines partially per task.
    """
    films = rated_films(catalog, "country")
    labels = catalog.genre.select(F.col("movie_id").alias("id"), "genre").distinct()
    rows = films.join(labels, "id", "inner").select(
        _film_items("country").alias("country"), "genre", "_rated", "avg_rating", "total_votes"
    )
    return (
        rows.groupBy("country", "genre")
        .agg(F.count(F.lit(1)).alias("movie_count"), F.count("_rated").alias("rated_count"), *wr_aggs())
        .select(
            "country",
            "genre",
            "movie_count",
            "rated_count",
            F.col("total_votes").cast("long"),
            wr_value().alias("avg_rating"),
        )
    )


COUNTRY_GENRE_SUMMARY_SQL = f"""
WITH items AS (
  SELECT m.id, unnest({_items_sql('country')}) AS country FROM movies m WHERE m.country IS NOT NULL),
p AS (SELECT DISTINCT movie_id, genre FROM genre)
SELECT i.country, p.genre, CAST(COUNT(*) AS BIGINT) AS movie_count,
       CAST(COUNT(r.movie_id) AS BIGINT) AS rated_count, CAST(SUM(r.total_votes) AS BIGINT) AS total_votes,
       {WR} AS avg_rating
FROM items i JOIN p ON i.id = p.movie_id LEFT JOIN ratings r ON i.id = r.movie_id GROUP BY 1, 2
"""


@analysis
def duration_band_performance(catalog, edges=(90, 120, 150), above: float = 8, scale: int = 4):
    """Per running-time band: shortest and longest film, films, rated films, hits, hit rate, votes and weighted rating.

    Tells how long a film should run.  Bands come from ascending ``edges`` in
    minutes (by default under 90, 90-119, 120-149, 150 and over); films
    without a duration form the band 'unknown'.  One aggregate over films
    joined to their ratings, with one group per band.
    """
    films = rated_films(catalog, "duration")
    return (
        films.groupBy(duration_band("duration", edges).alias("duration_band"))
        .agg(
            F.min("duration").alias("min_duration"),
            F.max("duration").alias("max_duration"),
            *performance_aggs(above),
        )
        .select("duration_band", "min_duration", "max_duration", *performance_cols(scale))
    )


DURATION_BAND_PERFORMANCE_SQL = f"""
SELECT CASE WHEN m.duration < 90 THEN 'under 90' WHEN m.duration < 120 THEN '90-119'
            WHEN m.duration < 150 THEN '120-149' WHEN m.duration >= 150 THEN '150 and over'
            ELSE 'unknown' END AS duration_band,
       MIN(m.duration) AS min_duration, MAX(m.duration) AS max_duration, {PERFORMANCE}
FROM movies m LEFT JOIN ratings r ON m.id = r.movie_id GROUP BY 1
"""


@analysis
def genre_language_lift(catalog, above: float = 8, scale: int = 4):
    """Per language and genre label: rated films, hits, hit rate, the language's hit rate and the lift.

    Tells which kinds of film over-perform in a language market: a lift above
    1 means the label's films in that language are hits more often than the
    language's films overall.  Languages are read as a list (items trimmed,
    compared exactly) over rated films, and genre rows are reduced to distinct
    (film, label) pairs.  Every ratio is exact, from integer counts, and
    rounded half up to ``scale`` places; the lift is null when the language
    has no hits.  Both aggregates combine partially per task, and the
    per-language totals (one row per language) are joined to the per-pair
    counts after aggregation.
    """
    films = rated(catalog, "languages").select(
        "id", _film_items("languages").alias("language"), (F.col("avg_rating") > above).alias("_hit")
    )
    per_language = films.groupBy("language").agg(
        F.count(F.lit(1)).alias("_language_rated"), F.count_if("_hit").cast("long").alias("_language_hits")
    )
    labels = catalog.genre.select(F.col("movie_id").alias("id"), "genre").distinct()
    per_pair = (
        films.join(labels, "id", "inner")
        .groupBy("language", "genre")
        .agg(F.count(F.lit(1)).alias("rated_count"), F.count_if("_hit").cast("long").alias("hit_count"))
    )
    hits, rated_ = F.col("hit_count").cast("decimal(19,0)"), F.col("rated_count").cast("decimal(19,0)")
    lift = ratio_half_up(hits * F.col("_language_rated"), rated_ * F.col("_language_hits"), scale)
    return per_pair.join(per_language, "language", "inner").select(
        "language",
        "genre",
        "rated_count",
        "hit_count",
        ratio_half_up("hit_count", "rated_count", scale).alias("hit_rate"),
        ratio_half_up("_language_hits", "_language_rated", scale).alias("language_hit_rate"),
        lift.alias("lift"),
    )


GENRE_LANGUAGE_LIFT_SQL = f"""
WITH items AS (
  SELECT m.id, unnest({_items_sql('languages')}) AS language, r.avg_rating > 8 AS hit
  FROM movies m JOIN ratings r ON m.id = r.movie_id WHERE m.languages IS NOT NULL),
l AS (SELECT language, COUNT(*) AS lr, COUNT(*) FILTER (WHERE hit) AS lh FROM items GROUP BY 1),
p AS (SELECT DISTINCT movie_id, genre FROM genre),
g AS (
  SELECT i.language, p.genre, COUNT(*) AS rc, COUNT(*) FILTER (WHERE i.hit) AS hc
  FROM items i JOIN p ON i.id = p.movie_id GROUP BY 1, 2)
SELECT g.language, g.genre, CAST(g.rc AS BIGINT) AS rated_count, CAST(g.hc AS BIGINT) AS hit_count,
       {ratio_sql('g.hc', 'g.rc', 4)} AS hit_rate, {ratio_sql('l.lh', 'l.lr', 4)} AS language_hit_rate,
       {ratio_sql('g.hc * l.lr', 'g.rc * l.lh', 4)} AS lift
FROM g JOIN l ON g.language = l.language
"""


@analysis
def market_entry_benchmarks(catalog, above: float = 8, scale: int = 4):
    """Per producing country and stored year: how films of newcomers fare against established companies.

    Sizes the risk of entering a market.  A company enters a country in the
    first stored year in which one of its films lists that country; its films
    of that year there are newcomer films, its later ones established films.
    In the catalogue's first year every company is new, so read that year as
    a baseline.  Per country and year: companies entering, newcomer and
    established films, and the hit rate (hits over rated films, rounded half up
    to ``scale`` places) of each.  Films without a company or year are left
    out; the country column is read as a list (items trimmed, compared
    exactly).  Films are counted per country, company and year before entry
    years are found, so even the largest company has just one row per year.
    """
    films = rated_films(catalog, "country", "production_company", "year").filter(
        F.col("production_company").isNotNull() & F.col("year").isNotNull()
    )
    items = films.select(
        _film_items("country").alias("country"),
        "production_company",
        "year",
        "_rated",
        (F.col("avg_rating") > above).alias("_hit"),
    )
    per_company = items.groupBy("country", "production_company", "year").agg(
        F.count(F.lit(1)).alias("_films"),
        F.count("_rated").alias("_rated"),
        F.count_if("_hit").alias("_hits"),
    )
    entry = F.min("year").over(Window.partitionBy("country", "production_company"))
    new = F.col("_new")

    def total(name: str, which: Column) -> Column:
        return F.sum(F.when(which, F.col(name)).otherwise(0)).cast("long")

    per_year = per_company.withColumn("_new", F.col("year") == entry).groupBy("country", "year").agg(
        F.count_if(new).cast("long").alias("entering_companies"),
        total("_films", new).alias("newcomer_films"),
        total("_rated", new).alias("_new_rated"),
        total("_hits", new).alias("_new_hits"),
        total("_films", ~new).alias("established_films"),
        total("_rated", ~new).alias("_old_rated"),
        total("_hits", ~new).alias("_old_hits"),
    )
    return per_year.select(
        "country",
        "year",
        "entering_companies",
        "newcomer_films",
        ratio_half_up("_new_hits", "_new_rated", scale).alias("newcomer_hit_rate"),
        "established_films",
        ratio_half_up("_old_hits", "_old_rated", scale).alias("established_hit_rate"),
    )


MARKET_ENTRY_BENCHMARKS_SQL = f"""
WITH items AS (
  SELECT unnest({_items_sql('country')}) AS country, m.production_company AS company, m.year,
         r.movie_id IS NOT NULL AS rated, r.avg_rating > 8 AS hit
  FROM movies m LEFT JOIN ratings r ON m.id = r.movie_id
  WHERE m.country IS NOT NULL AND m.production_company IS NOT NULL AND m.year IS NOT NULL),
e AS (SELECT country, company, MIN(year) AS entry FROM items GROUP BY 1, 2),
t AS (SELECT i.*, i.year = e.entry AS new FROM items i JOIN e ON i.country = e.country AND i.company = e.company),
y AS (
  SELECT country, year,
         COUNT(*) FILTER (WHERE new) AS nf, COUNT(*) FILTER (WHERE new AND rated) AS nr,
         COUNT(*) FILTER (WHERE new AND hit) AS nh,
         COUNT(*) FILTER (WHERE NOT new) AS ef, COUNT(*) FILTER (WHERE NOT new AND rated) AS er,
         COUNT(*) FILTER (WHERE NOT new AND hit) AS eh
  FROM t GROUP BY 1, 2),
n AS (SELECT country, entry AS year, COUNT(*) AS entering FROM e GROUP BY 1, 2)
SELECT y.country, y.year, CAST(COALESCE(n.entering, 0) AS BIGINT) AS entering_companies,
       CAST(y.nf AS BIGINT) AS newcomer_films, {ratio_sql('y.nh', 'y.nr', 4)} AS newcomer_hit_rate,
       CAST(y.ef AS BIGINT) AS established_films, {ratio_sql('y.eh', 'y.er', 4)} AS established_hit_rate
FROM y LEFT JOIN n ON y.country = n.country AND y.year = n.year
"""

"""Ratings, hits and studios: leaderboards, bands, title searches and yearly summaries."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelframe.functions.bands import rating_band
from reelframe.functions.numeric import mean_half_up, ratio_half_up, weighted_rating, wr_denominator, wr_numerator
from reelframe.functions.text import contains_ci, equals_ci, starts_with_ci, starts_with_word_ci, title_stem
from reelframe.operators.labels import sorted_joined
from reelframe.operators.profile import frequency
from reelframe.operators.ranking import leaderboard
from reelframe.plans.sql import WR, mean_sql, ratio_sql
from reelframe.sources.catalog import analysis
from reelframe.sources.shared import shared


def rated(catalog, *movie_cols: str):
    """Films joined to their ratings row (inner), with ``id`` and ``movie_cols``."""
    m = catalog.movies.select("id", *movie_cols)
    r = catalog.ratings.withColumnRenamed("movie_id", "id")
    return m.join(r, "id", "inner")


def genre_rows(df, catalog):
    """``df`` (keyed by film ``id``) joined to its genre rows, repeats kept."""
    g = catalog.genre.select(F.col("movie_id").alias("id"), "genre")
    return df.join(g, "id", "inner")


def wr_aggs(prefix: str = ""):
    """Aggregates of votes and vote-weighted rating: total_votes and the two WR sums."""
    return [
        F.sum("total_votes").alias(f"{prefix}total_votes"),
        wr_numerator().alias(f"{prefix}_wr_num"),
        wr_denominator().alias(f"{prefix}_wr_den"),
    ]


def wr_value(prefix: str = ""):
    """The rounded vote-weighted rating from the sums made by ``wr_aggs``."""
    return weighted_rating(F.col(f"{prefix}_wr_num"), F.col(f"{prefix}_wr_den"))


def rated_films(catalog, *movie_cols: str):
    """Every film with ``movie_cols`` and its rating and votes (null when unrated), one row per film."""
    m = catalog.movies.select("id", *movie_cols)
    r = catalog.ratings.select(
        F.col("movie_id").alias("id"), F.lit(True).alias("_rated"), "avg_rating", "total_votes"
    )
    return m.join(r, "id", "left")


def performance_aggs(above: float):
    """Films, rated films, hits, and the vote and weighted-rating sums of a group of films."""
    return [
        F.count(F.lit(1)).alias("movie_count"),
        F.count("_rated").alias("rated_count"),
        F.count_if(F.col("avg_rating") > above).cast("long").alias("hit_count"),
        *wr_aggs(),
    ]


def performance_cols(scale: int):
    """Measures made from ``performance_aggs``: counts, hit rate, votes and weighted rating."""
    return [
        "movie_count",
        "rated_count",
        "hit_count",
        ratio_half_up("hit_count", "rated_count", scale).alias("hit_rate"),
        F.col("total_votes").cast("long"),
        wr_value().alias("avg_rating"),
    ]


@analysis
def top_rated_movies(catalog, n: int = 10):
    """The ``n`` films with the highest rating, unrated films last, ties by id."""
    m = catalog.movies.select("id", "title")
    r = catalog.ratings.select(F.col("movie_id").alias("id"), "avg_rating")
    joined = m.join(r, "id", "left")
    top = leaderboard(
        joined,
        order=[F.desc_nulls_last("avg_rating")],
        k=n,
        method="row_number",
        rank_col="movie_rk",
        tiebreak=[F.asc("id")],
    )
    return top.select("title", F.col("avg_rating").cast("double"), "movie_rk")


TOP_RATED_MOVIES_SQL = """
SELECT title, avg_rating, movie_rk FROM (
  SELECT m.title, CAST(r.avg_rating AS DOUBLE) AS avg_rating,
         CAST(ROW_NUMBER() OVER (ORDER BY r.avg_rating DESC NULLS LAST, m.id) AS BIGINT) AS movie_rk
  FROM movies m LEFT JOIN ratings r ON m.id = r.movie_id)
WHERE movie_rk <= 10
"""


@analysis
def median_rating_histogram(catalog):
    """Ratings rows per median rating, largest count first."""
    return frequency(catalog.ratings, ["median_rating"], "no_of_movies").orderBy(
        F.desc("no_of_movies")
    )


MEDIAN_RATING_HISTOGRAM_SQL = """
SELECT median_rating, CAST(COUNT(*) AS BIGINT) AS no_of_movies FROM ratings GROUP BY 1 ORDER BY 2 DESC
"""


@analysis
def top_hit_studio(catalog, above: float = 8, n: int = 1):
    """The ``n`` production companies with the most hits (rating strictly above ``above``)."""
    hits = rated(catalog, "production_company").filter(
        (F.col("avg_rating") > above) & F.col("production_company").isNotNull()
    )
    counts = frequency(hits, ["production_company"], "count_movies")
    return leaderboard(counts, [F.desc("count_movies")], n, tiebreak=[F.asc("production_company")])


TOP_HIT_STUDIO_SQL = """
SELECT m.production_company, CAST(COUNT(*) AS BIGINT) AS count_movies
FROM movies m JOIN ratings r ON m.id = r.movie_id
WHERE r.avg_rating > 8 AND m.production_company IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""


@analysis
def genre_releases_in_month(
    catalog, year: int = 2017, month: int = 3, country: str = "USA", votes_above: int = 1000
):
    """Films per genre label released in ``month`` of ``year`` in ``country`` with enough votes."""
    m = catalog.movies.filter(
        (F.col("year") == year)
        & (F.month("date_published") == month)
        & contains_ci("country", country)
    ).select("id")
    r = catalog.ratings.filter(F.col("total_votes") > votes_above).select(
        F.col("movie_id").alias("id")
    )
    rows = genre_rows(m.join(r, "id", "inner"), catalog)
    return frequency(rows, ["genre"], "movie_count").orderBy(F.desc("movie_count"))


GENRE_RELEASES_IN_MONTH_SQL = """
SELECT g.genre, CAST(COUNT(*) AS BIGINT) AS movie_count
FROM movies m JOIN genre g ON m.id = g.movie_id JOIN ratings r ON m.id = r.movie_id
WHERE m.year = 2017 AND month(m.date_published) = 3 AND contains(lower(m.country), 'usa') AND r.total_votes > 1000
GROUP BY 1 ORDER BY 2 DESC
"""


def _hits_with_prefix(catalog, predicate, above):
    m = catalog.movies.filter(predicate).select("id", "title")
    r = catalog.ratings.filter(F.col("avg_rating") > above).select(
        F.col("movie_id").alias("id"), "avg_rating"
    )
    return genre_rows(m.join(r, "id", "inner"), catalog)


@shared
def _prefix_hits(catalog, prefix, above):
    return _hits_with_prefix(catalog, starts_with_ci("title", prefix), above)


@analysis
def prefix_hits(catalog, prefix: str = "The", above: float = 8):
    """Hits whose title starts with ``prefix`` (ignoring case), grouped by title and rating."""
    rows = _prefix_hits(catalog, prefix, above)
    return (
        rows.groupBy("title", "avg_rating")
        .agg(sorted_joined(F.col("genre")).alias("genre"))
        .select("title", F.col("avg_rating").cast("double"), "genre")
        .orderBy(F.desc("avg_rating"))
    )


PREFIX_HITS_SQL = """
SELECT m.title, CAST(r.avg_rating AS DOUBLE) AS avg_rating, string_agg(g.genre, ',' ORDER BY g.genre) AS genre
FROM movies m JOIN genre g ON m.id = g.movie_id JOIN ratings r ON m.id = r.movie_id
WHERE starts_with(lower(m.title), 'the') AND r.avg_rating > 8
GROUP BY m.title, r.avg_rating ORDER BY avg_rating DESC
"""


@analysis
def prefix_hits_by_genre(catalog, prefix: str = "The", above: float = 8):
    """Hits whose title starts with ``prefix``, one row per film and genre row."""
    rows = _prefix_hits(catalog, prefix, above)
    return rows.select("id", "title", "genre", F.col("avg_rating").cast("double")).orderBy(
        F.desc("avg_rating")
    )


PREFIX_HITS_BY_GENRE_SQL = """
SELECT m.id, m.title, g.genre, CAST(r.avg_rating AS DOUBLE) AS avg_rating
FROM movies m JOIN genre g ON m.id = g.movie_id JOIN ratings r ON m.id = r.movie_id
WHERE starts_with(lower(m.title), 'the') AND r.avg_rating > 8 ORDER BY avg_rating DESC
"""


@analysis
def first_word_hits(catalog, prefix: str = "The", above: float = 8):
    """Hits whose title starts with the whole word ``prefix``; one row per film."""
    rows = _prefix_hits(catalog, prefix, above).filter(starts_with_word_ci("title", prefix))
    return (
        rows.groupBy("id", "title", "avg_rating")
        .agg(sorted_joined(F.col("genre")).alias("genre"))
        .select("id", "title", F.col("avg_rating").cast("double"), "genre")
        .orderBy(F.desc("avg_rating"), "id")
    )


FIRST_WORD_HITS_SQL = r"""
SELECT m.id, m.title, CAST(r.avg_rating AS DOUBLE) AS avg_rating, string_agg(g.genre, ',' ORDER BY g.genre) AS genre
FROM movies m JOIN genre g ON m.id = g.movie_id JOIN ratings r ON m.id = r.movie_id
WHERE regexp_matches(lower(m.title), '^the(\s|$)') AND r.avg_rating > 8
GROUP BY m.id, m.title, r.avg_rating ORDER BY avg_rating DESC, m.id
"""


@analysis
def rating_categories(catalog, genre: str = "Thriller"):
    """Each rated film of ``genre`` labelled by its rating band, one row per genre row."""
    g = catalog.genre.filter(equals_ci("genre", genre)).select(F.col("movie_id").alias("id"), "genre")
    rows = g.join(rated(catalog, "title"), "id", "inner")
    return rows.select(
        F.col("id").alias("movie_id"),
        "title",
        "genre",
        F.col("avg_rating").cast("double"),
        rating_band("avg_rating").alias("category"),
    )


_BAND_SQL = """CASE WHEN r.avg_rating > 8 THEN 'SuperHit' WHEN r.avg_rating BETWEEN 7 AND 8 THEN 'Hit'
     WHEN r.avg_rating BETWEEN 5 AND 6.9 THEN 'One time watch' ELSE 'Flop' END"""

RATING_CATEGORIES_SQL = f"""
SELECT m.id AS movie_id, m.title, g.genre, CAST(r.avg_rating AS DOUBLE) AS avg_rating, {_BAND_SQL} AS category
FROM genre g JOIN movies m ON g.movie_id = m.id JOIN ratings r ON m.id = r.movie_id
WHERE lower(g.genre) = 'thriller'
"""


@analysis
def rating_band_counts(catalog):
    """Rated films of the catalogue per rating band."""
    films = catalog.movies.select(F.col("id").alias("movie_id"))
    r = catalog.ratings.join(films, "movie_id", "left_semi")
    return frequency(r.select(rating_band("avg_rating").alias("category")), ["category"], "movie_count")


RATING_BAND_COUNTS_SQL = f"""
SELECT {_BAND_SQL} AS category, CAST(COUNT(*) AS BIGINT) AS movie_count
FROM ratings r WHERE EXISTS (SELECT 1 FROM movies m WHERE m.id = r.movie_id) GROUP BY 1
"""


@analysis
def top_multilingual_studios(catalog, above: float = 8, n: int = 2):
    """The ``n`` companies with the most hits among multilingual films.

    Unrated films count as nothing, so a company whose films are all unrated
    gets null rather than 0 and sorts last.
    """
    m = catalog.movies.filter(
        F.col("languages").contains(",") & F.col("production_company").isNotNull()
    ).select("id", "production_company")
    r = catalog.ratings.select(F.col("movie_id").alias("id"), "avg_rating")
    counts = (
        m.join(r, "id", "left")
        .groupBy("production_company")
        .agg(F.sum((F.col("avg_rating") > above).cast("long")).alias("count_hit_movies"))
    )
    return leaderboard(
        counts, [F.desc_nulls_last("count_hit_movies")], n, tiebreak=[F.asc("production_company")]
    )


TOP_MULTILINGUAL_STUDIOS_SQL = """
SELECT m.production_company, CAST(SUM(CAST(r.avg_rating > 8 AS BIGINT)) AS BIGINT) AS count_hit_movies
FROM movies m LEFT JOIN ratings r ON m.id = r.movie_id
WHERE contains(m.languages, ',') AND m.production_company IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 LIMIT 2
"""


@analysis
def top_studios_by_votes(catalog, n: int = 3):
    """The ``n`` companies (the null company included) with the most votes, ranked with gaps."""
    votes = rated(catalog, "production_company").groupBy("production_company").agg(
        F.sum("total_votes").alias("vote_count")
    )
    return leaderboard(
        votes,
        [F.desc_nulls_last("vote_count")],
        n,
        method="rank",
        rank_col="prod_comp_rank",
        tiebreak=[F.asc_nulls_first("production_company")],
    )


TOP_STUDIOS_BY_VOTES_SQL = """
SELECT m.production_company, CAST(SUM(r.total_votes) AS BIGINT) AS vote_count,
       CAST(RANK() OVER (ORDER BY SUM(r.total_votes) DESC NULLS LAST) AS BIGINT) AS prod_comp_rank
FROM movies m JOIN ratings r ON m.id = r.movie_id
GROUP BY 1 ORDER BY vote_count DESC NULLS LAST, production_company NULLS FIRST LIMIT 3
"""


@analysis
def studio_year_summary(catalog, above: float = 8):
    """Per company and stored year: films, rated films, hits, votes and weighted rating."""
    m = catalog.movies.select("id", "production_company", "year")
    r = catalog.ratings.select(
        F.col("movie_id").alias("id"), F.lit(True).alias("_rated"), "avg_rating", "total_votes"
    )
    return (
        m.join(r, "id", "left")
        .groupBy("production_company", "year")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.count("_rated").alias("rated_count"),
            F.count_if(F.col("avg_rating") > above).cast("long").alias("hit_count"),
            *wr_aggs(),
        )
        .select(
            "production_company",
            "year",
            "movie_count",
            "rated_count",
            "hit_count",
            F.col("total_votes").cast("long"),
            wr_value().alias("avg_rating"),
        )
    )


STUDIO_YEAR_SUMMARY_SQL = f"""
SELECT m.production_company, m.year, CAST(COUNT(*) AS BIGINT) AS movie_count,
       CAST(COUNT(r.movie_id) AS BIGINT) AS rated_count,
       CAST(COUNT(*) FILTER (WHERE r.avg_rating > 8) AS BIGINT) AS hit_count,
       CAST(SUM(r.total_votes) AS BIGINT) AS total_votes, {WR} AS avg_rating
FROM movies m LEFT JOIN ratings r ON m.id = r.movie_id GROUP BY 1, 2
"""


@analysis
def genre_year_summary(catalog):
    """Per genre label and stored year: films, votes, weighted rating and mean duration.

    Genre rows are first reduced to distinct (film, label) pairs, so every
    measure counts each film once per label.
    """
    pairs = catalog.genre.select(F.col("movie_id").alias("id"), "genre").distinct()
    m = catalog.movies.select("id", "year", "duration")
    r = catalog.ratings.select(F.col("movie_id").alias("id"), "avg_rating", "total_votes")
    rows = pairs.join(m, "id", "inner").join(r, "id", "left")
    return (
        rows.groupBy("genre", "year")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            *wr_aggs(),
            mean_half_up("duration", 2).alias("avg_duration"),
        )
        .select(
            "genre",
            "year",
            "movie_count",
            F.col("total_votes").cast("long"),
            wr_value().alias("avg_rating"),
            "avg_duration",
        )
    )


GENRE_YEAR_SUMMARY_SQL = f"""
WITH p AS (SELECT DISTINCT movie_id, genre FROM genre)
SELECT p.genre, m.year, CAST(COUNT(DISTINCT m.id) AS BIGINT) AS movie_count,
       CAST(SUM(r.total_votes) AS BIGINT) AS total_votes, {WR} AS avg_rating,
       {mean_sql('m.duration', 2)} AS avg_duration
FROM p JOIN movies m ON p.movie_id = m.id LEFT JOIN ratings r ON m.id = r.movie_id GROUP BY 1, 2
"""


@analysis
def studio_genre_share(catalog, scale: int = 4):
    """Each company's share of the films and votes of every label and stored year.

    Genre rows are reduced to distinct (film, label) pairs, so a film counts
    once per label.  Films without a company count toward the totals of their
    label and year but get no row of their own.  Unrated films count as films
    with no votes.  The totals are summed from the per-company rows and joined
    back: one row per label and year, so no task holds all companies of a label.  Shares are exact ratios rounded half up to ``scale`` places;
    the vote share is null when the label's year has no votes.
    """
    pairs = catalog.genre.select(F.col("movie_id").alias("id"), "genre").distinct()
    m = catalog.movies.select("id", "production_company", "year")
    r = catalog.ratings.select(F.col("movie_id").alias("id"), "total_votes")
    per_company = (
        pairs.join(m, "id", "inner")
        .join(r, "id", "left")
        .groupBy("production_company", "genre", "year")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.coalesce(F.sum("total_votes"), F.lit(0)).cast("long").alias("total_votes"),
        )
    )
    per_label = per_company.groupBy(F.col("genre").alias("_genre"), F.col("year").alias("_year")).agg(
        F.sum("movie_count").alias("genre_movie_count"), F.sum("total_votes").alias("genre_total_votes")
    )
    same = F.col("genre").eqNullSafe(F.col("_genre")) & F.col("year").eqNullSafe(F.col("_year"))
    return per_company.join(per_label, same).filter(F.col("production_company").isNotNull()).select(
        "production_company",
        "genre",
        "year",
        "movie_count",
        F.col("genre_movie_count").cast("long"),
        ratio_half_up("movie_count", "genre_movie_count", scale).alias("movie_share"),
        "total_votes",
        F.col("genre_total_votes").cast("long"),
        ratio_half_up("total_votes", "genre_total_votes", scale).alias("vote_share"),
    )


STUDIO_GENRE_SHARE_SQL = f"""
WITH p AS (SELECT DISTINCT movie_id, genre FROM genre),
c AS (
  SELECT m.production_company, p.genre, m.year, COUNT(*) AS movie_count,
         COALESCE(SUM(r.total_votes), 0) AS total_votes
  FROM p JOIN movies m ON p.movie_id = m.id LEFT JOIN ratings r ON m.id = r.movie_id GROUP BY 1, 2, 3),
t AS (
  SELECT genre, year, SUM(movie_count) AS genre_movie_count, SUM(total_votes) AS genre_total_votes
  FROM c GROUP BY 1, 2)
SELECT c.production_company, c.genre, c.year, CAST(c.movie_count AS BIGINT) AS movie_count,
       CAST(t.genre_movie_count AS BIGINT) AS genre_movie_count,
       {ratio_sql('c.movie_count', 't.genre_movie_count', 4)} AS movie_share,
       CAST(c.total_votes AS BIGINT) AS total_votes, CAST(t.genre_total_votes AS BIGINT) AS genre_total_votes,
       {ratio_sql('c.total_votes', 't.genre_total_votes', 4)} AS vote_share
FROM c JOIN t ON c.genre IS NOT DISTINCT FROM t.genre AND c.year IS NOT DISTINCT FROM t.year
WHERE c.production_company IS NOT NULL
"""


@analysis
def rating_vote_correlation(catalog):
    """Per label: Pearson correlation of a film's average rating with the log of its votes.

    A label whose well-voted films are also the well-rated ones scores near
    1; near 0 means popularity says little about quality there.  Votes enter
    as ``ln(1 + votes)``, which is defined at zero votes and damps blockbusters.
    Only rated films with a rating and a non-negative vote count take part,
    once per label (distinct film and label pairs).  The correlation is an
    aggregate that Spark combines partially per task, so a label holding a
    third of all films is never gathered in one place.  It is null when fewer
    than two films take part or either measure is constant within the label.
    """
    pairs = catalog.genre.select("movie_id", "genre").distinct()
    r = catalog.ratings.filter(
        F.col("avg_rating").isNotNull() & (F.col("total_votes") >= 0)
    ).select(
        "movie_id",
        F.col("avg_rating").cast("double").alias("_x"),
        F.ln(F.col("total_votes").cast("double") + 1.0).alias("_y"),
    )
    varies = (F.min("_x") < F.max("_x")) & (F.min("_y") < F.max("_y"))
    return (
        pairs.join(r, "movie_id", "inner")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.when(varies, F.corr("_x", "_y")).alias("rating_vote_corr"),
        )
    )


RATING_VOTE_CORRELATION_SQL = """
WITH p AS (SELECT DISTINCT movie_id, genre FROM genre),
r AS (
  SELECT movie_id, CAST(avg_rating AS DOUBLE) AS x, ln(CAST(total_votes AS DOUBLE) + 1.0) AS y
  FROM ratings WHERE avg_rating IS NOT NULL AND total_votes >= 0)
SELECT p.genre, CAST(COUNT(*) AS BIGINT) AS movie_count,
       CASE WHEN MIN(x) < MAX(x) AND MIN(y) < MAX(y) THEN corr(x, y) END AS rating_vote_corr
FROM p JOIN r ON p.movie_id = r.movie_id GROUP BY p.genre
"""


@analysis
def studio_rating_spread(catalog, min_movies: int = 2, scale: int = 2):
    """Per company: rated films, mean, spread, best and worst film rating, and films rated below 5.

    Judges how reliable a partner studio is: a high mean with a small spread
    means consistently good films.  The measures are over the films' average
    ratings, unweighted; the mean is exact and rounded half up to ``scale``
    places, the spread is the population standard deviation.  Rated films
    with a rating and a company take part; companies with fewer than
    ``min_movies`` of them are left out.  One aggregate per company, combined
    partially per task.
    """
    films = rated(catalog, "production_company").filter(
        F.col("production_company").isNotNull() & F.col("avg_rating").isNotNull()
    )
    tenths = (F.col("avg_rating") * 10).cast("long")
    return (
        films.groupBy("production_company")
        .agg(
            F.count(F.lit(1)).alias("rated_count"),
            ratio_half_up(F.sum(tenths), F.count(F.lit(1)) * 10, scale).alias("mean_rating"),
            F.stddev_pop(F.col("avg_rating").cast("double")).alias("rating_stddev"),
            F.min("avg_rating").cast("double").alias("min_rating"),
            F.max("avg_rating").cast("double").alias("max_rating"),
            F.count_if(F.col("avg_rating") < 5).cast("long").alias("below_5_count"),
        )
        .filter(F.col("rated_count") >= min_movies)
    )


STUDIO_RATING_SPREAD_SQL = f"""
SELECT m.production_company, CAST(COUNT(*) AS BIGINT) AS rated_count,
       {ratio_sql('SUM(CAST(r.avg_rating * 10 AS BIGINT))', 'COUNT(*) * 10', 2)} AS mean_rating,
       stddev_pop(CAST(r.avg_rating AS DOUBLE)) AS rating_stddev,
       CAST(MIN(r.avg_rating) AS DOUBLE) AS min_rating, CAST(MAX(r.avg_rating) AS DOUBLE) AS max_rating,
       CAST(COUNT(*) FILTER (WHERE r.avg_rating < 5) AS BIGINT) AS below_5_count
FROM movies m JOIN ratings r ON m.id = r.movie_id
WHERE m.production_company IS NOT NULL AND r.avg_rating IS NOT NULL
GROUP BY 1 HAVING COUNT(*) >= 2
"""


@analysis
def sequel_performance(catalog, scale: int = 2):
    """Per company and title stem: the original film and how its follow-ups are rated against it.

    Judges whether follow-ups pay off.  Films of one company whose titles
    share a stem (lower-cased, trimmed, without a subtitle after a colon or a
    trailing sequel number) form a series; the original is the earliest
    release (ties: the smallest id) and every later film is a follow-up.  Per
    series with at least one follow-up: the original's rating and votes, the
    follow-ups, how many are rated, their mean rating (exact, rounded half up
    to ``scale`` places) and how many are rated above the original.  Films
    without a title, company or release date are left out.  The original is
    the minimum of (date, id) structs, an aggregate, and the follow-ups are
    counted after joining that one row per series back.
    """
    films = catalog.movies.filter(
        F.col("title").isNotNull()
        & F.col("production_company").isNotNull()
        & F.col("date_published").isNotNull()
    ).select("id", "title", "production_company", "date_published", title_stem("title").alias("title_stem"))
    films = films.filter(F.col("title_stem") != "")
    keys = ["production_company", "title_stem"]
    originals = films.groupBy(*keys).agg(
        F.min(F.struct("date_published", "id", "title")).alias("_first"), F.count(F.lit(1)).alias("_films")
    ).filter(F.col("_films") >= 2)
    r = catalog.ratings.select("movie_id", "avg_rating", "total_votes")
    series = originals.select(
        *keys,
        F.col("_first.id").alias("original_id"),
        F.col("_first.title").alias("original_title"),
    ).join(r.withColumnRenamed("movie_id", "original_id"), "original_id", "left")
    follow_ups = (
        films.join(series.select(*keys, "original_id", F.col("avg_rating").alias("_original_rating")), keys, "inner")
        .filter(F.col("id") != F.col("original_id"))
        .join(r.withColumnRenamed("movie_id", "id"), "id", "left")
    )
    tenths = (F.col("avg_rating") * 10).cast("long")
    scored = follow_ups.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("follow_up_count"),
        F.count("avg_rating").alias("rated_follow_ups"),
        ratio_half_up(F.sum(tenths), F.count(tenths) * 10, scale).alias("follow_up_mean_rating"),
        F.count_if(F.col("avg_rating") > F.col("_original_rating")).cast("long").alias("better_follow_ups"),
    )
    return series.join(scored, keys, "inner").select(
        "production_company",
        "title_stem",
        "original_id",
        "original_title",
        F.col("avg_rating").cast("double").alias("original_rating"),
        F.col("total_votes").alias("original_votes"),
        "follow_up_count",
        "rated_follow_ups",
        "follow_up_mean_rating",
        "better_follow_ups",
    )


SEQUEL_PERFORMANCE_SQL = rf"""
WITH f AS (
  SELECT id, title, production_company AS company, date_published AS d,
         regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(title, '^\s+|\s+$', '', 'g')),
           '\s*:.*$', ''), '\s+(part\s+)?(\d+|[ivx]+)$', ''), '^\s+|\s+$', '', 'g') AS stem
  FROM movies WHERE title IS NOT NULL AND production_company IS NOT NULL AND date_published IS NOT NULL),
o AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY company, stem ORDER BY d, id) AS pos FROM f WHERE stem <> ''),
s AS (SELECT company, stem, id AS original_id, title AS original_title FROM o WHERE pos = 1),
u AS (
  SELECT o.company, o.stem, COUNT(*) AS n, COUNT(r.avg_rating) AS rated,
         {ratio_sql('SUM(CAST(r.avg_rating * 10 AS BIGINT))', 'COUNT(r.avg_rating) * 10', 2)} AS mean_rating,
         COUNT(*) FILTER (WHERE r.avg_rating > ro.avg_rating) AS better
  FROM o JOIN s ON o.company = s.company AND o.stem = s.stem
  LEFT JOIN ratings r ON o.id = r.movie_id LEFT JOIN ratings ro ON s.original_id = ro.movie_id
  WHERE o.pos > 1 GROUP BY 1, 2)
SELECT s.company AS production_company, s.stem AS title_stem, s.original_id, s.original_title,
       CAST(ro.avg_rating AS DOUBLE) AS original_rating, ro.total_votes AS original_votes,
       CAST(u.n AS BIGINT) AS follow_up_count, CAST(u.rated AS BIGINT) AS rated_follow_ups,
       u.mean_rating AS follow_up_mean_rating, CAST(u.better AS BIGINT) AS better_follow_ups
FROM s JOIN u ON s.company = u.company AND s.stem = u.stem LEFT JOIN ratings ro ON s.original_id = ro.movie_id
"""

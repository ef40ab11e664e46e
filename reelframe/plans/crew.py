"""Directors and cast: weighted-rating leaderboards, careers and namesakes.

Credits are aggregated per person id before people are joined, so the
placeholder cast member (a hot key holding a large share of all credits) is
reduced to one row per task by partial aggregation instead of flooding one
join partition.  Namesakes are merged afterwards, by re-aggregating the
per-id sums by name.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from reelframe.functions.numeric import ratio_half_up, ratio_half_up_units
from reelframe.functions.text import contains_ci, equals_ci, strip_blank
from reelframe.operators.labels import sorted_distinct
from reelframe.operators.ranking import dense_rank_bounded, leaderboard, top_n_per_group, within_top_k
from reelframe.operators.spread import tasks_for
from reelframe.operators.windows import event_gaps
from reelframe.plans.ratings import performance_aggs, performance_cols, wr_aggs, wr_value
from reelframe.plans.sql import PERFORMANCE, WR, ratio_sql
from reelframe.sources.catalog import analysis
from reelframe.sources.shared import shared


def market_films(catalog, country: str | None, language: str | None, multilingual: bool = False):
    """Film ids whose country and languages contain the given texts, ignoring case."""
    m = catalog.movies
    cond = F.lit(True)
    if country is not None:
        cond = cond & contains_ci("country", country)
    if language is not None:
        cond = cond & contains_ci("languages", language)
    if multilingual:
        cond = cond & F.col("languages").contains(",")
    return m.filter(cond).select(F.col("id").alias("movie_id"))


def _ratings(catalog, above: float | None):
    r = catalog.ratings.select("movie_id", "avg_rating", "total_votes")
    return r if above is None else r.filter(F.col("avg_rating") > above)


def _people(catalog, name_col: str = "name"):
    return catalog.people.select(F.col("id").alias("name_id"), F.col("name").alias(name_col))


def _regroup_by_name(per_id, catalog, keys, name_col, extra=()):
    """Join per-id sums to people (inner) and merge them per display name."""
    named = per_id.join(_people(catalog, name_col), "name_id", "inner")
    return named.groupBy(name_col, *keys).agg(
        F.sum("total_votes").alias("total_votes"),
        F.sum("_wr_num").alias("_wr_num"),
        F.sum("_wr_den").alias("_wr_den"),
        *extra,
    )


def genre_directors(
    catalog,
    genres: int = 3,
    n: int = 3,
    name_col: str = "name",
    above: float | None = None,
    pick_films=None,
    score_films=None,
):
    """Top ``n`` directors per label within the ``genres`` labels of best weighted rating.

    Stage 1 scores labels over genre rows joined to ratings (optionally only
    ``pick_films``); stage 2 scores (director name, label) groups over
    directing credits on films with those labels (optionally only
    ``score_films``).  With ``above`` both stages keep only hits.  The chosen
    labels are a top-k result, so broadcasting them is safe at any scale.
    """
    r = _ratings(catalog, above)
    g = catalog.genre.select("movie_id", "genre")
    stage1 = g.join(r, "movie_id", "inner")
    if pick_films is not None:
        stage1 = stage1.join(pick_films, "movie_id", "left_semi")
    scores = stage1.groupBy("genre").agg(*wr_aggs()).select("genre", wr_value().alias("_wr"))
    top = leaderboard(scores, [F.desc_nulls_last("_wr")], genres, tiebreak=[F.asc_nulls_first("genre")])

    credits = catalog.director_mapping.select("movie_id", "name_id")
    rows = within_top_k(g, "genre", top).join(credits, "movie_id", "inner").join(r, "movie_id", "inner")
    if score_films is not None:
        rows = rows.join(score_films, "movie_id", "left_semi")
    per_id = rows.groupBy("name_id", "genre").agg(*wr_aggs())
    per_name = _regroup_by_name(per_id, catalog, ["genre"], name_col).withColumn(
        "new_avg_rating", wr_value()
    )
    ranked = top_n_per_group(
        per_name,
        ["genre"],
        [F.desc_nulls_last("new_avg_rating"), F.asc_nulls_first(name_col)],
        n,
        method="row_number",
        rank_col="rank_director",
    )
    return ranked.select("genre", name_col, "new_avg_rating", "rank_director")


@analysis
def top_genre_directors(catalog, genres: int = 3, n: int = 3):
    """Top ``n`` directors per label, in the ``genres`` labels of best weighted rating."""
    return genre_directors(catalog, genres, n)


TOP_GENRE_DIRECTORS_SQL = f"""
WITH s1 AS (SELECT g.genre, {WR} AS wr FROM genre g JOIN ratings r ON g.movie_id = r.movie_id GROUP BY g.genre),
top AS (SELECT genre FROM s1 ORDER BY wr DESC NULLS LAST, genre NULLS FIRST LIMIT 3),
s2 AS (
  SELECT g.genre, p.name, {WR} AS new_avg_rating
  FROM director_mapping d JOIN people p ON d.name_id = p.id JOIN ratings r ON d.movie_id = r.movie_id
       JOIN genre g ON d.movie_id = g.movie_id
  WHERE EXISTS (SELECT 1 FROM top t WHERE t.genre IS NOT DISTINCT FROM g.genre)
  GROUP BY g.genre, p.name)
SELECT genre, name, new_avg_rating, rank_director FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY genre ORDER BY new_avg_rating DESC NULLS LAST, name NULLS FIRST)
                 AS BIGINT) AS rank_director FROM s2)
WHERE rank_director <= 3
"""


@analysis
def top_genre_hit_directors(catalog, genres: int = 3, n: int = 3, above: float = 8):
    """As ``top_genre_directors``, with both stages restricted to hits."""
    return genre_directors(catalog, genres, n, above=above)


TOP_GENRE_HIT_DIRECTORS_SQL = TOP_GENRE_DIRECTORS_SQL.replace(
    "JOIN ratings r ON g.movie_id = r.movie_id GROUP BY", "JOIN ratings r ON g.movie_id = r.movie_id WHERE r.avg_rating > 8 GROUP BY"
).replace("GROUP BY g.genre, p.name", "AND r.avg_rating > 8 GROUP BY g.genre, p.name")


@analysis
def market_genre_directors(
    catalog, country: str = "India", language: str = "Hindi", genres: int = 3, n: int = 3
):
    """Top directors per label, in the labels best rated among the market's films.

    The labels are picked from the market's films only; directors are then
    scored on all films with those labels.
    """
    films = market_films(catalog, country, language)
    return genre_directors(catalog, genres, n, name_col="director_name", pick_films=films)


_MARKET = "contains(lower(m.country), 'india') AND contains(lower(m.languages), 'hindi')"

MARKET_GENRE_DIRECTORS_SQL = f"""
WITH s1 AS (
  SELECT g.genre, {WR} AS wr FROM genre g JOIN ratings r ON g.movie_id = r.movie_id JOIN movies m ON m.id = g.movie_id
  WHERE {_MARKET} GROUP BY g.genre),
top AS (SELECT genre FROM s1 ORDER BY wr DESC NULLS LAST, genre NULLS FIRST LIMIT 3),
s2 AS (
  SELECT g.genre, p.name AS director_name, {WR} AS new_avg_rating
  FROM director_mapping d JOIN people p ON d.name_id = p.id JOIN ratings r ON d.movie_id = r.movie_id
       JOIN genre g ON d.movie_id = g.movie_id
  WHERE EXISTS (SELECT 1 FROM top t WHERE t.genre IS NOT DISTINCT FROM g.genre)
  GROUP BY g.genre, p.name)
SELECT genre, director_name, new_avg_rating, rank_director FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY genre ORDER BY new_avg_rating DESC NULLS LAST, director_name NULLS FIRST)
                 AS BIGINT) AS rank_director FROM s2)
WHERE rank_director <= 3
"""


@shared
def _market_hit_directors(catalog, country, language, genres, n, above):
    films = market_films(catalog, country, language)
    return genre_directors(
        catalog, genres, n, name_col="director_name", above=above, pick_films=films, score_films=films
    )


@analysis
def market_hit_directors(
    catalog,
    country: str = "India",
    language: str = "Hindi",
    genres: int = 3,
    n: int = 3,
    above: float = 8,
):
    """Top directors of the market's hits, in the labels best rated among those hits."""
    return _market_hit_directors(catalog, country, language, genres, n, above)


MARKET_HIT_DIRECTORS_SQL = f"""
WITH s1 AS (
  SELECT g.genre, {WR} AS wr FROM genre g JOIN ratings r ON g.movie_id = r.movie_id JOIN movies m ON m.id = g.movie_id
  WHERE {_MARKET} AND r.avg_rating > 8 GROUP BY g.genre),
top AS (SELECT genre FROM s1 ORDER BY wr DESC NULLS LAST, genre NULLS FIRST LIMIT 3),
s2 AS (
  SELECT g.genre, p.name AS director_name, {WR} AS new_avg_rating
  FROM director_mapping d JOIN people p ON d.name_id = p.id JOIN ratings r ON d.movie_id = r.movie_id
       JOIN genre g ON d.movie_id = g.movie_id JOIN movies m ON m.id = d.movie_id
  WHERE EXISTS (SELECT 1 FROM top t WHERE t.genre IS NOT DISTINCT FROM g.genre) AND {_MARKET} AND r.avg_rating > 8
  GROUP BY g.genre, p.name)
SELECT genre, director_name, new_avg_rating, rank_director FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY genre ORDER BY new_avg_rating DESC NULLS LAST, director_name NULLS FIRST)
                 AS BIGINT) AS rank_director FROM s2)
WHERE rank_director <= 3
"""


def _acting_credits(catalog, category: str):
    return catalog.role_mapping.filter(equals_ci("category", category)).select("movie_id", "name_id")


@shared
def _actor_credits_by_median(catalog, min_median):
    """Per actor name, the credits on films whose median rating is at least ``min_median``."""
    good = catalog.ratings.filter(F.col("median_rating") >= min_median).select("movie_id")
    credits = _acting_credits(catalog, "actor").join(good, "movie_id", "left_semi")
    per_id = credits.groupBy("name_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_id.join(_people(catalog), "name_id", "inner")
        .groupBy("name")
        .agg(F.sum("_n").cast("long").alias("movie_count"))
    )


@analysis
def top_actors_by_median(catalog, min_median: int = 8, n: int = 10):
    """Actor names with the most credits on films whose median rating is at least ``min_median``."""
    per_name = _actor_credits_by_median(catalog, min_median)
    return leaderboard(per_name, [F.desc("movie_count")], n, tiebreak=[F.asc_nulls_first("name")])


TOP_ACTORS_BY_MEDIAN_SQL = """
SELECT p.name, CAST(COUNT(*) AS BIGINT) AS movie_count
FROM role_mapping rm JOIN people p ON rm.name_id = p.id
WHERE lower(rm.category) = 'actor' AND rm.movie_id IN (SELECT movie_id FROM ratings WHERE median_rating >= 8)
GROUP BY p.name ORDER BY movie_count DESC, p.name NULLS FIRST LIMIT 10
"""


@analysis
def top_two_actors(catalog, min_median: int = 8):
    """The two actor names with the most credits on films of median rating 8 or more."""
    return top_actors_by_median(catalog, min_median=min_median, n=2)


TOP_TWO_ACTORS_SQL = TOP_ACTORS_BY_MEDIAN_SQL.replace("LIMIT 10", "LIMIT 2")


def cast_scores(catalog, category: str, films=None, genre: str | None = None, above: float | None = None):
    """Per person id: credits, votes and weighted-rating sums over rated films.

    ``films`` restricts the films (a semi join); ``genre`` multiplies credits
    by the film's matching genre rows, repeats included.
    """
    rows = _acting_credits(catalog, category).join(_ratings(catalog, above), "movie_id", "inner")
    if films is not None:
        rows = rows.join(films, "movie_id", "left_semi")
    if genre is not None:
        g = catalog.genre.filter(equals_ci("genre", genre)).select("movie_id")
        rows = rows.join(g, "movie_id", "inner")
    return rows.groupBy("name_id").agg(F.count(F.lit(1)).alias("movie_count"), *wr_aggs())


@shared
def _market_cast(catalog, category, country, language):
    """Name, votes, weighted rating and credits of everyone credited as ``category`` on the market's rated films."""
    per_id = cast_scores(catalog, category, films=market_films(catalog, country, language))
    return per_id.join(_people(catalog), "name_id", "inner").select(
        "name_id",
        "name",
        F.col("total_votes").cast("long"),
        wr_value().alias("avg_rating"),
        "movie_count",
    )


@analysis
def actor_ranking(catalog, country: str = "India"):
    """Every actor of the country's films, dense-ranked by weighted rating.

    The rating is rounded to one decimal, so it has at most 91 values; the
    ranking runs over those values and is joined back, never over all actors
    in one task.
    """
    named = _market_cast(catalog, "actor", country, None)
    return dense_rank_bounded(named, "avg_rating", "actor_rank").select(
        "name", "total_votes", "avg_rating", "movie_count", "actor_rank"
    )


ACTOR_RANKING_SQL = f"""
SELECT name, total_votes, avg_rating, movie_count,
       CAST(DENSE_RANK() OVER (ORDER BY avg_rating DESC NULLS LAST) AS BIGINT) AS actor_rank
FROM (
  SELECT rm.name_id, p.name, CAST(SUM(r.total_votes) AS BIGINT) AS total_votes, {WR} AS avg_rating,
         CAST(COUNT(*) AS BIGINT) AS movie_count
  FROM role_mapping rm JOIN ratings r ON rm.movie_id = r.movie_id JOIN people p ON rm.name_id = p.id
       JOIN movies m ON m.id = rm.movie_id
  WHERE contains(lower(m.country), 'india') AND lower(rm.category) = 'actor'
  GROUP BY rm.name_id, p.name)
"""


@analysis
def top_actresses(
    catalog, country: str = "India", language: str = "Hindi", min_movies: int = 2, n: int = 5
):
    """Top ``n`` actresses of the market's films with at least ``min_movies`` credits."""
    named = _market_cast(catalog, "actress", country, language).filter(F.col("movie_count") >= min_movies)
    top = leaderboard(
        named,
        [F.desc_nulls_last("avg_rating")],
        n,
        method="row_number",
        rank_col="actress_rank",
        tiebreak=[F.asc("name_id")],
    )
    return top.select("name", "total_votes", "avg_rating", "movie_count", "actress_rank")


TOP_ACTRESSES_SQL = f"""
SELECT name, total_votes, avg_rating, movie_count, actress_rank FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY avg_rating DESC NULLS LAST, name_id) AS BIGINT) AS actress_rank FROM (
    SELECT rm.name_id, p.name, CAST(SUM(r.total_votes) AS BIGINT) AS total_votes, {WR} AS avg_rating,
           CAST(COUNT(*) AS BIGINT) AS movie_count
    FROM role_mapping rm JOIN ratings r ON rm.movie_id = r.movie_id JOIN people p ON rm.name_id = p.id
         JOIN movies m ON m.id = rm.movie_id
    WHERE contains(lower(m.country), 'india') AND contains(lower(m.languages), 'hindi')
          AND lower(rm.category) = 'actress'
    GROUP BY rm.name_id, p.name HAVING COUNT(*) >= 2))
WHERE actress_rank <= 5
"""


def _genre_actresses(catalog, genre, n, above, by_count):
    per_id = cast_scores(catalog, "actress", genre=genre, above=above)
    per_name = _regroup_by_name(
        per_id, catalog, [], "actress_name", extra=[F.sum("movie_count").cast("long").alias("movie_count")]
    ).select(
        "actress_name",
        F.col("total_votes").cast("long"),
        "movie_count",
        wr_value().alias("actress_avg_rating"),
    )
    order = [F.desc_nulls_last("actress_avg_rating"), F.desc_nulls_last("total_votes")]
    if by_count:
        order = [F.desc("movie_count")] + order
    return leaderboard(
        per_name,
        order,
        n,
        method="dense_rank",
        rank_col="actress_rank",
        tiebreak=[F.asc_nulls_first("actress_name")],
    )


@analysis
def top_genre_actresses(catalog, genre: str = "Drama", n: int = 3):
    """Top actress names of ``genre`` by weighted rating, then votes (dense rank)."""
    return _genre_actresses(catalog, genre, n, None, by_count=False)


TOP_GENRE_ACTRESSES_SQL = f"""
SELECT p.name AS actress_name, CAST(SUM(r.total_votes) AS BIGINT) AS total_votes, CAST(COUNT(*) AS BIGINT) AS movie_count,
       {WR} AS actress_avg_rating,
       CAST(DENSE_RANK() OVER (ORDER BY {WR} DESC NULLS LAST, SUM(r.total_votes) DESC NULLS LAST) AS BIGINT) AS actress_rank
FROM genre g JOIN role_mapping rm ON g.movie_id = rm.movie_id JOIN people p ON rm.name_id = p.id
     JOIN ratings r ON rm.movie_id = r.movie_id
WHERE lower(g.genre) = 'drama' AND lower(rm.category) = 'actress'
GROUP BY p.name ORDER BY actress_rank, actress_name NULLS FIRST LIMIT 3
"""


@analysis
def top_superhit_actresses(catalog, genre: str = "Drama", above: float = 8, n: int = 3):
    """Top actress names by number of hit films of ``genre``, then rating, then votes."""
    return _genre_actresses(catalog, genre, n, above, by_count=True)


TOP_SUPERHIT_ACTRESSES_SQL = f"""
SELECT p.name AS actress_name, CAST(SUM(r.total_votes) AS BIGINT) AS total_votes, CAST(COUNT(*) AS BIGINT) AS movie_count,
       {WR} AS actress_avg_rating,
       CAST(DENSE_RANK() OVER (ORDER BY COUNT(*) DESC, {WR} DESC NULLS LAST, SUM(r.total_votes) DESC NULLS LAST) AS BIGINT)
         AS actress_rank
FROM genre g JOIN role_mapping rm ON g.movie_id = rm.movie_id JOIN people p ON rm.name_id = p.id
     JOIN ratings r ON rm.movie_id = r.movie_id
WHERE lower(g.genre) = 'drama' AND lower(rm.category) = 'actress' AND r.avg_rating > 8
GROUP BY p.name ORDER BY actress_rank, actress_name NULLS FIRST LIMIT 3
"""


@analysis
def director_profiles(catalog, n: int = 9):
    """Profiles of the ``n`` directors with the most credits.

    The mean gap between consecutive releases telescopes: over a director's
    dated credits sorted by date, the gaps sum to last date minus first date
    and there is one gap fewer than dated credits.  So the whole profile is one
    aggregation over the chosen directors' credits, with no window.
    """
    credits = catalog.director_mapping.select("movie_id", "name_id")
    counts = credits.groupBy("name_id").agg(F.count(F.lit(1)).alias("movie_count"))
    named = counts.join(_people(catalog, "director_name"), "name_id", "left")
    top = leaderboard(named, [F.desc("movie_count")], n, tiebreak=[F.asc("name_id")])

    r = catalog.ratings.select("movie_id", "avg_rating", "total_votes")
    m = catalog.movies.select(F.col("id").alias("movie_id"), "date_published", "duration")
    rows = within_top_k(credits, "name_id", top).join(r, "movie_id", "left").join(m, "movie_id", "left")
    dated = F.count("date_published")
    span = F.datediff(F.max("date_published"), F.min("date_published"))
    stats = rows.groupBy("name_id").agg(
        *wr_aggs(),
        F.max("avg_rating").cast("double").alias("max_avg_rating"),
        F.min("avg_rating").cast("double").alias("min_avg_rating"),
        F.when(dated > 1, ratio_half_up_units(span, dated - 1, 0)).alias("avg_inter_movie_duration"),
        F.sum("duration").cast("long").alias("total_duration"),
    )
    return (
        F.broadcast(top)
        .join(stats, "name_id", "left")
        .select(
            "name_id",
            "director_name",
            "movie_count",
            F.col("total_votes").cast("long"),
            wr_value().alias("avg_rating"),
            F.col("avg_inter_movie_duration").cast("long"),
            "max_avg_rating",
            "min_avg_rating",
            "total_duration",
        )
        .orderBy(F.desc_nulls_last("avg_rating"))
    )


DIRECTOR_PROFILES_SQL = f"""
WITH top AS (
  SELECT d.name_id, p.name AS director_name, COUNT(*) AS movie_count
  FROM director_mapping d LEFT JOIN people p ON d.name_id = p.id
  GROUP BY d.name_id, p.name ORDER BY movie_count DESC, d.name_id LIMIT 9),
c AS (
  SELECT d.name_id, r.avg_rating, r.total_votes, m.date_published, m.duration,
         m.date_published - LEAD(m.date_published) OVER (PARTITION BY d.name_id ORDER BY m.date_published DESC NULLS LAST)
           AS gap
  FROM director_mapping d LEFT JOIN ratings r ON d.movie_id = r.movie_id LEFT JOIN movies m ON d.movie_id = m.id
  WHERE d.name_id IN (SELECT name_id FROM top)),
s AS (
  SELECT name_id, CAST(SUM(r.total_votes) AS BIGINT) AS total_votes, {WR} AS avg_rating,
         CAST((2 * SUM(gap) + COUNT(gap)) // NULLIF(2 * COUNT(gap), 0) AS BIGINT) AS avg_inter_movie_duration,
         CAST(MAX(r.avg_rating) AS DOUBLE) AS max_avg_rating, CAST(MIN(r.avg_rating) AS DOUBLE) AS min_avg_rating,
         CAST(SUM(duration) AS BIGINT) AS total_duration
  FROM c AS r GROUP BY name_id)
SELECT t.name_id, t.director_name, CAST(t.movie_count AS BIGINT) AS movie_count, s.total_votes, s.avg_rating,
       s.avg_inter_movie_duration, s.max_avg_rating, s.min_avg_rating, s.total_duration
FROM top t LEFT JOIN s ON t.name_id = s.name_id ORDER BY s.avg_rating DESC NULLS LAST
"""


@analysis
def director_release_gaps(catalog):
    """For each distinct directing credit of a dated film, days since the director's previous release."""
    pairs = catalog.director_mapping.select("name_id", "movie_id").distinct()
    dated = catalog.movies.filter(F.col("date_published").isNotNull()).select(
        F.col("id").alias("movie_id"), "date_published"
    )
    events = pairs.join(dated, "movie_id", "inner")
    return event_gaps(events, "name_id", "date_published", "movie_id").select(
        "name_id", "movie_id", "date_published", "gap_days"
    )


DIRECTOR_RELEASE_GAPS_SQL = """
WITH e AS (
  SELECT DISTINCT d.name_id, d.movie_id, m.date_published
  FROM director_mapping d JOIN movies m ON d.movie_id = m.id WHERE m.date_published IS NOT NULL)
SELECT name_id, movie_id, date_published,
       CAST(date_published - LAG(date_published) OVER (PARTITION BY name_id ORDER BY date_published, movie_id) AS INT)
         AS gap_days
FROM e
"""


@analysis
def person_credit_summary(catalog):
    """Per person: films acted in and directed, and the first and last stored release year."""
    acting = catalog.role_mapping.select("name_id", "movie_id", F.lit("a").alias("_role"))
    directing = catalog.director_mapping.select("name_id", "movie_id", F.lit("d").alias("_role"))
    credits = acting.unionByName(directing).distinct()
    years = catalog.movies.select(F.col("id").alias("movie_id"), "year")
    per = (
        credits.join(years, "movie_id", "left")
        .groupBy("name_id")
        .agg(
            F.count_if(F.col("_role") == "a").cast("long").alias("acting_films"),
            F.count_if(F.col("_role") == "d").cast("long").alias("directing_films"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
        .withColumnRenamed("name_id", "id")
    )
    return catalog.people.select("id", "name").join(per, "id", "left").select(
        "id",
        "name",
        F.coalesce("acting_films", F.lit(0)).cast("long").alias("acting_films"),
        F.coalesce("directing_films", F.lit(0)).cast("long").alias("directing_films"),
        "first_year",
        "last_year",
    )


PERSON_CREDIT_SUMMARY_SQL = """
WITH c AS (
  SELECT DISTINCT name_id, movie_id, 'a' AS role FROM role_mapping
  UNION SELECT DISTINCT name_id, movie_id, 'd' AS role FROM director_mapping),
s AS (
  SELECT c.name_id, COUNT(*) FILTER (WHERE role = 'a') AS a, COUNT(*) FILTER (WHERE role = 'd') AS d,
         MIN(m.year) AS first_year, MAX(m.year) AS last_year
  FROM c LEFT JOIN movies m ON c.movie_id = m.id GROUP BY c.name_id)
SELECT p.id, p.name, CAST(COALESCE(s.a, 0) AS BIGINT) AS acting_films, CAST(COALESCE(s.d, 0) AS BIGINT) AS directing_films,
       s.first_year, s.last_year
FROM people p LEFT JOIN s ON p.id = s.name_id
"""


@analysis
def director_genre_specialisation(catalog, min_movies: int = 1, scale: int = 4):
    """Per director: films directed, labels worked in, the most frequent label and its share.

    Directing credits are reduced to distinct (director, film) pairs and genre
    rows to distinct (film, label) pairs; a null label is not a genre.  The
    most frequent label (ties: the first in exact text order) is the minimum
    of (-films, label) structs, an aggregate that Spark combines partially per
    task, so a director holding a third of all credits never fills one window
    partition.  ``genre_share`` is that label's films over all films directed,
    an exact ratio rounded half up to ``scale`` places; a director with no
    labelled film has no top label and a null share.  Directors with fewer
    than ``min_movies`` films are left out.  Both aggregates are keyed by
    director, so joining them needs no further shuffle.
    """
    credits = catalog.director_mapping.select("name_id", "movie_id").distinct()
    labels = catalog.genre.filter(F.col("genre").isNotNull()).select("movie_id", "genre").distinct()
    films = credits.groupBy("name_id").agg(F.count(F.lit(1)).alias("movie_count"))
    per_label = (
        credits.join(labels, "movie_id", "inner")
        .groupBy("name_id", "genre")
        .agg(F.count(F.lit(1)).alias("_films"))
    )
    top = per_label.groupBy("name_id").agg(
        F.count(F.lit(1)).alias("genre_count"),
        F.min(F.struct((-F.col("_films")).alias("_neg"), F.col("genre").alias("_genre"))).alias("_top"),
    )
    top_films = -F.col("_top._neg")
    return (
        films.filter(F.col("movie_count") >= min_movies)
        .join(top, "name_id", "left")
        .join(_people(catalog, "director_name"), "name_id", "left")
        .select(
            "name_id",
            "director_name",
            "movie_count",
            F.coalesce("genre_count", F.lit(0)).cast("long").alias("genre_count"),
            F.col("_top._genre").alias("top_genre"),
            top_films.cast("long").alias("top_genre_movies"),
            ratio_half_up(top_films, F.col("movie_count"), scale).alias("genre_share"),
        )
    )


DIRECTOR_GENRE_SPECIALISATION_SQL = f"""
WITH c AS (SELECT DISTINCT name_id, movie_id FROM director_mapping),
l AS (SELECT DISTINCT movie_id, genre FROM genre WHERE genre IS NOT NULL),
f AS (SELECT name_id, COUNT(*) AS movie_count FROM c GROUP BY name_id),
n AS (SELECT c.name_id, l.genre, COUNT(*) AS k FROM c JOIN l ON c.movie_id = l.movie_id GROUP BY 1, 2),
t AS (
  SELECT name_id, genre, k, COUNT(*) OVER (PARTITION BY name_id) AS genre_count,
         ROW_NUMBER() OVER (PARTITION BY name_id ORDER BY k DESC, genre) AS rn
  FROM n)
SELECT f.name_id, p.name AS director_name, CAST(f.movie_count AS BIGINT) AS movie_count,
       CAST(COALESCE(t.genre_count, 0) AS BIGINT) AS genre_count, t.genre AS top_genre,
       CAST(t.k AS BIGINT) AS top_genre_movies, {ratio_sql('t.k', 'f.movie_count', 4)} AS genre_share
FROM f LEFT JOIN t ON f.name_id = t.name_id AND t.rn = 1 LEFT JOIN people p ON f.name_id = p.id
"""


@analysis
def talent_hit_rate(catalog, min_movies: int = 1, above: float = 8, scale: int = 4):
    """Per person and role: films, rated films, hits, hit rate, votes and weighted rating.

    For casting and hiring: how often a director, actor or actress is on a
    hit.  The role is 'director' for directing credits and the acting
    category, trimmed and lower-cased so that spelling variants of one role
    merge, for acting credits; credits are distinct (person, film, role)
    triples, so repeated credit rows count once.  They are dealt out by film
    once, and are told apart and meet their ratings there.  The per-person
    aggregate combines partially per task, so the placeholder cast member with
    a tenth of all credits is summed map-side.  People with fewer than ``min_movies`` films in a role
    are left out; ``hit_rate`` is hits over rated films, rounded half up to
    ``scale`` places.
    """
    acting = catalog.role_mapping.select("name_id", "movie_id", F.lower(strip_blank("category")).alias("role"))
    directing = catalog.director_mapping.select("name_id", "movie_id", F.lit("director").alias("role"))
    tasks = tasks_for(catalog.role_mapping, catalog.director_mapping)
    credits = acting.unionByName(directing).repartition(tasks, "movie_id").distinct()
    r = catalog.ratings.select("movie_id", F.lit(True).alias("_rated"), "avg_rating", "total_votes")
    per = (
        credits.join(r.repartition(tasks, "movie_id"), "movie_id", "left")
        .groupBy("name_id", "role")
        .agg(*performance_aggs(above))
        .filter(F.col("movie_count") >= min_movies)
    )
    return per.join(_people(catalog), "name_id", "left").select(
        "name_id", "name", "role", *performance_cols(scale)
    )


TALENT_HIT_RATE_SQL = rf"""
WITH c AS (
  SELECT name_id, movie_id, lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS role FROM role_mapping
  UNION SELECT name_id, movie_id, 'director' AS role FROM director_mapping),
s AS (
  SELECT c.name_id, c.role, {PERFORMANCE}
  FROM c LEFT JOIN ratings r ON c.movie_id = r.movie_id GROUP BY 1, 2)
SELECT s.name_id, p.name, s.role, s.movie_count, s.rated_count, s.hit_count, s.hit_rate, s.total_votes, s.avg_rating
FROM s LEFT JOIN people p ON s.name_id = p.id
"""


@analysis
def studio_talent_loyalty(catalog, scale: int = 4):
    """Per company: dated films, people credited, and the share of films that bring someone back.

    Tells studios that keep their crews from those that recast.  A film brings
    someone back when one of its directors or cast members is credited on an
    earlier film (strictly earlier release date) of the same company.  Films
    without a company or a release date cannot be placed and are left out.
    Credits are distinct (film, person) pairs from both credit tables.  The
    first date of each (company, person) is an aggregate, and credits are
    joined back to it, so no window partition holds a hot company or the
    placeholder cast member; adaptive execution splits a skewed join key.
    """
    films = catalog.movies.filter(
        F.col("production_company").isNotNull() & F.col("date_published").isNotNull()
    ).select(F.col("id").alias("movie_id"), "production_company", "date_published")
    credits = (
        catalog.director_mapping.select("movie_id", "name_id")
        .unionByName(catalog.role_mapping.select("movie_id", "name_id"))
        .distinct()
    )
    placed = credits.join(films, "movie_id", "inner")
    keys = ["production_company", "name_id"]
    first = placed.groupBy(*keys).agg(F.min("date_published").alias("_first"))
    returning = (
        placed.join(first, keys, "inner")
        .filter(F.col("date_published") > F.col("_first"))
        .select("production_company", "movie_id")
        .distinct()
        .groupBy("production_company")
        .agg(F.count(F.lit(1)).alias("_returning"))
    )
    people = first.groupBy("production_company").agg(F.count(F.lit(1)).alias("_people"))
    counts = films.groupBy("production_company").agg(F.count(F.lit(1)).alias("movie_count"))
    back = F.coalesce("_returning", F.lit(0)).cast("long")
    return (
        counts.join(people, "production_company", "left")
        .join(returning, "production_company", "left")
        .select(
            "production_company",
            "movie_count",
            F.coalesce("_people", F.lit(0)).cast("long").alias("people_count"),
            back.alias("returning_films"),
            ratio_half_up(back, F.col("movie_count"), scale).alias("returning_share"),
        )
    )


STUDIO_TALENT_LOYALTY_SQL = f"""
WITH f AS (
  SELECT id, production_company AS company, date_published AS d FROM movies
  WHERE production_company IS NOT NULL AND date_published IS NOT NULL),
c AS (SELECT movie_id, name_id FROM director_mapping UNION SELECT movie_id, name_id FROM role_mapping),
cf AS (SELECT f.company, c.name_id, f.id, f.d FROM c JOIN f ON c.movie_id = f.id),
fst AS (SELECT company, name_id, MIN(d) AS fd FROM cf GROUP BY 1, 2),
back AS (
  SELECT DISTINCT cf.company, cf.id FROM cf JOIN fst ON cf.company = fst.company AND cf.name_id = fst.name_id
  WHERE cf.d > fst.fd),
s AS (SELECT company, COUNT(*) AS movie_count FROM f GROUP BY 1),
p AS (SELECT company, COUNT(*) AS people_count FROM fst GROUP BY 1),
b AS (SELECT company, COUNT(*) AS returning_films FROM back GROUP BY 1)
SELECT s.company AS production_company, CAST(s.movie_count AS BIGINT) AS movie_count,
       CAST(COALESCE(p.people_count, 0) AS BIGINT) AS people_count,
       CAST(COALESCE(b.returning_films, 0) AS BIGINT) AS returning_films,
       {ratio_sql('COALESCE(b.returning_films, 0)', 's.movie_count', 4)} AS returning_share
FROM s LEFT JOIN p ON s.company = p.company LEFT JOIN b ON s.company = b.company
"""


@analysis
def director_debut_outcomes(catalog, above: float = 8, scale: int = 4):
    """Per stored year: directors' debut films against their later films, by hits and votes.

    Sizes the risk of hiring a first-time director.  A director's debut is
    their earliest dated film (ties: the smallest film id); every later
    dated film is a later film.  Counts are per directing credit, so a film
    directed by two people counts once for each.  In the catalogue's first
    year every director debuts, so read that year as a baseline.  Per year:
    debut and later credits, the hit rate of each (hits over rated films,
    rounded half up to ``scale`` places) and the votes they drew.  The debut
    is the minimum per director of structs that carry the film's outcome, and
    later films are a year's totals less its debuts.  No join or window runs
    per director, so a prolific one is combined before any shuffle.
    """
    dated = catalog.movies.filter(F.col("date_published").isNotNull()).select(
        F.col("id").alias("movie_id"), "year", "date_published"
    )
    credits = catalog.director_mapping.select("name_id", "movie_id").distinct().join(dated, "movie_id", "inner")
    r = catalog.ratings.select(
        "movie_id", F.lit(True).alias("_rated"), (F.col("avg_rating") > above).alias("_hit"), "total_votes"
    )
    outcomes = credits.join(r, "movie_id", "left")
    film = F.struct("date_published", "movie_id", "year", "_rated", "_hit", "total_votes")
    debuts = outcomes.groupBy("name_id").agg(F.min(film).alias("_debut")).select("_debut.*")

    def sums(films, prefix: str):
        return films.groupBy(F.col("year").alias(f"{prefix}year")).agg(
            F.count(F.lit(1)).alias(f"{prefix}credits"),
            F.count("_rated").alias(f"{prefix}rated"),
            F.count_if("_hit").alias(f"{prefix}hits"),
            F.count("total_votes").alias(f"{prefix}voted"),
            F.sum("total_votes").cast("long").alias(f"{prefix}votes"),
        )

    def of_debuts(name: str):
        return F.coalesce(f"_debut_{name}", F.lit(0))

    def of_later(name: str):
        return F.col(f"_all_{name}") - of_debuts(name)

    years = sums(outcomes, "_all_").join(
        sums(debuts, "_debut_"), F.col("_all_year").eqNullSafe(F.col("_debut_year")), "left"
    )
    per_year = years.select(
        F.col("_all_year").alias("year"),
        of_debuts("credits").cast("long").alias("debut_credits"),
        of_debuts("rated").alias("_debut_rated"),
        of_debuts("hits").alias("_debut_hits"),
        F.col("_debut_votes").alias("debut_votes"),
        of_later("credits").cast("long").alias("later_credits"),
        of_later("rated").alias("_later_rated"),
        of_later("hits").alias("_later_hits"),
        F.when(of_later("voted") > 0, of_later("votes")).alias("later_votes"),
    )
    return per_year.select(
        "year",
        "debut_credits",
        ratio_half_up("_debut_hits", "_debut_rated", scale).alias("debut_hit_rate"),
        "debut_votes",
        "later_credits",
        ratio_half_up("_later_hits", "_later_rated", scale).alias("later_hit_rate"),
        "later_votes",
    )


DIRECTOR_DEBUT_OUTCOMES_SQL = f"""
WITH c AS (
  SELECT DISTINCT d.name_id, d.movie_id, m.year, m.date_published AS dp
  FROM director_mapping d JOIN movies m ON d.movie_id = m.id WHERE m.date_published IS NOT NULL),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY name_id ORDER BY dp, movie_id) = 1 AS debut FROM c),
t AS (SELECT o.year, o.debut, r.movie_id IS NOT NULL AS rated, r.avg_rating > 8 AS hit, r.total_votes
      FROM o LEFT JOIN ratings r ON o.movie_id = r.movie_id)
SELECT year,
       CAST(COUNT(*) FILTER (WHERE debut) AS BIGINT) AS debut_credits,
       {ratio_sql('COUNT(*) FILTER (WHERE debut AND hit)', 'COUNT(*) FILTER (WHERE debut AND rated)', 4)} AS debut_hit_rate,
       CAST(SUM(total_votes) FILTER (WHERE debut) AS BIGINT) AS debut_votes,
       CAST(COUNT(*) FILTER (WHERE NOT debut) AS BIGINT) AS later_credits,
       {ratio_sql('COUNT(*) FILTER (WHERE NOT debut AND hit)', 'COUNT(*) FILTER (WHERE NOT debut AND rated)', 4)} AS later_hit_rate,
       CAST(SUM(total_votes) FILTER (WHERE NOT debut) AS BIGINT) AS later_votes
FROM t GROUP BY year
"""


@analysis
def namesake_groups(catalog):
    """Display names shared by two or more different people, with their ids."""
    groups = (
        catalog.people.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(sorted_distinct(F.col("id")).alias("ids"))
    )
    return groups.filter(F.size("ids") >= 2).select(
        "name", F.size("ids").cast("long").alias("person_count"), "ids"
    )


NAMESAKE_GROUPS_SQL = """
SELECT name, CAST(COUNT(DISTINCT id) AS BIGINT) AS person_count, list_sort(list(DISTINCT id)) AS ids
FROM people WHERE name IS NOT NULL GROUP BY name HAVING COUNT(DISTINCT id) >= 2
"""

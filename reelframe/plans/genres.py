"""Genre statistics: labels, counts, durations, running means and co-occurrence."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelframe.functions.bands import size_band
from reelframe.functions.numeric import mean_half_up, ratio_half_up, ratio_half_up_units
from reelframe.functions.text import equals_ci
from reelframe.operators.labels import empty_if_null, label_arrays
from reelframe.operators.pairs import shared_group_pairs
from reelframe.operators.profile import frequency
from reelframe.operators.ranking import leaderboard
from reelframe.operators.spread import tasks_for
from reelframe.operators.windows import running_stats
from reelframe.plans.ratings import performance_aggs, performance_cols, rated_films
from reelframe.plans.sql import PERFORMANCE, mean_sql, ratio_sql
from reelframe.sources.catalog import analysis
from reelframe.sources.shared import shared


@analysis
def distinct_genres(catalog):
    """The distinct genre labels exactly as stored (a null label included)."""
    return catalog.genre.select("genre").distinct()


DISTINCT_GENRES_SQL = "SELECT DISTINCT genre FROM genre"


@analysis
def top_genre(catalog, n: int = 1):
    """The ``n`` labels with the most genre rows, with their dense rank."""
    counts = frequency(catalog.genre, ["genre"], "no_of_movies")
    return leaderboard(
        counts,
        order=[F.desc("no_of_movies")],
        k=n,
        method="dense_rank",
        rank_col="rk",
        tiebreak=[F.asc_nulls_first("genre")],
    )


TOP_GENRE_SQL = """
SELECT genre, CAST(COUNT(*) AS BIGINT) AS no_of_movies,
       CAST(DENSE_RANK() OVER (ORDER BY COUNT(*) DESC) AS BIGINT) AS rk
FROM genre GROUP BY genre ORDER BY no_of_movies DESC, genre NULLS FIRST LIMIT 1
"""


@analysis
def single_genre_count(catalog, genres: int = 1):
    """Number of films (in the genre table) with exactly ``genres`` distinct labels."""
    per_film = (
        catalog.genre.filter(F.col("genre").isNotNull())
        .select("movie_id", "genre")
        .distinct()
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_film.agg(F.count_if(F.col("_n") == genres).cast("long").alias("movie_count"))


SINGLE_GENRE_COUNT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS movie_count FROM (
  SELECT movie_id FROM genre WHERE genre IS NOT NULL GROUP BY movie_id HAVING COUNT(DISTINCT genre) = 1)
"""


def _genre_durations(catalog):
    """Genre rows joined to their film's duration (inner, repeats kept)."""
    m = catalog.movies.select(F.col("id").alias("movie_id"), "duration")
    return catalog.genre.select("movie_id", "genre").join(m, "movie_id", "inner")


@analysis
def genre_avg_duration(catalog, scale: int = 2):
    """Mean duration per genre label, rounded half up to ``scale`` places, longest first."""
    return (
        _genre_durations(catalog)
        .groupBy("genre")
        .agg(mean_half_up("duration", scale).alias("avg_duration"))
        .orderBy(F.desc_nulls_last("avg_duration"))
    )


GENRE_AVG_DURATION_SQL = f"""
SELECT g.genre, {mean_sql('m.duration', 2)} AS avg_duration
FROM movies m JOIN genre g ON m.id = g.movie_id GROUP BY g.genre ORDER BY avg_duration DESC NULLS LAST
"""


@analysis
def genre_avg_duration_precise(catalog):
    """Mean duration per genre label to four places."""
    return genre_avg_duration(catalog, scale=4)


GENRE_AVG_DURATION_PRECISE_SQL = f"""
SELECT g.genre, {mean_sql('m.duration', 4)} AS avg_duration
FROM movies m JOIN genre g ON m.id = g.movie_id GROUP BY g.genre ORDER BY avg_duration DESC NULLS LAST
"""


@analysis
def genre_rank(catalog, genre: str = "Thriller"):
    """Rank (with gaps) of ``genre`` among all labels by joined film rows.

    The rank is computed over all labels before the label filter.  The window
    sees one row per label, a small set, so it has no partition key.
    """
    counts = frequency(_genre_durations(catalog), ["genre"], "no_of_movies")
    ranked = counts.withColumn(
        "genre_rank", F.rank().over(Window.orderBy(F.desc("no_of_movies"))).cast("long")
    )
    return ranked.filter(equals_ci("genre", genre))


GENRE_RANK_SQL = """
SELECT * FROM (
  SELECT g.genre, CAST(COUNT(*) AS BIGINT) AS no_of_movies,
         CAST(RANK() OVER (ORDER BY COUNT(*) DESC) AS BIGINT) AS genre_rank
  FROM genre g JOIN movies m ON g.movie_id = m.id GROUP BY g.genre)
WHERE lower(genre) = 'thriller'
"""


@shared
def _duration_units(catalog, scale: int = 4):
    """Per label, the mean duration as an integer in units of ``10**-scale``."""
    d = _genre_durations(catalog)
    return d.groupBy("genre").agg(
        ratio_half_up_units(F.sum("duration"), F.count("duration"), scale).alias("_units")
    )


def _running(catalog, preceding):
    units = _duration_units(catalog)
    out = running_stats(
        units,
        order=[F.asc_nulls_first("genre")],
        units="_units",
        scale_in=4,
        scale_out=2,
        total_col="running_total_duration",
        mean_col="moving_average_duration",
        preceding=preceding,
    )
    return out.select(
        "genre",
        (F.col("_units") / F.lit(10000.0)).alias("avg_duration"),
        "running_total_duration",
        "moving_average_duration",
    ).orderBy(F.asc_nulls_first("genre"))


@analysis
def genre_duration_running(catalog):
    """Mean duration per label (4 places) with running total and cumulative mean (2 places).

    Sums run over the exact 4-place values, in alphabetical label order.
    """
    return _running(catalog, None)


@analysis
def genre_duration_moving(catalog, preceding: int = 2):
    """As ``genre_duration_running`` but the mean covers this and ``preceding`` earlier rows."""
    return _running(catalog, preceding)


_UNITS_CTE = """
WITH u AS (
  SELECT g.genre, (2 * SUM(m.duration) * 10000 + COUNT(m.duration)) // NULLIF(2 * COUNT(m.duration), 0) AS units
  FROM genre g JOIN movies m ON g.movie_id = m.id GROUP BY g.genre)
"""

GENRE_DURATION_RUNNING_SQL = (
    _UNITS_CTE
    + """
SELECT genre, CAST(units AS DOUBLE) / 10000 AS avg_duration,
  CAST((2 * SUM(units) OVER w + 100) // 200 AS DOUBLE) / 100 AS running_total_duration,
  CAST((2 * SUM(units) OVER w + 100 * COUNT(units) OVER w) // NULLIF(200 * COUNT(units) OVER w, 0) AS DOUBLE) / 100
    AS moving_average_duration
FROM u WINDOW w AS (ORDER BY genre NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY genre NULLS FIRST
"""
)

GENRE_DURATION_MOVING_SQL = (
    _UNITS_CTE
    + """
SELECT genre, CAST(units AS DOUBLE) / 10000 AS avg_duration,
  CAST((2 * SUM(units) OVER w + 100) // 200 AS DOUBLE) / 100 AS running_total_duration,
  CAST((2 * SUM(units) OVER v + 100 * COUNT(units) OVER v) // NULLIF(200 * COUNT(units) OVER v, 0) AS DOUBLE) / 100
    AS moving_average_duration
FROM u
WINDOW w AS (ORDER BY genre NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       v AS (ORDER BY genre NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
ORDER BY genre NULLS FIRST
"""
)


def film_genre_arrays(catalog):
    """Per film id (of the genre table), the sorted array of its distinct non-null labels."""
    return label_arrays(
        catalog.genre.filter(F.col("genre").isNotNull()), "movie_id", "genre", "genres"
    )


@analysis
def movie_genre_lists(catalog):
    """One row per film with its sorted distinct genre labels and their number."""
    arrays = film_genre_arrays(catalog).withColumnRenamed("movie_id", "id")
    joined = catalog.movies.select("id").join(arrays, "id", "left")
    return joined.select(
        "id", empty_if_null("genres").alias("genres"), F.size(empty_if_null("genres")).alias("genre_count")
    )


MOVIE_GENRE_LISTS_SQL = """
WITH a AS (SELECT movie_id, list_sort(list(DISTINCT genre)) AS genres FROM genre WHERE genre IS NOT NULL GROUP BY movie_id)
SELECT m.id, COALESCE(a.genres, []::VARCHAR[]) AS genres, CAST(len(COALESCE(a.genres, []::VARCHAR[])) AS INT) AS genre_count
FROM movies m LEFT JOIN a ON m.id = a.movie_id
"""


@analysis
def genre_count_distribution(catalog):
    """Number of films by how many distinct genre labels each has (0 included)."""
    per_film = (
        catalog.genre.filter(F.col("genre").isNotNull())
        .select(F.col("movie_id").alias("id"), "genre")
        .distinct()
        .groupBy("id")
        .agg(F.count(F.lit(1)).cast("int").alias("_n"))
    )
    films = catalog.movies.select("id").join(per_film, "id", "left")
    return films.groupBy(F.coalesce("_n", F.lit(0)).alias("genre_count")).agg(
        F.count(F.lit(1)).alias("movie_count")
    )


GENRE_COUNT_DISTRIBUTION_SQL = """
WITH a AS (SELECT movie_id, COUNT(DISTINCT genre) AS n FROM genre WHERE genre IS NOT NULL GROUP BY movie_id)
SELECT CAST(COALESCE(a.n, 0) AS INT) AS genre_count, CAST(COUNT(*) AS BIGINT) AS movie_count
FROM movies m LEFT JOIN a ON m.id = a.movie_id GROUP BY 1
"""


@analysis
def genre_pair_cooccurrence(catalog):
    """Pairs of labels found on the same film, with the number of such films."""
    labels = catalog.genre.filter(F.col("genre").isNotNull()).select("movie_id", "genre")
    return shared_group_pairs(
        labels.withColumnRenamed("genre", "genre_a"),
        labels.withColumnRenamed("genre", "genre_b"),
        "movie_id",
        "genre_a",
        "genre_b",
        "movie_count",
        ordered=True,
    )


GENRE_PAIR_COOCCURRENCE_SQL = """
WITH l AS (SELECT DISTINCT movie_id, genre FROM genre WHERE genre IS NOT NULL)
SELECT a.genre AS genre_a, b.genre AS genre_b, CAST(COUNT(*) AS BIGINT) AS movie_count
FROM l a JOIN l b ON a.movie_id = b.movie_id AND a.genre < b.genre GROUP BY 1, 2
"""


@analysis
def genre_crossover_hits(catalog, above: float = 8, scale: int = 4):
    """Pairs of labels on the same films: films, rated films, hits and hit rate, beside each label's own hit rate.

    Judges whether blending two kinds of film pays off: compare the pair's
    hit rate with the rates of its two labels over all their films.  Labels
    are distinct non-null (film, label) pairs; each film counts once per pair
    of its labels (``genre_a < genre_b`` in exact text order).  Hit rates are
    hits over rated films, rounded half up to ``scale`` places.  The film's
    rating travels with the label pairs of the salted pair operator, so no
    join at pair grain is needed; per-label rates join after aggregation, one
    row per label.
    """
    labels = catalog.genre.filter(F.col("genre").isNotNull()).select("movie_id", "genre")
    r = catalog.ratings.select("movie_id", F.lit(True).alias("_rated"), "avg_rating")
    tasks = tasks_for(labels, r)
    rated_labels = labels.repartition(tasks, "movie_id").distinct().join(r.repartition(tasks, "movie_id"), "movie_id", "left")
    hit = F.col("avg_rating") > above
    pairs = shared_group_pairs(
        rated_labels.withColumnRenamed("genre", "genre_a"),
        labels.withColumnRenamed("genre", "genre_b"),
        "movie_id",
        "genre_a",
        "genre_b",
        "movie_count",
        ordered=True,
        left_cols=("_rated", "avg_rating"),
        aggs=(F.count("_rated").alias("rated_count"), F.count_if(hit).cast("long").alias("hit_count")),
    )
    single = rated_labels.groupBy("genre").agg(
        ratio_half_up(F.count_if(hit), F.count("_rated"), scale).alias("_rate")
    )
    rate_a = single.select(F.col("genre").alias("genre_a"), F.col("_rate").alias("genre_a_hit_rate"))
    rate_b = single.select(F.col("genre").alias("genre_b"), F.col("_rate").alias("genre_b_hit_rate"))
    return (
        pairs.join(rate_a, "genre_a", "inner")
        .join(rate_b, "genre_b", "inner")
        .select(
            "genre_a",
            "genre_b",
            "movie_count",
            "rated_count",
            "hit_count",
            ratio_half_up("hit_count", "rated_count", scale).alias("hit_rate"),
            "genre_a_hit_rate",
            "genre_b_hit_rate",
        )
    )


GENRE_CROSSOVER_HITS_SQL = f"""
WITH p AS (SELECT DISTINCT movie_id, genre FROM genre WHERE genre IS NOT NULL),
s AS (
  SELECT p.genre, COUNT(r.movie_id) AS rc, COUNT(*) FILTER (WHERE r.avg_rating > 8) AS hc
  FROM p LEFT JOIN ratings r ON p.movie_id = r.movie_id GROUP BY 1),
x AS (
  SELECT a.genre AS genre_a, b.genre AS genre_b, COUNT(*) AS n, COUNT(r.movie_id) AS rc,
         COUNT(*) FILTER (WHERE r.avg_rating > 8) AS hc
  FROM p a JOIN p b ON a.movie_id = b.movie_id AND a.genre < b.genre
  LEFT JOIN ratings r ON a.movie_id = r.movie_id GROUP BY 1, 2)
SELECT x.genre_a, x.genre_b, CAST(x.n AS BIGINT) AS movie_count, CAST(x.rc AS BIGINT) AS rated_count,
       CAST(x.hc AS BIGINT) AS hit_count, {ratio_sql('x.hc', 'x.rc', 4)} AS hit_rate,
       {ratio_sql('sa.hc', 'sa.rc', 4)} AS genre_a_hit_rate, {ratio_sql('sb.hc', 'sb.rc', 4)} AS genre_b_hit_rate
FROM x JOIN s sa ON x.genre_a = sa.genre JOIN s sb ON x.genre_b = sb.genre
"""


@analysis
def genre_share_trend(catalog, scale: int = 4):
    """Per label and stored year: films, the year's films, the label's share and its change.

    Shows which kinds of film are gaining ground.  Genre rows are reduced to
    distinct (film, label) pairs; the year's films are all films stored with
    that year, labelled or not; films without a year are left out.  The share
    is rounded half up to ``scale`` places, and ``share_change`` is the
    difference from the label's share in its previous stored year (null for
    its first year).  The window runs over the aggregated rows, one per year
    of a label, so no partition grows with the number of films.
    """
    pairs = catalog.genre.select(F.col("movie_id").alias("id"), "genre").distinct()
    m = catalog.movies.filter(F.col("year").isNotNull()).select("id", "year")
    per_label = pairs.join(m, "id", "inner").groupBy("genre", "year").agg(F.count(F.lit(1)).alias("movie_count"))
    per_year = m.groupBy("year").agg(F.count(F.lit(1)).alias("year_movie_count"))
    shares = per_label.join(per_year, "year", "inner").withColumn(
        "_units", ratio_half_up_units("movie_count", "year_movie_count", scale)
    )
    unit = F.lit(float(10**scale))
    previous = F.lag("_units").over(Window.partitionBy("genre").orderBy("year"))
    return shares.select(
        "genre",
        "year",
        "movie_count",
        "year_movie_count",
        (F.col("_units") / unit).alias("share"),
        ((F.col("_units") - previous) / unit).alias("share_change"),
    )


GENRE_SHARE_TREND_SQL = """
WITH p AS (SELECT DISTINCT movie_id, genre FROM genre),
m AS (SELECT id, year FROM movies WHERE year IS NOT NULL),
l AS (SELECT p.genre, m.year, COUNT(*) AS movie_count FROM p JOIN m ON p.movie_id = m.id GROUP BY 1, 2),
y AS (SELECT year, COUNT(*) AS year_movie_count FROM m GROUP BY 1),
s AS (
  SELECT l.genre, l.year, l.movie_count, y.year_movie_count,
         (2 * l.movie_count * 10000 + y.year_movie_count) // (2 * y.year_movie_count) AS u
  FROM l JOIN y ON l.year = y.year)
SELECT genre, year, CAST(movie_count AS BIGINT) AS movie_count, CAST(year_movie_count AS BIGINT) AS year_movie_count,
       CAST(u AS DOUBLE) / 10000 AS share,
       CAST(u - LAG(u) OVER (PARTITION BY genre ORDER BY year) AS DOUBLE) / 10000 AS share_change
FROM s
"""


@analysis
def genre_duration_quantiles(catalog, accuracy: int = 10000):
    """Approximate median and 90th percentile of duration per label.

    ``percentile_approx`` keeps a mergeable sketch per label, so a label with
    a third of all rows is summarised per task and never sorted in one place.
    Its rank error is at most ``1 / accuracy`` of the group size.
    """
    d = _genre_durations(catalog).filter(F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return (
        d.groupBy("genre")
        .agg(F.count(F.lit(1)).alias("movie_count"), q.alias("_q"))
        .select(
            "genre",
            "movie_count",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
        )
    )


@analysis
def distinct_cast_per_genre_approx(catalog, lg_config_k: int = 16):
    """Approximate distinct cast members per label, exact count of credited films.

    Each film's cast is first folded into one HyperLogLog sketch (credits
    grouped by film, combined partially per task), so the join with the
    labels moves one row per film and label instead of one per credit and
    label.  Per label the film sketches are unioned; a union loses nothing,
    so the estimate is as good as one sketch over all the label's credits,
    with a relative standard error of about ``1.04 / sqrt(2 ** lg_config_k)``
    (0.4% at the default).  Films without a credit drop out of the inner
    join, so ``movie_count`` counts exactly the credited films of the label.
    """
    cast = catalog.role_mapping.groupBy("movie_id").agg(
        F.hll_sketch_agg("name_id", lg_config_k).alias("_cast")
    )
    labels = catalog.genre.select("movie_id", "genre").distinct()
    return (
        labels.join(cast, "movie_id", "inner")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.hll_sketch_estimate(F.hll_union_agg("_cast")).cast("long").alias("cast_count"),
        )
    )


@analysis
def cast_size_effect(catalog, edges=(1, 3, 6, 11), above: float = 8, scale: int = 4):
    """Per genre label and band of cast size: films, rated films, hits, hit rate, votes and weighted rating.

    Shows whether ensemble casts pay off within a kind of film.  A film's cast
    size is its number of distinct credited cast members (any category);
    films without credits fall in the band 'none'.  Bands come from ascending
    ``edges`` (by default none, 1-2, 3-5, 6-10, 11 and more).  Cast sizes are
    counted per film first, so the joins run at film grain, and genre rows are
    reduced to distinct (film, label) pairs.
    """
    sizes = (
        catalog.role_mapping.select("movie_id", "name_id")
        .distinct()
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("_cast"))
        .withColumnRenamed("movie_id", "id")
    )
    labels = catalog.genre.select(F.col("movie_id").alias("id"), "genre").distinct()
    films = rated_films(catalog).join(sizes, "id", "left").join(labels, "id", "inner")
    band = size_band(F.coalesce(F.col("_cast"), F.lit(0)), edges)
    return (
        films.groupBy("genre", band.alias("cast_band"))
        .agg(*performance_aggs(above))
        .select("genre", "cast_band", *performance_cols(scale))
    )


CAST_SIZE_EFFECT_SQL = f"""
WITH c AS (SELECT movie_id, COUNT(DISTINCT name_id) AS n FROM role_mapping GROUP BY 1),
p AS (SELECT DISTINCT movie_id, genre FROM genre),
b AS (
  SELECT m.id, CASE WHEN COALESCE(c.n, 0) < 1 THEN 'none' WHEN c.n < 3 THEN '1-2' WHEN c.n < 6 THEN '3-5'
                    WHEN c.n < 11 THEN '6-10' ELSE '11 and more' END AS cast_band
  FROM movies m LEFT JOIN c ON m.id = c.movie_id)
SELECT p.genre, b.cast_band, {PERFORMANCE}
FROM b JOIN p ON b.id = p.movie_id JOIN movies m ON m.id = b.id LEFT JOIN ratings r ON m.id = r.movie_id
GROUP BY 1, 2
"""

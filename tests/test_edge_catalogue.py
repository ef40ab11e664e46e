"""A six-film catalogue with hand-worked answers that pin the unusual semantics."""

import datetime
from decimal import Decimal

import pytest

from reelframe import schema as S
from reelframe.plans import crew, genres, market, network, profiling, ratings, releases
from reelframe.sources.catalog import Catalog

D = datetime.date

# Made-up films for the test.
MOVIES = [
    ("m1", "The River", 2017, D(2017, 3, 5), 100, "India, USA", "$ 900", "Hindi, English", "Alpha"),
    ("m2", "Theory", 2017, D(2017, 3, 20), 121, "USA", "$ 10000", "English", "Alpha"),
    ("m3", "the Echo", 2017, D(2017, 4, 1), 90, "India", "INR 500", "Hindi", "Beta"),
    ("m4", "Night", 2019, D(2019, 1, 10), None, "India, USA", None, "Hindi, Tamil", "Beta"),
    ("m5", "The River", 2019, D(2019, 1, 10), 110, None, "$ 70", None, None),
    ("m6", "Unrated", 2018, D(2018, 12, 31), 95, "France", None, "French, English", "Gamma"),
]
RATINGS = [
    ("m1", Decimal("8.2"), 1000, 8),
    ("m2", Decimal("8.3"), 1001, 9),
    ("m3", Decimal("8.3"), 1000, 7),
    ("m4", Decimal("8.0"), 0, 8),
    ("m5", Decimal("8.2"), 5000, 9),
]
GENRE = [
    ("m1", "Drama"), ("m1", "Thriller"), ("m2", "Drama"), ("m3", "Comedy"), ("m3", "Drama"),
    ("m4", "Thriller"), ("m5", "Drama"), ("m6", "Comedy"),
]
PEOPLE = [("p1", "Ash"), ("p2", "Ash"), ("p3", "Kai"), ("p4", "Rue"), ("p5", None)]
ROLES = [("m1", "p1", "actor"), ("m3", "p1", "actor"), ("m4", "p2", "actor"), ("m1", "p3", "actress"),
         ("m3", "p3", "actress")]
DIRECTORS = [("m1", "p4"), ("m2", "p4"), ("m3", "p4"), ("m6", "p9")]


@pytest.fixture(scope="module")
def cat(spark):
    data = {
        "movies": MOVIES, "ratings": RATINGS, "genre": GENRE, "people": PEOPLE,
        "role_mapping": ROLES, "director_mapping": DIRECTORS,
    }
    return Catalog.from_tables({t: spark.createDataFrame(rows, S.SCHEMAS[t]) for t, rows in data.items()})


def tuples(df):
    return [tuple(r) for r in df.collect()]


def test_releases_by_month_sorts_month_names(cat):
    assert tuples(releases.releases_by_month(cat)) == [
        (2017, "April", 1), (2017, "March", 2), (2018, "December", 1), (2019, "January", 2)
    ]


def test_country_release_count_counts_coproductions_once(cat):
    assert tuples(releases.country_release_count(cat)) == [(1,)]
    assert tuples(releases.country_release_count(cat, year=2018)) == []


def test_single_genre_count(cat):
    assert tuples(genres.single_genre_count(cat)) == [(4,)]


def test_genre_avg_duration_ignores_null(cat):
    assert tuples(genres.genre_avg_duration(cat)) == [("Drama", 105.25), ("Thriller", 100.0), ("Comedy", 92.5)]


def test_genre_rank_before_filter(cat):
    assert tuples(genres.genre_rank(cat)) == [("Thriller", 2, 2)]


def test_top_genre(cat):
    assert tuples(genres.top_genre(cat)) == [("Drama", 4, 1)]


def test_top_rated_movies_tie_break_and_unrated_last(cat):
    got = tuples(ratings.top_rated_movies(cat))
    assert [t for t, _, _ in got] == ["Theory", "the Echo", "The River", "The River", "Night", "Unrated"]
    assert [r for _, _, r in got] == [1, 2, 3, 4, 5, 6]
    assert got[-1][1] is None


def test_top_hit_studio(cat):
    assert tuples(ratings.top_hit_studio(cat)) == [("Alpha", 2)]


def test_genre_releases_in_month_needs_more_than_1000_votes(cat):
    assert tuples(ratings.genre_releases_in_month(cat)) == [("Drama", 1)]


def test_prefix_hits_merge_titles(cat):
    got = set(tuples(ratings.prefix_hits(cat)))
    assert got == {("Theory", 8.3, "Drama"), ("the Echo", 8.3, "Comedy,Drama"),
                   ("The River", 8.2, "Drama,Drama,Thriller")}


def test_first_word_hits_whole_word_only(cat):
    assert [r[0] for r in tuples(ratings.first_word_hits(cat))] == ["m3", "m1", "m5"]


def test_top_actors_by_median_merges_namesakes(cat):
    assert tuples(crew.top_actors_by_median(cat)) == [("Ash", 2)]


def test_top_studios_by_votes_null_company_competes(cat):
    assert tuples(ratings.top_studios_by_votes(cat)) == [(None, 5000, 1), ("Alpha", 2001, 2), ("Beta", 1000, 3)]


def test_actor_ranking_rounds_half_up_and_keeps_namesakes_apart(cat):
    got = sorted(tuples(crew.actor_ranking(cat)), key=lambda r: r[4])
    assert got == [("Ash", 2000, 8.3, 2, 1), ("Ash", 0, None, 1, 2)]


def test_top_actresses(cat):
    assert tuples(crew.top_actresses(cat)) == [("Kai", 2000, 8.3, 2, 1)]


def test_rating_categories_eight_is_not_a_superhit(cat):
    got = {r[0]: r[4] for r in tuples(ratings.rating_categories(cat))}
    assert got == {"m1": "SuperHit", "m4": "Hit"}


def test_genre_duration_running_mean_of_means(cat):
    assert tuples(genres.genre_duration_running(cat)) == [
        ("Comedy", 92.5, 92.5, 92.5), ("Drama", 105.25, 197.75, 98.88), ("Thriller", 100.0, 297.75, 99.25)
    ]


def test_top_grossing_by_genre_year_sorts_income_as_text(cat):
    drama_2017 = [r[2] for r in tuples(market.top_grossing_by_genre_year(cat)) if r[0] == "Drama" and r[1] == 2017]
    assert drama_2017 == ["the Echo", "The River", "Theory"]


def test_top_multilingual_studios_zero_versus_null(cat):
    assert tuples(ratings.top_multilingual_studios(cat)) == [("Alpha", 1), ("Beta", 0)]
    assert tuples(ratings.top_multilingual_studios(cat, n=3))[-1] == ("Gamma", None)


def test_director_profiles_gap_rounding_and_orphans(cat):
    got = tuples(crew.director_profiles(cat))
    assert got == [
        ("p4", "Rue", 3, 3001, 8.3, 14, 8.3, 8.2, 311),
        ("p9", None, 1, None, None, None, None, None, 95),
    ]


def test_market_genre_summary_zero_votes_count_without_weight(cat):
    assert tuples(market.market_genre_summary(cat)) == [
        ("Drama", 2, 2000, 8.3), ("Comedy", 1, 1000, 8.3), ("Thriller", 2, 1000, 8.2)
    ]


def test_market_multilingual_hits_one_row_per_film(cat):
    assert tuples(market.market_multilingual_hits(cat)) == [
        ("Alpha", "The River", "Drama,Thriller", "Hindi, English", 8.2, "$ 900")
    ]


def test_top_grossing_by_year_parses_dollars(cat):
    got = {(r[0], r[1]): r[4] for r in tuples(market.top_grossing_by_year(cat))}
    assert got == {(2017, "m2"): 1, (2017, "m1"): 2, (2019, "m5"): 1}


def test_release_trend_totals_equal_details(cat):
    got = tuples(releases.release_trend(cat))
    totals = {y: n for y, m, t, n in got if t}
    for year, total in totals.items():
        assert sum(n for y, m, t, n in got if y == year and not t) == total
    assert totals == {2017: 3, 2018: 1, 2019: 2}


def test_relationship_profile_orphans(cat):
    got = {r[0]: r[1:] for r in tuples(profiling.relationship_profile(cat))}
    assert got["director_mapping.name_id -> people.id"] == (4, 2, 1, 3)
    assert got["ratings.movie_id -> movies.id"] == (5, 5, 0, 1)


def test_content_shortlist_has_six_dimensions(cat):
    got = tuples(market.content_shortlist(cat))
    dims = {r[0] for r in got}
    assert dims == {"genre", "director", "actor", "actress", "film", "studio"}
    assert [r for r in got if r[0] == "film"] == [("film", 1, "The River", 900.0)]
    assert [r for r in got if r[0] == "genre"][0] == ("genre", 1, "Drama", 2000.0)


def test_studio_genre_share_counts_unknown_studios_in_totals_only(cat):
    got = tuples(ratings.studio_genre_share(cat).orderBy("production_company", "genre", "year"))
    assert got == [
        ("Alpha", "Drama", 2017, 2, 3, 0.6667, 2001, 3001, 0.6668),
        ("Alpha", "Thriller", 2017, 1, 1, 1.0, 1000, 1000, 1.0),
        ("Beta", "Comedy", 2017, 1, 1, 1.0, 1000, 1000, 1.0),
        ("Beta", "Drama", 2017, 1, 3, 0.3333, 1000, 3001, 0.3332),
        ("Beta", "Thriller", 2019, 1, 1, 1.0, 0, 0, None),
        ("Gamma", "Comedy", 2018, 1, 1, 1.0, 0, 0, None),
    ]


def test_studio_genre_share_unknown_studio_shares_a_label_year(spark, cat):
    extra = spark.createDataFrame([("m7", "Late", 2019, None, 80, "USA", None, "English", "Delta")], S.MOVIES)
    more = Catalog.from_tables(
        {
            **dict(cat.items()),
            "movies": cat.movies.unionByName(extra),
            "genre": cat.genre.unionByName(spark.createDataFrame([("m7", "Drama")], S.GENRE)),
        }
    )
    got = tuples(ratings.studio_genre_share(more).filter("genre = 'Drama' AND year = 2019"))
    assert got == [("Delta", "Drama", 2019, 1, 2, 0.5, 0, 5000, 0.0)]


def test_rating_vote_correlation(cat):
    import math
    import statistics

    got = {r[0]: r[1:] for r in tuples(ratings.rating_vote_correlation(cat))}
    drama = statistics.correlation(
        [8.2, 8.3, 8.3, 8.2], [math.log(1001), math.log(1002), math.log(1001), math.log(5001)]
    )
    assert got["Drama"][0] == 4
    assert got["Drama"][1] == pytest.approx(drama, abs=1e-12)
    assert got["Thriller"][0] == 2
    assert got["Thriller"][1] == pytest.approx(1.0, abs=1e-12)
    assert got["Comedy"] == (1, None)


def test_director_genre_specialisation(cat):
    got = tuples(crew.director_genre_specialisation(cat).orderBy("name_id"))
    assert got == [
        ("p4", "Rue", 3, 3, "Drama", 3, 1.0),
        ("p9", None, 1, 1, "Comedy", 1, 1.0),
    ]
    assert tuples(crew.director_genre_specialisation(cat, min_movies=2).select("name_id")) == [("p4",)]


def test_language_market_summary(cat):
    got = tuples(market.language_market_summary(cat).orderBy("language"))
    assert got == [
        ("English", 3, 2, 2, 1.0, 2001, 8.3),
        ("French", 1, 0, 0, None, None, None),
        ("Hindi", 3, 3, 2, 0.6667, 2000, 8.3),
        ("Tamil", 1, 1, 0, 0.0, 0, None),
    ]


def test_release_month_performance(cat):
    got = tuples(market.release_month_performance(cat).orderBy("month"))
    assert got == [
        (1, 2, 2, 1, 0.5, 5000, 8.2),
        (3, 2, 2, 2, 1.0, 2001, 8.3),
        (4, 1, 1, 1, 1.0, 1000, 8.3),
        (12, 1, 0, 0, None, None, None),
    ]


def test_country_genre_summary_counts_coproductions_per_country(cat):
    got = tuples(market.country_genre_summary(cat).orderBy("country", "genre"))
    assert got == [
        ("France", "Comedy", 1, 0, None, None),
        ("India", "Comedy", 1, 1, 1000, 8.3),
        ("India", "Drama", 2, 2, 2000, 8.3),
        ("India", "Thriller", 2, 2, 1000, 8.2),
        ("USA", "Drama", 2, 2, 2001, 8.3),
        ("USA", "Thriller", 2, 2, 1000, 8.2),
    ]


def test_duration_band_performance(cat):
    got = tuples(market.duration_band_performance(cat).orderBy("duration_band"))
    assert got == [
        ("120-149", 121, 121, 1, 1, 1, 1.0, 1001, 8.3),
        ("90-119", 90, 110, 4, 3, 3, 1.0, 7000, 8.2),
        ("unknown", None, None, 1, 1, 0, 0.0, 0, None),
    ]


def test_talent_hit_rate(cat):
    got = tuples(crew.talent_hit_rate(cat, min_movies=1).orderBy("name_id", "role"))
    assert got == [
        ("p1", "Ash", "actor", 2, 2, 2, 1.0, 2000, 8.3),
        ("p2", "Ash", "actor", 1, 1, 0, 0.0, 0, None),
        ("p3", "Kai", "actress", 2, 2, 2, 1.0, 2000, 8.3),
        ("p4", "Rue", "director", 3, 3, 3, 1.0, 3001, 8.3),
        ("p9", None, "director", 1, 0, 0, None, None, None),
    ]
    assert tuples(crew.talent_hit_rate(cat, min_movies=3).select("name_id")) == [("p4",)]


def test_genre_share_trend_changes_from_previous_stored_year(cat):
    got = tuples(genres.genre_share_trend(cat).orderBy("genre", "year"))
    assert got == [
        ("Comedy", 2017, 1, 3, 0.3333, None),
        ("Comedy", 2018, 1, 1, 1.0, 0.6667),
        ("Drama", 2017, 3, 3, 1.0, None),
        ("Drama", 2019, 1, 2, 0.5, -0.5),
        ("Thriller", 2017, 1, 3, 0.3333, None),
        ("Thriller", 2019, 1, 2, 0.5, 0.1667),
    ]


def test_studio_rating_spread(cat):
    got = tuples(ratings.studio_rating_spread(cat).orderBy("production_company"))
    assert [r[:3] + r[4:] for r in got] == [("Alpha", 2, 8.25, 8.2, 8.3, 0), ("Beta", 2, 8.15, 8.0, 8.3, 0)]
    assert got[0][3] == pytest.approx(0.05, abs=1e-12)
    assert got[1][3] == pytest.approx(0.15, abs=1e-12)
    assert tuples(ratings.studio_rating_spread(cat, min_movies=3)) == []


def test_genre_language_lift(cat):
    got = tuples(market.genre_language_lift(cat).orderBy("language", "genre"))
    assert got == [
        ("English", "Drama", 2, 2, 1.0, 1.0, 1.0),
        ("English", "Thriller", 1, 1, 1.0, 1.0, 1.0),
        ("Hindi", "Comedy", 1, 1, 1.0, 0.6667, 1.5),
        ("Hindi", "Drama", 2, 2, 1.0, 0.6667, 1.5),
        ("Hindi", "Thriller", 2, 1, 0.5, 0.6667, 0.75),
        ("Tamil", "Thriller", 1, 0, 0.0, 0.0, None),
    ]


def test_proven_creative_teams(cat):
    got = tuples(network.proven_creative_teams(cat, min_films=2).orderBy("actor_id"))
    assert got == [
        ("p4", "Rue", "p1", "Ash", 2, 2, 2000, 8.3),
        ("p4", "Rue", "p3", "Kai", 2, 2, 2000, 8.3),
    ]
    assert tuples(network.proven_creative_teams(cat)) == []


def test_studio_talent_loyalty(cat):
    got = tuples(crew.studio_talent_loyalty(cat).orderBy("production_company"))
    assert got == [("Alpha", 2, 3, 1, 0.5), ("Beta", 2, 4, 0, 0.0), ("Gamma", 1, 1, 0, 0.0)]


def test_studio_talent_loyalty_same_day_is_not_earlier(spark, cat):
    extra = spark.createDataFrame(
        [("m7", "Twin", 2017, datetime.date(2017, 3, 5), 90, "USA", None, "English", "Alpha")], S.MOVIES
    )
    more = Catalog.from_tables(
        {
            **dict(cat.items()),
            "movies": cat.movies.unionByName(extra),
            "role_mapping": cat.role_mapping.unionByName(spark.createDataFrame([("m7", "p1", "actor")], S.ROLE_MAPPING)),
        }
    )
    got = tuples(crew.studio_talent_loyalty(more).filter("production_company = 'Alpha'"))
    assert got == [("Alpha", 3, 3, 1, 0.3333)]


def test_release_window_competition_weeks_start_on_monday(cat):
    got = tuples(releases.release_window_competition(cat).orderBy("week_start"))
    assert got == [
        (D(2017, 2, 27), 1, 1, 1000, 1),
        (D(2017, 3, 20), 1, 1, 1001, 2),
        (D(2017, 3, 27), 1, 1, 1000, 2),
        (D(2018, 12, 31), 1, 0, None, 3),
        (D(2019, 1, 7), 2, 2, 5000, 3),
    ]


def test_market_entry_benchmarks(cat):
    got = tuples(market.market_entry_benchmarks(cat).orderBy("country", "year"))
    assert got == [
        ("France", 2018, 1, 1, None, 0, None),
        ("India", 2017, 2, 2, 1.0, 0, None),
        ("India", 2019, 0, 0, None, 1, 0.0),
        ("USA", 2017, 1, 2, 1.0, 0, None),
        ("USA", 2019, 1, 1, 0.0, 0, None),
    ]


def test_sequel_performance(spark, cat):
    # Made-up follow-up films for the test.
    extra = spark.createDataFrame(
        [
            ("m7", "The River 2", 2018, D(2018, 5, 1), 100, "India", None, "Hindi", "Alpha"),
            ("m8", "The River: Rapids", 2019, D(2019, 2, 1), 100, "India", None, "Hindi", "Alpha"),
            ("m9", "THE RIVER II", 2019, D(2019, 6, 1), 100, "India", None, "Hindi", "Beta"),
        ],
        S.MOVIES,
    )
    more = Catalog.from_tables(
        {
            **dict(cat.items()),
            "movies": cat.movies.unionByName(extra),
            "ratings": cat.ratings.unionByName(
                spark.createDataFrame([("m7", Decimal("9.0"), 10, 9), ("m9", Decimal("7.0"), 5, 7)], S.RATINGS)
            ),
        }
    )
    got = tuples(ratings.sequel_performance(more))
    assert got == [("Alpha", "the river", "m1", "The River", 8.2, 1000, 2, 1, 9.0, 1)]


def test_cast_size_effect(cat):
    got = tuples(genres.cast_size_effect(cat).orderBy("genre", "cast_band"))
    assert got == [
        ("Comedy", "1-2", 1, 1, 1, 1.0, 1000, 8.3),
        ("Comedy", "none", 1, 0, 0, None, None, None),
        ("Drama", "1-2", 2, 2, 2, 1.0, 2000, 8.3),
        ("Drama", "none", 2, 2, 2, 1.0, 6001, 8.2),
        ("Thriller", "1-2", 2, 2, 1, 0.5, 1000, 8.2),
    ]


def test_director_debut_outcomes(cat):
    got = tuples(crew.director_debut_outcomes(cat).orderBy("year"))
    assert got == [
        (2017, 1, 1.0, 1000, 2, 1.0, 2001),
        (2018, 1, None, None, 0, None, None),
    ]


def test_genre_crossover_hits(cat):
    got = tuples(genres.genre_crossover_hits(cat).orderBy("genre_a", "genre_b"))
    assert got == [
        ("Comedy", "Drama", 1, 1, 1, 1.0, 1.0, 1.0),
        ("Drama", "Thriller", 1, 1, 1, 1.0, 1.0, 0.5),
    ]

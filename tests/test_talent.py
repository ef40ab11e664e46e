"""Past ratings against later ones: repeated and missing values, and how credits meet their films."""

import re
from decimal import Decimal

from reelframe import schema as S
from reelframe.plans.talent import past_rating_backtest
from reelframe.sources.catalog import Catalog


def test_backtest_of_a_hand_made_catalogue(spark):
    # Made-up rows for the test: film b comes twice, d has no year, e is not rated, x is no film.
    films = [("a", 2000, "S"), ("b", 2001, "S"), ("b", 2001, "S"), ("c", 2001, None), ("d", None, "S"), ("e", 2001, "S")]
    rows = {
        "movies": [(id_, None, year, None, None, None, None, None, company) for id_, year, company in films],
        "ratings": [("a", Decimal("9.0"), 10, 9), ("b", Decimal("6.0"), 10, 6), ("c", Decimal("8.5"), None, 8), ("d", Decimal("1.0"), 99, 1), ("e", None, 5, 1)],
        "genre": [("b", "Drama"), ("b", "Drama"), ("a", "p")],
        "people": [],
        "director_mapping": [("a", "p"), ("a", "p"), ("b", "p"), ("c", "p"), ("d", "p"), ("e", "p")],
        "role_mapping": [("a", "p", "actor"), ("a", "p", None), ("x", "p", "actor")],
    }
    catalog = Catalog.from_tables({table: spark.createDataFrame(rows[table], S.SCHEMAS[table]) for table in S.TABLES})
    got = {tuple(row)[:5]: round(row.mean_rating, 4) for row in past_rating_backtest(catalog).collect()}
    assert got == {
        ("director", 2000, "None", 1, 1): 9.0,
        ("director", 2001, "SuperHit", 3, 1): 6.8333,
        ("cast", 2000, "None", 1, 1): 9.0,
        ("genre", 2000, "None", 1, 1): 9.0,
        ("genre", 2001, "None", 2, 0): 6.0,
        ("studio", 2000, "None", 1, 1): 9.0,
        ("studio", 2001, "SuperHit", 2, 0): 6.0,
    }
    empty = Catalog.from_tables({table: df.limit(0) for table, df in catalog.items()})
    assert past_rating_backtest(empty).isEmpty()


def test_backtest_deals_credits_out_by_film_once(spark, sf001):
    plan = past_rating_backtest(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*), \d+\)", plan)
    assert not [k for k in keys if "movie_id" in k and "," in k], keys


def test_backtest_sums_each_past_once(spark, sf001):
    plan = past_rating_backtest(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("windowspecdefinition") == 2

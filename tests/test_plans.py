"""Physical plans: no Python evaluation, no Cartesian products, bounded global windows, pushed filters."""

import json

import pytest

from reelframe.plans import crew, ratings, releases
from reelframe.sources.catalog import Catalog
from tests.oracle import reference_pairs

PAIRS = reference_pairs()

FORBIDDEN = {
    "CartesianProductExec",
    "BroadcastNestedLoopJoinExec",
    "BatchEvalPythonExec",
    "ArrowEvalPythonExec",
    "FlatMapGroupsInPandasExec",
    "MapInPandasExec",
}

# Analyses whose unpartitioned windows run over bounded inputs: k rows after a top-k
# cut, one row per genre label, the distinct rounded ratings, or one row per range of ordered rows.
BOUNDED_GLOBAL_WINDOWS = {
    "top_genre",
    "top_rated_movies",
    "top_studios_by_votes",
    "top_actresses",
    "top_genre_actresses",
    "top_superhit_actresses",
    "genre_rank",
    "genre_duration_running",
    "genre_duration_moving",
    "actor_ranking",
    "market_concentration",
}


def _nodes(df):
    return json.loads(df._jdf.queryExecution().executedPlan().toJSON())


@pytest.fixture(scope="module")
def catalog(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield Catalog.load(spark, sf001)
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_plan_shape(catalog, name, fn, sql):
    nodes = _nodes(fn(catalog))
    classes = {n["class"].split(".")[-1] for n in nodes}
    assert not classes & FORBIDDEN
    for n in nodes:
        if n["class"].endswith("WindowExec") and not n.get("partitionSpec"):
            assert name in BOUNDED_GLOBAL_WINDOWS, f"{name} has an unpartitioned window"


def _scan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(catalog):
    plan = _scan_text(ratings.genre_releases_in_month(catalog))
    assert "PushedFilters: [IsNotNull(year), IsNotNull(date_published), IsNotNull(country), EqualTo(year,2017)" in plan
    assert "GreaterThan(total_votes,1000)" in plan
    plan = _scan_text(releases.country_release_count(catalog))
    assert "EqualTo(year,2019)" in plan


def test_scans_read_only_needed_columns(catalog):
    plan = _scan_text(ratings.top_hit_studio(catalog))
    assert "ReadSchema: struct<id:string,production_company:string>" in plan
    assert "ReadSchema: struct<movie_id:string,avg_rating:decimal(3,1)>" in plan
    plan = _scan_text(crew.top_actors_by_median(catalog))
    assert "ReadSchema: struct<movie_id:string,name_id:string,category:string>" in plan


def test_rank_filter_becomes_a_group_limit(catalog):
    from reelframe.plans import market

    nodes = _nodes(market.top_grossing_by_genre_year(catalog))
    assert any(n["class"].endswith("WindowGroupLimitExec") for n in nodes)


def test_top_k_avoids_a_full_sort(catalog):
    nodes = _nodes(ratings.top_rated_movies(catalog))
    assert any(n["class"].endswith("TakeOrderedAndProjectExec") for n in nodes)

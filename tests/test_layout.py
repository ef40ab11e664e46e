"""Tables stored in buckets, and connections between tables found from their values."""

import pytest

from reelframe.plans import genres, market, ratings
from reelframe.plans.discovery import references
from reelframe.sources.buckets import bucketed_catalogue, open_buckets
from reelframe.sources.catalog import Catalog
from tests.oracle import spark_rows


@pytest.fixture(scope="module")
def stored(spark, odd, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("buckets"))
    return bucketed_catalogue(spark, odd, out, 4), out


def test_buckets_hold_the_same_rows(spark, odd, stored):
    for (name, df), (_, again) in zip(Catalog.load(spark, odd).items(), open_buckets(spark, stored[1], 4).items()):
        assert df.count() == again.count() and df.exceptAll(again).isEmpty(), name
    with pytest.raises(FileNotFoundError):
        open_buckets(spark, stored[1], 5)


@pytest.mark.parametrize("query", [market.market_genre_summary, genres.genre_avg_duration, ratings.genre_releases_in_month])
def test_joins_by_film_need_no_shuffle(spark, odd, stored, query):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        got, wanted = query(stored[0]), query(Catalog.load(spark, odd))
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (got, wanted)]
        # Everything below the join is indented behind it and follows it.
        below = [plan[plan.index("SortMergeJoin") :].count("Exchange hashpartitioning") for plan in plans]
        assert below[0] == 0 < below[1]
        assert spark_rows(got) == spark_rows(wanted)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_connections_of_hand_made_tables(spark):
    parent = spark.createDataFrame([(i, i % 7, None if i == 3 else i) for i in range(200)], "key long, few long, holes long")
    child = spark.createDataFrame([(0 if i % 3 else i, i if i < 198 else 900 + i, "x", None) for i in range(200)], "a long, b long, c string, d long")
    got = {tuple(r) for r in references({"p": parent, "q": child, "empty": child.limit(0)}).collect()}
    assert got == {
        ("p", "few", "p", "key", 200, 200), ("p", "holes", "p", "key", 199, 199), ("q", "a", "p", "key", 200, 200),
        ("q", "b", "p", "key", 200, 198), ("p", "key", "q", "b", 200, 198), ("p", "few", "q", "b", 200, 200),
        ("q", "a", "q", "b", 200, 199),
    }

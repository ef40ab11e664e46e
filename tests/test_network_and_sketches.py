"""Connected components against union-find; sketches against exact answers."""

import os

import pandas as pd
import pytest

from reelframe.plans.genres import distinct_cast_per_genre_approx, genre_duration_quantiles
from reelframe.plans.network import person_collaboration_components
from reelframe.sources.catalog import Catalog
from tests.conftest import data_root


def _union_find_components(folder):
    d = pd.read_parquet(os.path.join(folder, "director_mapping.parquet"))[["name_id", "movie_id"]]
    r = pd.read_parquet(os.path.join(folder, "role_mapping.parquet"))[["name_id", "movie_id"]]
    credits = pd.concat([d, r]).drop_duplicates()
    parent = {n: n for n in credits["name_id"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, people in credits.groupby("movie_id")["name_id"]:
        people = list(people)
        for p in people[1:]:
            a, b = find(people[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {n: find(n) for n in parent}
    members = {}
    for n, root in roots.items():
        members.setdefault(root, []).append(n)
    smallest = {root: min(ns) for root, ns in members.items()}
    return {n: (smallest[root], len(members[root])) for n, root in roots.items()}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_components_match_union_find(spark, data):
    folder = os.path.join(data_root(), data)
    got = {
        r.name_id: (r.component_id, r.component_size)
        for r in person_collaboration_components(spark, folder).collect()
    }
    assert got == _union_find_components(folder)


def test_components_of_a_small_graph(spark):
    members = spark.createDataFrame(
        [("b", "f1"), ("c", "f1"), ("c", "f2"), ("d", "f2"), ("a", "f3"), ("e", "f4"), ("e", "f4")],
        "name_id string, movie_id string",
    )
    from reelframe.operators.graph import min_label_components

    got = {tuple(r) for r in min_label_components(members, "name_id", "movie_id").collect()}
    assert got == {("b", "b", 3), ("c", "b", 3), ("d", "b", 3), ("a", "a", 1), ("e", "e", 1)}


def test_later_rounds_only_handle_what_is_still_apart(spark, monkeypatch):
    from reelframe.operators import graph

    # A long chain, many groups around one node, and a node alone.
    chain = [(n, f"c{min(n, m)}") for n in range(100, 140) for m in (n - 1, n + 1)]
    hub = [(n, f"h{n}") for n in range(200, 260)] + [(1, f"h{n}") for n in range(200, 260)]
    members = spark.createDataFrame([*chain, *hub, (500, "alone")], "n long, g string")
    rows, cut = {}, graph._cut

    def counted(df, folder, name):
        written = cut(df, folder, name)
        rows[name] = written.count()
        return written

    monkeypatch.setattr(graph, "_cut", counted)
    got = {tuple(r) for r in graph.min_label_components(members, "n", "g").collect()}
    assert got == {(n, 100, 40) for n in range(100, 140)} | {(n, 1, 61) for n in [1, *range(200, 260)]} | {(500, 500, 1)}
    assert rows["links-1"] <= rows["links-0"] / 2 and "links-2" not in rows


@pytest.fixture(scope="module")
def genre_durations(sf001):
    m = pd.read_parquet(os.path.join(sf001, "movies.parquet"))[["id", "duration"]]
    g = pd.read_parquet(os.path.join(sf001, "genre.parquet"))
    return g.merge(m, left_on="movie_id", right_on="id")


def test_quantiles_within_rank_tolerance(spark, sf001, genre_durations):
    out = genre_duration_quantiles(Catalog.load(spark, sf001)).toPandas()
    exact = genre_durations.dropna(subset=["duration"])
    assert len(out) == exact.groupby("genre", dropna=False).ngroups
    for row in out.itertuples():
        values = exact[exact["genre"].isna()] if row.genre is None else exact[exact["genre"] == row.genre]
        values = values["duration"].sort_values().to_numpy()
        n = len(values)
        assert row.movie_count == n
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            lo = (values < got).sum()
            hi = (values <= got).sum()
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_distinct_cast_within_five_percent(spark, data):
    folder = os.path.join(data_root(), data)
    out = distinct_cast_per_genre_approx(Catalog.load(spark, folder)).toPandas()
    g = pd.read_parquet(os.path.join(folder, "genre.parquet"))
    r = pd.read_parquet(os.path.join(folder, "role_mapping.parquet"))
    j = g.merge(r, on="movie_id")
    exact_cast = j.groupby("genre", dropna=False)["name_id"].nunique()
    exact_films = j.groupby("genre", dropna=False)["movie_id"].nunique()
    assert len(out) == len(exact_cast)
    for row in out.itertuples():
        key = row.genre if row.genre is not None else float("nan")
        cast = exact_cast[exact_cast.index.isna()].iloc[0] if row.genre is None else exact_cast[key]
        films = exact_films[exact_films.index.isna()].iloc[0] if row.genre is None else exact_films[key]
        assert row.movie_count == films
        assert abs(row.cast_count - cast) <= 0.05 * cast


def test_salted_pairs_equal_plain_pairs(spark):
    # Made-up memberships for the test: film f1 is large enough to take the salted path.
    from reelframe.operators.pairs import shared_group_pairs

    rows = [("f1", f"p{i:02d}") for i in range(30)] + [("f2", "p01"), ("f2", "p02"), ("f2", "p02"), ("f3", "p05")]
    m = spark.createDataFrame(rows, "g string, x string")
    a, b = m.withColumnRenamed("x", "a"), m.withColumnRenamed("x", "b")
    plain = shared_group_pairs(a, b, "g", "a", "b", "n", ordered=True, hot_pairs=10**9)
    salted = shared_group_pairs(a, b, "g", "a", "b", "n", ordered=True, hot_pairs=100, buckets=4)
    got = sorted(tuple(r) for r in salted.collect())
    assert got == sorted(tuple(r) for r in plain.collect())
    assert len(got) == 30 * 29 // 2
    assert ("p01", "p02", 2) in got


def test_salted_pairs_carry_group_columns(spark):
    # Made-up memberships and scores for the test: group g1 takes the salted path.
    from pyspark.sql import functions as F

    from reelframe.operators.pairs import shared_group_pairs

    lead = spark.createDataFrame(
        [("g1", "d1", 5), ("g1", "d2", 5), ("g2", "d1", 7), ("g2", "d1", 7)], "g string, d string, score int"
    )
    members = spark.createDataFrame([("g1", f"x{i}") for i in range(20)] + [("g2", "x1")], "g string, x string")
    aggs = (F.sum("score").alias("score_sum"),)
    kwargs = dict(left_cols=("score",), aggs=aggs)
    plain = shared_group_pairs(lead, members, "g", "d", "x", "n", hot_pairs=10**9, **kwargs)
    salted = shared_group_pairs(lead, members, "g", "d", "x", "n", hot_pairs=10, buckets=4, **kwargs)
    got = sorted(tuple(r) for r in salted.collect())
    assert got == sorted(tuple(r) for r in plain.collect())
    assert len(got) == 40
    assert ("d1", "x1", 2, 12) in got
    assert ("d2", "x1", 1, 5) in got

"""People's effects on ratings solve their equations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelframe.operators.effects import member_effects
from reelframe.plans.talent import talent_rating_effect
from reelframe.sources.catalog import Catalog


def test_equals_a_dense_solution(spark):
    rng = np.random.default_rng(5)
    # One member belongs to a third of all groups.
    links = {(g, int(m)) for g in range(300) for m in rng.integers(0, 60, rng.integers(1, 7))} | {(g, 99) for g in range(0, 300, 3)}
    value = rng.normal(0, 1, 301)
    members = spark.createDataFrame([*links, *list(links)[:50], (777, 1)], "g long, m long")
    values = spark.createDataFrame([(g, float(v)) for g, v in enumerate(value)], "g long, v double")
    got = {r["m"]: (r["group_count"], r["effect"]) for r in member_effects(members, values, "m", "g", "v", 10.0, 1e-6).collect()}
    names = sorted({m for _, m in links})
    x = np.zeros((301, len(names)))
    for g, m in links:
        x[g, names.index(m)] = 1
    exact = np.linalg.solve(x.T @ x + 10 * np.eye(len(names)), x.T @ value)
    assert sorted(got) == names
    for m, e, n in zip(names, exact, x.sum(axis=0)):
        assert got[m][0] == n and abs(got[m][1] - e) <= 1e-6


def test_without_memberships_there_are_no_effects(spark):
    none = spark.createDataFrame([], "g long, m long, v double")
    assert member_effects(none, none, "m", "g", "v", 10.0).count() == 0


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_what_is_left_unexplained_balances_the_penalty(spark, request, data):
    catalog = Catalog.load(spark, request.getfixturevalue(data))
    got = talent_rating_effect(catalog).toPandas().set_index("name_id")
    credits = catalog.director_mapping.union(catalog.role_mapping.select("movie_id", "name_id")).distinct()
    rated = catalog.ratings.filter("avg_rating IS NOT NULL").select("movie_id", F.col("avg_rating").cast("double"))
    rows = credits.join(rated, "movie_id").toPandas()
    mean = rows.drop_duplicates("movie_id").avg_rating.mean()
    rows["effect"] = rows.name_id.map(got.adjusted_rating) - mean
    rows["left"] = rows.avg_rating - mean - rows.groupby("movie_id").effect.transform("sum")
    people = rows.groupby("name_id").agg(n=("movie_id", "size"), left=("left", "sum"), effect=("effect", "first"))
    assert (got.movie_count == people.n.reindex(got.index)).all() and len(got) == len(people)
    assert (people.left - 10 * people.effect).abs().max() < 6e-3


def test_a_membership_moves_few_bytes_however_many_rounds_there_are(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {f.getName(): f.length() for f in map(files.apply, range(files.size())) if f.getName().endswith(".data")}

    n = 200_000
    rows = spark.range(n).select((F.col("id") / 4).cast("long").alias("g"), F.pmod(F.xxhash64("id"), F.lit(n // 10)).alias("m"))
    values = spark.range(n // 4).select(F.col("id").alias("g"), (F.pmod(F.xxhash64("id"), F.lit(90)) / 10).alias("v"))
    before, limit = shuffled(), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Larger tables are not broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert member_effects(rows, values, "m", "g", "v", 10.0).count() == rows.select("m").distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sum(size for name, size in shuffled().items() if name not in before) < 50 * n

"""The number of tasks follows the number of rows, not the session's settings or how well the rows compress."""

from pyspark.sql import functions as F

from reelframe.operators.pairs import shared_group_pairs
from reelframe.operators.profile import repeat_profile
from reelframe.operators.spread import tasks_for
from reelframe.plans.crew import talent_hit_rate
from reelframe.plans.network import actor_costar_pairs
from reelframe.sources.catalog import Catalog


def _most_tasks(spark, name, run):
    """What ``run`` returns, and the tasks of its widest stage."""
    sc = spark.sparkContext
    sc.setJobGroup(name, name)
    try:
        result = run()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup(name) for stage in tracker.getJobInfo(job).stageIds}
    return result, max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)


def test_small_tables_get_a_task_for_every_core(spark):
    assert tasks_for(spark.range(10)) == spark.sparkContext.defaultParallelism
    assert tasks_for(spark.range(1000), spark.range(1), rows_per_task=10) == 101


def test_pairs_of_many_memberships_are_made_by_many_tasks(spark):
    rows = spark.range(2_000_000).select((F.col("id") / 4).cast("long").alias("g"), (F.col("id") % 4).alias("a"))
    pairs = shared_group_pairs(rows, rows.withColumnRenamed("a", "b"), "g", "a", "b", "n", ordered=True)
    got, tasks = _most_tasks(spark, "pairs", pairs.collect)
    assert {tuple(r) for r in got} == {(a, b, 500_000) for a in range(4) for b in range(a + 1, 4)}
    assert tasks >= 8


def test_repeats_of_many_rows_are_counted_by_many_tasks(spark):
    # Every key has two different rows, one of them twice.
    rows = spark.range(1_999_998).select((F.col("id") / 3).cast("long").alias("k"), F.greatest(F.col("id") % 3, F.lit(1)).alias("v"))
    got, tasks = _most_tasks(spark, "repeats", repeat_profile(rows, ["k"], "t").collect)
    assert [tuple(r) for r in got] == [("t", 1_999_998, 1_333_332, 666_666, 666_666)]
    assert tasks >= 8


def _large_cast(spark):
    """500,000 films, each with the same four actors."""
    person = F.concat(F.lit("p"), (F.col("id") % 4).cast("string"))
    return spark.range(2_000_000).select(
        (F.col("id") / 4).cast("long").cast("string").alias("movie_id"), person.alias("name_id"), F.lit("actor").alias("category")
    )


def test_many_credits_meet_their_ratings_in_many_tasks(spark):
    cast = _large_cast(spark)
    tables = {
        "role_mapping": cast,
        "director_mapping": cast.select("movie_id", "name_id").limit(0),
        "ratings": spark.createDataFrame([("7", 9.0, 10)], "movie_id string, avg_rating double, total_votes int"),
        "people": spark.createDataFrame([("p1", "Ann")], "id string, name string"),
    }
    got, tasks = _most_tasks(spark, "credits", talent_hit_rate(Catalog.from_tables(tables)).collect)
    assert sorted((r["name_id"], r["name"], r["movie_count"], r["hit_count"]) for r in got) == [
        (f"p{i}", "Ann" if i == 1 else None, 500_000, 1) for i in range(4)
    ]
    assert tasks >= 8


def test_large_casts_are_paired_in_many_tasks(spark):
    got, tasks = _most_tasks(spark, "costars", actor_costar_pairs(Catalog.from_tables({"role_mapping": _large_cast(spark)})).collect)
    assert {tuple(r) for r in got} == {(f"p{a}", f"p{b}", 500_000) for a in range(4) for b in range(a + 1, 4)}
    assert tasks >= 8

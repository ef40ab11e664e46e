"""Measures of foreign keys: missing, repeated and unmatched values, and the work it takes."""

from reelframe.operators.profile import key_profile
from reelframe.plans.profiling import relationship_profile


def test_key_profile_of_hand_made_tables(spark):
    # Made-up keys for the test: nulls on both sides, a repeated parent, an orphan and a parent without children.
    child = spark.createDataFrame([("a",), ("a",), ("A",), ("b",), (None,), (None,), (None,)], "ref string")
    parent = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,)], "id string")

    def profile(rows, of):
        (row,) = key_profile(rows, "ref", of, "id", "ref -> id").collect()
        return tuple(row)

    assert profile(child, parent) == ("ref -> id", 7, 3, 4, 2)
    assert profile(child, parent.limit(0)) == ("ref -> id", 7, 3, 7, 2)
    assert profile(child.limit(0), parent) == ("ref -> id", 0, 0, 0, None)
    assert profile(child.filter("ref IS NULL"), parent) == ("ref -> id", 3, 0, 3, None)


def test_relationships_are_measured_without_sorting_or_shuffling_keys_again(spark, sf001):
    plan = relationship_profile(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Sort " not in plan
    # For each of the six: the child's keys and the parent's.
    assert plan.count("Exchange hashpartitioning") == 12

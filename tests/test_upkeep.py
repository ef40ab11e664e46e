"""Jobs that keep tables in order: standard spellings and totals over arriving files."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.runtime import latest_version
from reelframe.sources.catalog import read_table
from reelframe.sources.increments import RATING_TOTALS_REFRESH_SQL, rating_totals_refresh
from reelframe.sources.spellings import LABEL_SPELLINGS_SQL, label_standardisation
from tests.oracle import spark_rows, sql_rows


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_spellings_are_standard_after_one_run(spark, request, tmp_path, data):
    folder, out = request.getfixturevalue(data), f"{tmp_path}/out"
    assert spark_rows(label_standardisation(spark, folder, out)) == sql_rows(folder, LABEL_SPELLINGS_SQL)
    first = latest_version(spark, out)
    again = label_standardisation(spark, first, out)
    assert again.filter("spelling <> standard").isEmpty()
    for table in ("genre", "role_mapping", "movies"):
        before, once, twice = (read_table(spark, x, table) for x in (folder, first, latest_version(spark, out)))
        assert before.count() == once.count() and once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
        others = [c for c in before.columns if c not in ("genre", "category", "production_company", "country", "languages")]
        assert before.select(others).exceptAll(once.select(others)).isEmpty()


def test_spellings_of_a_hand_made_catalogue(spark, tmp_path):
    rows = {
        "genre": [("a", "Sci-Fi"), ("b", "SciFi"), ("c", "sci fi "), ("d", "Sci-Fi"), ("e", " - "), ("f", "Drama "), ("g", "Drama ")],
        "movies": [("a", "USA,usa , France"), ("b", "USA"), ("c", None), ("d", " ,France")],
    }
    for table in ("genre", "movies", "role_mapping"):
        schema = S.SCHEMAS[table]
        names = {"genre": ("movie_id", "genre"), "movies": ("id", "country")}.get(table, schema.names)
        full = [tuple(dict(zip(names, row)).get(name) for name in schema.names) for row in rows.get(table, [])]
        spark.createDataFrame(full, schema).write.parquet(f"{tmp_path}/in/{table}.parquet")
    label_standardisation(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    genre, movies = (read_table(spark, latest_version(spark, f"{tmp_path}/out"), table) for table in ("genre", "movies"))
    assert dict(genre.collect()) == dict(a="Sci-Fi", b="Sci-Fi", c="Sci-Fi", d="Sci-Fi", e=" - ", f="Drama", g="Drama")
    assert dict(movies.select("id", "country").collect()) == dict(a="USA, USA, France", b="USA", c=None, d=", France")


@pytest.fixture
def deliveries(spark, sf001, tmp_path):
    """A folder to deliver ratings to, and a function that puts a part of them there under a name."""
    ratings = read_table(spark, sf001, "ratings")
    target = tmp_path / "in" / "ratings.parquet"
    target.mkdir(parents=True)

    def deliver(name, rows):
        staged = tmp_path / "staged"
        ratings.filter(rows).coalesce(1).write.mode("overwrite").parquet(str(staged))
        (part,) = staged.glob("part-*.parquet")
        shutil.copy(part, target / name)

    return tmp_path / "in", deliver


def test_totals_follow_added_replaced_and_removed_files(spark, deliveries, tmp_path):
    folder, deliver = deliveries
    out = f"{tmp_path}/state"

    def check(changed):
        before = latest_version(spark, out)
        got = spark_rows(rating_totals_refresh(spark, str(folder), out))
        assert got == sql_rows(str(folder), RATING_TOTALS_REFRESH_SQL.replace("FROM ratings", f"FROM '{folder}/ratings.parquet/*.parquet'"))
        assert (latest_version(spark, out) != before) == changed

    part = F.pmod(F.xxhash64("movie_id"), F.lit(5))
    deliver("a 1%20.parquet", part == 0)
    deliver("b.parquet", part == 1)
    check(True)
    check(False)
    deliver("c.parquet", part == 2)
    deliver("none.parquet", part == 9)
    check(True)
    check(False)
    # Unread files keep their sums: what an old file holds now is not looked at as long as size and time are the same.
    kept = folder / "ratings.parquet" / "b.parquet"
    state, size = kept.stat(), kept.read_bytes()
    kept.write_bytes(b"x" * len(size))
    os.utime(kept, ns=(state.st_atime_ns, state.st_mtime_ns))
    deliver("d.parquet", part == 3)
    rating_totals_refresh(spark, str(folder), out).collect()
    kept.write_bytes(size)
    os.utime(kept, ns=(state.st_atime_ns, state.st_mtime_ns))
    check(False)
    deliver("b.parquet", part == 4)
    os.remove(folder / "ratings.parquet" / "c.parquet")
    check(True)


def test_one_file_is_a_table_too(spark, sf001, tmp_path):
    got = rating_totals_refresh(spark, sf001, f"{tmp_path}/state")
    assert spark_rows(got) == sql_rows(sf001, RATING_TOTALS_REFRESH_SQL)

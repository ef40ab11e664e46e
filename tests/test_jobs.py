"""Stateful jobs: streams across batches and restarts, clean loads, upserts, the suite and the fact table."""

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.functions.numeric import ratio_half_up
from reelframe.plans import crew, facts, genres, market, profiling, ratings, releases, suite
from reelframe.runtime import tables_tag
from reelframe.sources import load, merge
from reelframe.sources.catalog import Catalog, read_table
from reelframe.sources.shared import SharingCatalog
from reelframe.streaming import jobs
from tests.oracle import rows, spark_rows, sql_rows


def _split_into_landing(src_folder, table, parts, landing):
    """Copy one table into ``parts`` Parquet files of a landing folder; returns their paths."""
    frame = pq.read_table(os.path.join(src_folder, f"{table}.parquet"))
    size = -(-frame.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"{table}-{i:04d}.parquet")
        pq.write_table(frame.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_monthly_stream_equals_batch_over_batches(spark, sf001):
    landing = tempfile.mkdtemp(prefix="landing-")
    _split_into_landing(sf001, "movies", 4, landing)
    job = tempfile.mkdtemp(prefix="job-")
    got = jobs.release_stream_monthly_counts(spark, landing, job=job, files_per_batch=1)
    expected = releases.releases_by_month(spark, sf001)
    assert spark_rows(got) == spark_rows(expected)
    assert len([d for d in os.listdir(f"{job}/results") if d.startswith("batch=")]) == 4


def test_streams_read_tables_stored_as_folders(spark, sf001):
    landing = tempfile.mkdtemp(prefix="landing-")
    for table in ("movies", "ratings"):
        read_table(spark, sf001, table).repartition(3).write.parquet(os.path.join(landing, f"{table}.parquet"))
    months = jobs.release_stream_monthly_counts(spark, landing, job=tempfile.mkdtemp(prefix="job-"))
    assert spark_rows(months) == spark_rows(releases.releases_by_month(spark, sf001))
    votes = jobs.ratings_stream_studio_votes(spark, landing, job=tempfile.mkdtemp(prefix="job-"))
    assert spark_rows(votes) == sql_rows(sf001, jobs.RATINGS_STREAM_STUDIO_VOTES_SQL)


def test_replaced_tables_get_a_new_tag(spark, sf001):
    folder = tempfile.mkdtemp(prefix="tables-")
    movies = read_table(spark, sf001, "movies")
    movies.limit(5).write.parquet(os.path.join(folder, "movies.parquet"))
    before = tables_tag(spark, folder)
    assert tables_tag(spark, folder) == before
    movies.limit(9).write.mode("overwrite").parquet(os.path.join(folder, "movies.parquet"))
    assert tables_tag(spark, folder) != before


def test_monthly_stream_resumes_without_double_counting(spark, sf001):
    staging = tempfile.mkdtemp(prefix="staging-")
    files = _split_into_landing(sf001, "movies", 3, staging)
    landing = tempfile.mkdtemp(prefix="landing-")
    job = tempfile.mkdtemp(prefix="job-")
    os.link(files[0], os.path.join(landing, os.path.basename(files[0])))
    first = spark_rows(jobs.release_stream_monthly_counts(spark, landing, job=job))
    assert sum(r[2] for r in first) == pq.read_metadata(files[0]).num_rows
    again = spark_rows(jobs.release_stream_monthly_counts(spark, landing, job=job))
    assert again == first
    for f in files[1:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    final = jobs.release_stream_monthly_counts(spark, landing, job=job)
    assert spark_rows(final) == spark_rows(releases.releases_by_month(spark, sf001))


def test_studio_vote_stream_equals_batch(spark, odd):
    landing = tempfile.mkdtemp(prefix="landing-")
    _split_into_landing(odd, "ratings", 3, landing)
    job = tempfile.mkdtemp(prefix="job-")
    got = jobs.ratings_stream_studio_votes(spark, landing, movies_folder=odd, job=job)
    assert spark_rows(got) == sql_rows(odd, jobs.RATINGS_STREAM_STUDIO_VOTES_SQL)


def test_load_quarantines_bad_rows_and_reruns_cleanly(spark, odd):
    out = tempfile.mkdtemp(prefix="load-")
    first = {r.table_name: r for r in load.load_catalogue(spark, odd, out).collect()}
    again = {r.table_name: r for r in load.load_catalogue(spark, odd, out).collect()}
    assert first == again
    assert set(first) == set(S.TABLES)
    for t, r in first.items():
        assert r.rows_read == r.rows_written + r.rows_quarantined
        clean = spark.read.parquet(f"{out}/clean/{t}")
        assert clean.count() == r.rows_written
        keys = load.LOAD_KEYS[t]
        assert clean.filter(" OR ".join(f"{k} IS NULL" for k in keys)).count() == 0
        if t in S.UNIQUE_KEY_TABLES:
            assert clean.select(keys[0]).distinct().count() == r.rows_written
    assert spark_rows(load.load_catalogue(spark, odd, out)) == sql_rows(odd, load.CATALOGUE_LOAD_SQL)
    bad = spark.read.parquet(f"{out}/quarantine/movies")
    assert set(bad.columns) >= {"table_name", "reason", *S.MOVIES.fieldNames()}


def test_load_flags_duplicates_and_null_keys(spark):
    # Made-up rows for the test: a repeated film id and a null id.
    movies = spark.createDataFrame(
        [("a", "One"), ("a", "One again"), (None, "No id"), ("b", "Two")], "id string, title string"
    )
    flagged = {(r.id, r.title): r.reason for r in load.flag_bad_rows(movies, "movies").collect()}
    assert flagged == {
        ("a", "One"): "duplicate_key",
        ("a", "One again"): "duplicate_key",
        (None, "No id"): "null_key",
        ("b", "Two"): None,
    }


def test_upsert_matches_a_brute_force_merge(spark):
    # Made-up rows for the test.
    table = spark.createDataFrame(
        [("a", "Old A", 1), ("b", "Old B", 2), ("c", "Old C", None)], "id string, title string, duration int"
    )
    batch = spark.createDataFrame([("b", "New B", 20), ("d", "New D", 40)], "id string, title string, duration int")
    got = sorted(tuple(r) for r in merge.upsert(table, batch, ["id"]).collect())
    assert got == [("a", "Old A", 1), ("b", "New B", 20), ("c", "Old C", None), ("d", "New D", 40)]
    summary = {r.status: r.rows for r in merge.upsert_summary(table, batch, ["id"]).collect()}
    assert summary == {"updated": 1, "inserted": 1, "untouched": 2}


def test_upsert_merges_only_the_latest_version_of_a_key(spark):
    # Made-up rows for the test: the batch holds two versions of film a.
    table = spark.createDataFrame([("a", "Old A"), ("b", "Old B")], "id string, title string")
    batch = spark.createDataFrame(
        [("a", "First", 1), ("a", "Second", 2), ("c", "New C", 1)], "id string, title string, version int"
    )
    got = sorted(tuple(r) for r in merge.upsert(table, batch, ["id"], ["version"]).collect())
    assert got == [("a", "Second"), ("b", "Old B"), ("c", "New C")]


def test_ratios_of_very_large_counts_are_exact(spark):
    counts = spark.createDataFrame([(6 * 10**18, 9 * 10**18), (-(10**18), 8 * 10**18)], "n long, d long")
    assert [r[0] for r in counts.select(ratio_half_up("n", "d", 4)).collect()] == [0.6667, -0.125]


def test_latest_per_key_keeps_the_greatest_row(spark):
    # Made-up rows for the test: two versions of film b.
    batch = spark.createDataFrame(
        [("b", "v1", 1), ("b", "v2", 2), ("c", "v1", 1)], "id string, title string, version int"
    )
    got = sorted(tuple(r) for r in merge.latest_per_key(batch, ["id"], ["version"]).collect())
    assert got == [("b", "v2", 2), ("c", "v1", 1)]


def test_suite_writes_complete_folders_and_skips_on_restart(spark, sf001):
    out = tempfile.mkdtemp(prefix="suite-")
    catalog = Catalog.load(spark, sf001)
    few = {k: suite.STANDARD_ANALYSES[k] for k in ("table_row_counts", "top_genre", "release_trend")}
    first = {r.analysis: r.row_count for r in suite.run_suite(spark, catalog, out, few).collect()}
    assert first["table_row_counts"] == 6
    assert first["release_trend"] == releases.release_trend(catalog).count()
    stamp = os.path.getmtime(f"{out}/top_genre/_SUCCESS")
    calls = []

    def failing(_catalog):
        calls.append(1)
        raise AssertionError("a complete analysis must not run again")

    again = suite.run_suite(spark, catalog, out, {**few, "top_genre": failing})
    assert {r.analysis: r.row_count for r in again.collect()} == first
    assert not calls
    assert os.path.getmtime(f"{out}/top_genre/_SUCCESS") == stamp
    for name in few:
        assert os.path.exists(f"{out}/{name}/_SUCCESS")


def test_suite_joins_its_tables_without_shuffling_them(spark, sf001, monkeypatch):
    seen = []

    def run(session, catalog, out):
        joined = catalog.role_mapping.join(catalog.ratings.hint("merge"), "movie_id")
        seen.append((joined.count(), joined._jdf.queryExecution().toString(), catalog.ratings.inputFiles()[0]))

    monkeypatch.setattr(suite, "run_suite", run)
    suite.analysis_suite_run(spark, sf001, tempfile.mkdtemp(prefix="suite-"))
    (rows, plan, file), = seen
    catalog = Catalog.load(spark, sf001)
    assert rows == catalog.role_mapping.join(catalog.ratings, "movie_id").count()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert not os.path.exists(file.removeprefix("file://"))


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_analyses_of_one_run_read_shared_steps_instead_of_the_tables(spark, request, tmp_path, data):
    catalog = Catalog.load(spark, request.getfixturevalue(data))
    sharing = SharingCatalog(catalog, str(tmp_path))
    first = [
        crew.actor_ranking, crew.top_actresses, crew.market_hit_directors, crew.top_actors_by_median,
        market.market_genre_summary, market.market_multilingual_hits, ratings.prefix_hits, genres.genre_duration_running,
    ]
    later = [
        market.content_shortlist, market.market_top_grossing, crew.top_two_actors,
        ratings.prefix_hits_by_genre, ratings.first_word_hits, genres.genre_duration_moving,
    ]
    for query in first + later:
        got = query(sharing)
        assert spark_rows(got) == spark_rows(query(catalog)), query.__name__
        if query in later:
            assert all(f"{tmp_path}/" in file for file in got.inputFiles()), query.__name__


def test_suite_removes_only_the_steps_it_stored(spark, sf001):
    seen, out = [], tempfile.mkdtemp(prefix="suite-")

    def watched(catalog):
        hits = market.market_top_grossing(catalog)
        seen.extend(catalog.result(market._multilingual_hits.__wrapped__, "India", "Hindi", 8).inputFiles())
        return hits

    suite.run_suite(spark, Catalog.load(spark, sf001), out, {"hits": watched})
    assert seen and not any(os.path.exists(file.removeprefix("file://")) for file in seen)
    assert os.path.exists(f"{out}/hits/_SUCCESS")


def test_suite_covers_the_standard_analyses():
    assert len(suite.STANDARD_ANALYSES) == 43
    assert all(callable(f) for f in suite.STANDARD_ANALYSES.values())


def test_fact_table_round_trip(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="facts-"), "table")
    written = facts.publish_movie_fact_table(spark, odd, out=out)
    assert spark_rows(written) == sql_rows(odd, facts.MOVIE_FACT_TABLE_SQL)
    assert [f.name for f in written.schema.fields] == list(facts.FACT_COLUMNS)
    plan = written.filter(F.col("year") == 2018)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan

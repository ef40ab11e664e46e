"""Statistics from file footers equal those from the rows, and no rows are read."""

import pytest

from reelframe import schema as S
from reelframe.sources.catalog import table_path
from reelframe.sources.statistics import CATALOGUE_STATISTICS_SQL, catalogue_statistics, stored_measures
from tests.oracle import spark_rows, sql_rows


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_equals_counting_the_rows(spark, request, data):
    folder = request.getfixturevalue(data)
    assert spark_rows(catalogue_statistics(spark, folder)) == sql_rows(folder, CATALOGUE_STATISTICS_SQL)


def test_all_aggregates_come_from_the_files(spark, sf001):
    for table, schema in S.SCHEMAS.items():
        found = stored_measures(spark, table_path(sf001, table), schema)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "PushedAggregation: [COUNT(*), " in plan


def test_empty_tables_have_no_rows_and_no_range(spark, tmp_path):
    for table, schema in S.SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{table}.parquet")
    rows = catalogue_statistics(spark, str(tmp_path)).collect()
    assert {tuple(r)[2:] for r in rows} == {(0, 0, None, None)} and len(rows) == sum(map(len, S.SCHEMAS.values()))

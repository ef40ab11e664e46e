"""Each analysis equals its reference query, on regular and on deliberately dirty tables."""

import pytest

from reelframe.sources.catalog import Catalog
from tests.oracle import reference_pairs, spark_rows, sql_rows

PAIRS = reference_pairs()


@pytest.fixture(scope="module")
def catalogs(spark, sf001, odd):
    return {"sf0.01": (Catalog.load(spark, sf001), sf001), "odd": (Catalog.load(spark, odd), odd)}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference(catalogs, data, name, fn, sql):
    catalog, folder = catalogs[data]
    df = fn(catalog)
    expected = sql_rows(folder, sql)
    got = spark_rows(df)
    assert got == expected


def test_every_reference_query_is_found():
    assert len(PAIRS) >= 50

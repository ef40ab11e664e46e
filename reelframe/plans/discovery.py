"""Finding out from the data alone how tables are connected."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.operators.profile import union_all
from reelframe.sources.catalog import analysis

#: Rows of each column that are looked up first, and the share of them that must be found for an exact check.
SAMPLE_ROWS, SAMPLE_SHARE = 4_000, 0.95
#: Share of approximately distinct values from which a column is checked for repeats exactly.
DISTINCT_SHARE = 0.8


def _profile(df: DataFrame) -> dict[str, tuple[int, int, int]]:
    """Rows, values that aren't null, and about how many different ones, of each column, from one scan."""
    measures = [F.count(F.lit(1))]
    for name in df.columns:
        measures += [F.count(f"`{name}`"), F.approx_count_distinct(f"`{name}`")]
    rows, *counts = df.agg(*(measure.alias(str(i)) for i, measure in enumerate(measures))).first()
    return {name: (rows, *counts[2 * i : 2 * i + 2]) for i, name in enumerate(df.columns)}


def _stacked(tables: dict[str, DataFrame], columns: list[tuple[str, str]]) -> DataFrame:
    """The different values of several columns of one type: ``table, column, value, n``."""
    parts = []
    for table, names in groupby(sorted(columns), key=lambda x: x[0]):
        cells = [F.struct(F.lit(name).alias("column"), F.col(f"`{name}`").alias("value")) for _, name in names]
        parts.append(tables[table].select(F.lit(table).alias("table"), F.inline(F.array(*cells))))
    filled = union_all(parts).filter("value IS NOT NULL")
    return filled.groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("n"))


def _matches(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Rows of each child column whose value occurs in each other parent column."""
    named = parents.select(F.col("table").alias("parent_table"), F.col("column").alias("parent_column"), "value")
    other = (F.col("table") != F.col("parent_table")) | (F.col("column") != F.col("parent_column"))
    found = children.join(named, "value").filter(other)
    return found.groupBy("table", "column", "parent_table", "parent_column").agg(F.sum("n").alias("matched_rows"))


def references(tables: dict[str, DataFrame], least_percent: int = 99) -> DataFrame:
    """Which columns refer to which others: one row per child and parent column.

    A parent column has rows, no nulls and no value twice.  Of a child's values
    that aren't null at least ``least_percent`` in a hundred occur in the parent.  Only columns
    of one type are compared, and neither names nor declared keys matter.

    Each table is profiled in one scan, which leaves few possible parents.  A
    sample of every other column is looked up in them; only pairs that nearly
    always match are compared in full, value by value with their counts, so a
    frequent value moves once.
    """
    spark = next(iter(tables.values())).sparkSession
    profiles = {table: _profile(df) for table, df in tables.items()}
    kinds = {(table, field.name): field.dataType.simpleString() for table, df in tables.items() for field in df.schema}
    size = {key: profiles[key[0]][key[1]] for key in kinds}
    possible = [key for key, (rows, filled, distinct) in size.items() if rows == filled > 0 and distinct >= DISTINCT_SHARE * rows]
    unique = [key for key in possible if tables[key[0]].groupBy(f"`{key[1]}`").count().filter("count > 1").isEmpty()]
    samples = {
        table: df.sample(min(1.0, SAMPLE_ROWS / max(1, next(iter(profiles[table].values()))[0])), seed=7)
        for table, df in tables.items()
    }
    found = []
    for kind in sorted({kinds[key] for key in unique}):
        parents = _stacked(tables, [key for key in unique if kinds[key] == kind])
        children = [key for key in kinds if kinds[key] == kind and size[key][1] > 0]
        looked_up = _stacked(samples, children)
        sampled = {(t, c): n for t, c, n in looked_up.groupBy("table", "column").agg(F.sum("n")).collect()}
        # A few rows: at most one per pair of columns.
        likely = [row[:4] for row in _matches(looked_up, parents).collect() if row[4] >= SAMPLE_SHARE * sampled[row[:2]]]
        # Too few values for a sample to hold any are compared anyway.
        likely += [(*c, *p) for c in children if c not in sampled for p in unique if kinds[p] == kind and p != c]
        if likely:
            wanted = {(table, column) for table, column, *_ in likely}
            exact = _matches(_stacked(tables, [*wanted]), parents).collect()
            found += [(*row[:4], size[row[:2]][1], row[4]) for row in exact if row[:4] in likely]
    rows = [row for row in found if 100 * row[5] >= least_percent * row[4]]
    return spark.createDataFrame(
        rows, "child_table string, child_column string, parent_table string, parent_column string, child_rows long, matched_rows long"
    )


@analysis
def relationship_discovery(catalog):
    """How the catalogue's tables are connected, found without any declared key."""
    return references(dict(catalog.items()))


_COLUMNS = [(table, field.name, field.dataType) for table, schema in S.SCHEMAS.items() for field in schema]

# Every pair of columns of one type, compared in full.
RELATIONSHIP_DISCOVERY_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{c}' AS child_column, '{parent}' AS parent_table, '{p}' AS parent_column,
       CAST(COUNT({c}) AS BIGINT) AS child_rows,
       CAST(COUNT(*) FILTER (WHERE {c} IN (SELECT {p} FROM {parent})) AS BIGINT) AS matched_rows
FROM {child} WHERE (SELECT COUNT(*) > 0 AND COUNT(*) = COUNT(DISTINCT {p}) FROM {parent})"""
    for child, c, kind in _COLUMNS
    for parent, p, parent_kind in _COLUMNS
    if kind == parent_kind and (child, c) != (parent, p)
) + ") WHERE matched_rows > 0 AND 100 * matched_rows >= 99 * child_rows"

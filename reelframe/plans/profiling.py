"""Profiling the catalogue: row counts, null profiles, ranges, keys and repeats."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.operators.profile import (
    column_ranges,
    key_profile,
    null_profile,
    repeat_profile,
    row_counts,
    union_all,
)
from reelframe.sources.catalog import analysis


@analysis
def table_row_counts(catalog):
    """Exact number of rows in each of the six tables, repeats and nulls included."""
    return row_counts(dict(catalog.items()))


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS table_rows FROM {t}" for t in S.TABLES
)


def _null_profile_sql(table: str, with_table: bool) -> str:
    parts = []
    for f in S.SCHEMAS[table].fields:
        prefix = f"'{table}' AS table_name, " if with_table else ""
        parts.append(
            f"SELECT {prefix}'{f.name}' AS column_name, '{'YES' if f.nullable else 'NO'}' AS is_nullable,"
            f" CAST(COUNT(*) FILTER (WHERE {f.name} IS NULL) AS BIGINT) AS null_count FROM {table}"
        )
    return " UNION ALL ".join(parts)


@analysis
def catalogue_null_profile(catalog):
    """Declared nullability and null count of every column of the six tables.

    One scan per table computes all of its null counts at once.
    """
    return union_all(
        [null_profile(catalog.table(t), S.SCHEMAS[t], table=t) for t in S.TABLES]
    )


CATALOGUE_NULL_PROFILE_SQL = " UNION ALL ".join(_null_profile_sql(t, True) for t in S.TABLES)


@analysis
def movie_null_columns(catalog):
    """Declared nullability and null count of each film column."""
    return null_profile(catalog.movies, S.MOVIES)


MOVIE_NULL_COLUMNS_SQL = _null_profile_sql("movies", False)


@analysis
def name_null_columns(catalog):
    """Declared nullability and null count of each people column."""
    return null_profile(catalog.people, S.PEOPLE)


NAME_NULL_COLUMNS_SQL = _null_profile_sql("people", False)


@analysis
def rating_ranges(catalog):
    """One row with the extremes of average rating, votes and median rating."""
    r = column_ranges(
        catalog.ratings,
        {"avg_rating": "avg_rating", "total_votes": "total_votes", "median_rating": "median_rating"},
    )
    return r.select(
        F.col("min_avg_rating").cast("double"),
        F.col("max_avg_rating").cast("double"),
        F.col("min_total_votes").cast("long"),
        F.col("max_total_votes").cast("long"),
        F.col("min_median_rating").cast("int"),
        F.col("max_median_rating").cast("int"),
    )


RATING_RANGES_SQL = """
SELECT CAST(MIN(avg_rating) AS DOUBLE) AS min_avg_rating, CAST(MAX(avg_rating) AS DOUBLE) AS max_avg_rating,
       CAST(MIN(total_votes) AS BIGINT) AS min_total_votes, CAST(MAX(total_votes) AS BIGINT) AS max_total_votes,
       CAST(MIN(median_rating) AS INT) AS min_median_rating, CAST(MAX(median_rating) AS INT) AS max_median_rating
FROM ratings
"""


@analysis
def movie_column_ranges(catalog):
    """One row with the extremes of stored year, release date and duration."""
    return column_ranges(
        catalog.movies, {"year": "year", "date": "date_published", "duration": "duration"}
    )


MOVIE_COLUMN_RANGES_SQL = """
SELECT MIN(year) AS min_year, MAX(year) AS max_year, MIN(date_published) AS min_date,
       MAX(date_published) AS max_date, MIN(duration) AS min_duration, MAX(duration) AS max_duration
FROM movies
"""

# Relationship label and (child, column, parent, column) for each foreign key.
_RELATIONSHIP_NAMES = [(f"{c}.{fk} -> {p}.{pk}", c, fk, p, pk) for c, fk, p, pk in S.RELATIONSHIPS]


@analysis
def relationship_profile(catalog):
    """Child rows, distinct keys, orphan rows and largest fan-out of each foreign key."""
    return union_all(
        [
            key_profile(catalog.table(c), fk, catalog.table(p), pk, name)
            for name, c, fk, p, pk in _RELATIONSHIP_NAMES
        ]
    )


RELATIONSHIP_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS relationship, CAST(COUNT(*) AS BIGINT) AS child_rows,
       CAST(COUNT(DISTINCT c.{fk}) AS BIGINT) AS distinct_keys,
       CAST(COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.{pk} = c.{fk})) AS BIGINT) AS orphan_rows,
       (SELECT CAST(MAX(n) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM {c} WHERE {fk} IS NOT NULL GROUP BY {fk})) AS max_fanout
FROM {c} c"""
    for name, c, fk, p, pk in _RELATIONSHIP_NAMES
)

# Key of each table for conflict detection.
DUPLICATE_KEYS: dict[str, tuple[str, ...]] = {
    "movies": ("id",),
    "ratings": ("movie_id",),
    "genre": ("movie_id", "genre"),
    "people": ("id",),
    "director_mapping": ("movie_id", "name_id"),
    "role_mapping": ("movie_id", "name_id"),
}


@analysis
def duplicate_rows_report(catalog):
    """Per table: rows, distinct whole rows, exact repeats and conflicting key values."""
    return union_all(
        [repeat_profile(catalog.table(t), list(DUPLICATE_KEYS[t]), t) for t in S.TABLES]
    )


DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST((SELECT COUNT(*) FROM {t}) AS BIGINT) AS rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows,
       CAST((SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS repeated_rows,
       CAST((SELECT COUNT(*) FROM (SELECT {', '.join(k)} FROM (SELECT DISTINCT * FROM {t})
                                    GROUP BY {', '.join(k)} HAVING COUNT(*) > 1)) AS BIGINT) AS key_conflicts"""
    for t, k in DUPLICATE_KEYS.items()
)


@analysis
def year_date_mismatch(catalog):
    """Films whose stored year differs from the calendar year of their release date."""
    m = catalog.movies
    date_year = F.year("date_published")
    return m.filter(
        F.col("year").isNotNull() & F.col("date_published").isNotNull() & (F.col("year") != date_year)
    ).select("id", "year", "date_published", date_year.alias("date_year"))


YEAR_DATE_MISMATCH_SQL = """
SELECT id, year, date_published, CAST(year(date_published) AS INT) AS date_year
FROM movies
WHERE year IS NOT NULL AND date_published IS NOT NULL AND year <> year(date_published)
"""

"""Declared schemas and keys of the six catalogue tables.

Tables are always read with these schemas, never inferred.  Parquet marks every
column nullable on read, so the declared nullability lives here, in
``KEY_COLUMNS``, rather than in ``DataFrame.schema``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MOVIES = T.StructType(
    [
        T.StructField("id", T.StringType(), False),
        T.StructField("title", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("date_published", T.DateType(), True),
        T.StructField("duration", T.IntegerType(), True),
        T.StructField("country", T.StringType(), True),
        # Spelling of the gross-income column as it appears in the source data.
        T.StructField("worlwide_gross_income", T.StringType(), True),
        T.StructField("languages", T.StringType(), True),
        T.StructField("production_company", T.StringType(), True),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("movie_id", T.StringType(), False),
        T.StructField("avg_rating", T.DecimalType(3, 1), True),
        T.StructField("total_votes", T.LongType(), True),
        T.StructField("median_rating", T.IntegerType(), True),
    ]
)

GENRE = T.StructType(
    [
        T.StructField("movie_id", T.StringType(), False),
        T.StructField("genre", T.StringType(), False),
    ]
)

PEOPLE = T.StructType(
    [
        T.StructField("id", T.StringType(), False),
        T.StructField("name", T.StringType(), True),
    ]
)

DIRECTOR_MAPPING = T.StructType(
    [
        T.StructField("movie_id", T.StringType(), False),
        T.StructField("name_id", T.StringType(), False),
    ]
)

ROLE_MAPPING = T.StructType(
    [
        T.StructField("movie_id", T.StringType(), False),
        T.StructField("name_id", T.StringType(), False),
        T.StructField("category", T.StringType(), True),
    ]
)

# Table name -> declared schema, in catalogue order.
SCHEMAS: dict[str, T.StructType] = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "genre": GENRE,
    "people": PEOPLE,
    "director_mapping": DIRECTOR_MAPPING,
    "role_mapping": ROLE_MAPPING,
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Columns declared NOT NULL: they form each table's key.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    name: tuple(f.name for f in schema.fields if not f.nullable)
    for name, schema in SCHEMAS.items()
}

# Tables whose key must be unique (one row per key value).
UNIQUE_KEY_TABLES: tuple[str, ...] = ("movies", "ratings", "people")

# Foreign keys: (child table, child column, parent table, parent column).
RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("ratings", "movie_id", "movies", "id"),
    ("genre", "movie_id", "movies", "id"),
    ("director_mapping", "movie_id", "movies", "id"),
    ("director_mapping", "name_id", "people", "id"),
    ("role_mapping", "movie_id", "movies", "id"),
    ("role_mapping", "name_id", "people", "id"),
)


def is_nullable(table: str, column: str) -> bool:
    """Declared nullability of ``table.column``."""
    return column not in KEY_COLUMNS[table]

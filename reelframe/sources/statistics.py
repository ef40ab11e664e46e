"""What the catalogue's files say about themselves, without reading any rows.

Parquet files carry the number of rows, the nulls of every column, and the
smallest and largest value of numbers and dates.  Spark answers aggregates from
these alone if the files are read through its newer reader, which costs a few
kilobytes per file however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelframe import schema as S
from reelframe.sources.catalog import table_path

#: Types whose smallest and largest value the reader takes from the files.
_RANGED = (T.IntegerType, T.LongType, T.DateType)


def stored_measures(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row with the measures of all columns of the Parquet files under ``path``, taken from the files' own counts.

    The session's settings stay as they are; the files are read by one beside
    it.  A table without any row has null counts.
    """
    reader = spark.newSession()
    reader.conf.set("spark.sql.sources.useV1SourceList", "")
    reader.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    measures = {"rows": F.count(F.lit(1))}
    for field in schema:
        measures[f"filled {field.name}"] = F.count(f"`{field.name}`")
        if isinstance(field.dataType, _RANGED):
            measures |= {f"least {field.name}": F.min(f"`{field.name}`"), f"most {field.name}": F.max(f"`{field.name}`")}
    return reader.read.schema(schema).parquet(path).agg(*(measure.alias(name) for name, measure in measures.items()))


def catalogue_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls and, for numbers and dates, the range of every column of the catalogue in ``folder``, as text."""
    found = []
    for table, schema in S.SCHEMAS.items():
        stored = stored_measures(spark, table_path(folder, table), schema).first().asDict()
        rows = stored["rows"] or 0
        for name in schema.names:
            ends = (stored.get(f"{end} {name}") for end in ("least", "most"))
            found.append((table, name, rows, rows - (stored[f"filled {name}"] or 0), *(None if x is None else str(x) for x in ends)))
    return spark.createDataFrame(
        found, "table_name string, column_name string, table_rows long, null_count long, min_value string, max_value string"
    )


# The same from the rows themselves.
CATALOGUE_STATISTICS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, CAST(COUNT(*) AS BIGINT) AS table_rows,
       CAST(COUNT(*) - COUNT({field.name}) AS BIGINT) AS null_count,
       {f'CAST(MIN({field.name}) AS VARCHAR)' if isinstance(field.dataType, _RANGED) else 'NULL'} AS min_value,
       {f'CAST(MAX({field.name}) AS VARCHAR)' if isinstance(field.dataType, _RANGED) else 'NULL'} AS max_value
FROM {table}"""
    for table, schema in S.SCHEMAS.items()
    for field in schema
)

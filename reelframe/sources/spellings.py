"""One spelling for each label, so that groups by label are no longer split.

Databases often ignore case when they group; Spark compares text exactly, and
'Drama', 'drama ' and 'DRAMA' are three groups.  Spellings that differ only in
case, white space and hyphens are taken for the same label, and the most
frequent one stands for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.text import strip_blank
from reelframe.operators.profile import union_all
from reelframe.runtime import input_tag, job_dir, publish
from reelframe.sources.catalog import Catalog, analysis, read_table

#: Per field the table and column that hold it, and whether the column is a comma-separated list.
FIELDS = {
    "genre": ("genre", "genre", False),
    "category": ("role_mapping", "category", False),
    "production_company": ("movies", "production_company", False),
    "country": ("movies", "country", True),
    "language": ("movies", "languages", True),
}


def _items(column: str) -> Column:
    """All items of a list, blank ones included."""
    return F.transform(F.split(column, ","), strip_blank)


@analysis
def label_spellings(catalog) -> DataFrame:
    """Every spelling of every field, how often it occurs, and the spelling that stands for it.

    Values of only white space and hyphens are no labels and have no row.
    """
    parts = []
    for field, (table, column, is_list) in FIELDS.items():
        values = catalog.table(table).select(F.explode(_items(column)) if is_list else F.col(column))
        parts.append(values.toDF("spelling").withColumn("field", F.lit(field)))
    counts = union_all(parts).groupBy("field", "spelling").agg(F.count(F.lit(1)).alias("row_count"))
    keyed = counts.withColumn("_key", F.lower(F.regexp_replace("spelling", r"[\s-]", ""))).filter("_key <> ''")
    # The smallest of (-count, spelling) is the most frequent spelling, the first one among equals.
    best = keyed.groupBy("field", "_key").agg(F.min(F.struct(-F.col("row_count"), "spelling"))["spelling"].alias("standard"))
    return keyed.join(best, ["field", "_key"]).select("field", "spelling", strip_blank("standard").alias("standard"), "row_count")


LABEL_SPELLINGS_SQL = r"""
WITH v AS (
  SELECT 'genre' AS field, genre AS spelling FROM genre
  UNION ALL SELECT 'category', category FROM role_mapping
  UNION ALL SELECT 'production_company', production_company FROM movies
  UNION ALL SELECT 'country', regexp_replace(unnest(string_split(country, ',')), '^\s+|\s+$', '', 'g') FROM movies
  UNION ALL SELECT 'language', regexp_replace(unnest(string_split(languages, ',')), '^\s+|\s+$', '', 'g') FROM movies),
c AS (
  SELECT field, spelling, lower(regexp_replace(spelling, '[\s-]', '', 'g')) AS key, CAST(COUNT(*) AS BIGINT) AS row_count
  FROM v GROUP BY ALL HAVING key <> '')
SELECT field, spelling,
       regexp_replace(first_value(spelling) OVER (PARTITION BY field, key ORDER BY row_count DESC, spelling), '^\s+|\s+$', '', 'g') AS standard,
       row_count
FROM c
"""


def with_standard_labels(catalog: Catalog, spellings: DataFrame) -> Catalog:
    """The catalogue with each label replaced by its standard spelling, list items joined by a comma and a blank.

    Every row is kept.  ``spellings`` comes from ``label_spellings``.  Lists are
    put together once per different list, not per film.
    """
    tables = dict(catalog.items())
    for field, (table, column, is_list) in FIELDS.items():
        df = tables[table]
        new = spellings.filter(F.col("field") == field).select("spelling", "standard")
        if is_list:
            items = df.select(column).distinct().select(column, F.posexplode(_items(column)).alias("at", "spelling"))
            named = items.join(new, "spelling", "left").withColumn("item", F.coalesce("standard", "spelling"))
            ordered = F.sort_array(F.collect_list(F.struct("at", "item")))
            new = named.groupBy(F.col(column).alias("spelling")).agg(F.array_join(ordered["item"], ", ").alias("standard"))
        joined = df.join(new, df[column] == new["spelling"], "left")
        chosen = F.coalesce(new["standard"], df[column]).alias(column)
        tables[table] = joined.select(*(chosen if name == column else df[name] for name in df.columns))
    return Catalog.from_tables(tables)


def label_standardisation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the catalogue's tables with standard spellings; returns the spellings.

    Each run adds a version under ``out`` (see ``runtime.publish``) with the
    tables ``genre``, ``role_mapping``, ``movies`` and ``spellings``, which
    appear together.  ``out`` defaults to this job's shared folder.
    """
    out = out or f"{job_dir(spark, 'label_standardisation')}/{input_tag(folder)}"
    tables = sorted({table for table, *_ in FIELDS.values()})
    catalog = Catalog.from_tables({table: read_table(spark, folder, table) for table in tables})

    def write(staged: str) -> None:
        label_spellings(catalog).write.parquet(f"{staged}/spellings.parquet")
        clean = with_standard_labels(catalog, spark.read.parquet(f"{staged}/spellings.parquet"))
        for table in tables:
            clean.table(table).write.parquet(f"{staged}/{table}.parquet")

    return spark.read.parquet(f"{publish(spark, out, write)}/spellings.parquet")

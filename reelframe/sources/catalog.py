"""The catalogue: six DataFrames read with declared schemas."""

from __future__ import annotations

import functools
import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from reelframe import schema as S


def table_path(folder: str, table: str) -> str:
    """Location of one table's Parquet data under ``folder``."""
    return os.path.join(folder, f"{table}.parquet")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``table`` from ``folder`` with its declared schema (never inferred)."""
    return spark.read.schema(S.SCHEMAS[table]).parquet(table_path(folder, table))


@dataclass(frozen=True)
class Catalog:
    """The six catalogue tables as lazily evaluated DataFrames.

    Nothing is read until an action runs, and each analysis only touches the
    columns it names, so Parquet column pruning keeps scans narrow.
    """

    movies: DataFrame
    ratings: DataFrame
    genre: DataFrame
    people: DataFrame
    director_mapping: DataFrame
    role_mapping: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Catalog":
        """Read ``<folder>/<table>.parquet`` for each of the six tables."""
        return cls(**{t: read_table(spark, folder, t) for t in S.TABLES})

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Catalog":
        """Build a catalogue from already constructed DataFrames; a table that isn't given can't be used."""
        return cls(**{t: tables.get(t) for t in S.TABLES})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def analysis(fn):
    """Let an analysis take a ``Catalog`` or a ``(SparkSession, folder)`` pair.

    ``fn(catalog, **params)`` runs on an existing catalogue;
    ``fn(spark, folder, **params)`` first reads the catalogue from ``folder``.
    """

    @functools.wraps(fn)
    def wrapper(source, *args, **kwargs):
        if isinstance(source, SparkSession):
            folder, *rest = args
            return fn(Catalog.load(source, folder), *rest, **kwargs)
        return fn(source, *args, **kwargs)

    return wrapper

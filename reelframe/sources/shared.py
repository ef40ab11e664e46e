"""Steps that several analyses have in common, computed once for a run over all of them.

Many analyses start from the same step, such as a market's hits or its cast's
scores.  On its own, an analysis computes the step within its own plan.  A run
of many analyses passes them a ``SharingCatalog``: the first analysis that
needs a step stores its result in the run's folder, and the others read it.
"""

from __future__ import annotations

import functools
import uuid
from threading import Lock

from pyspark.sql import DataFrame

from reelframe.sources.catalog import Catalog


class SharingCatalog:
    """The tables of ``catalog``, and a ``folder`` for the steps that analyses of these tables share."""

    def __init__(self, catalog: Catalog, folder: str):
        self._catalog, self._folder = catalog, folder
        self._results, self._locks = {}, {}

    def __getattr__(self, name: str):
        return getattr(self._catalog, name)

    def result(self, step, *params) -> DataFrame:
        """The stored result of ``step(catalog, *params)``; analyses that need it meanwhile wait for it."""
        key = (step, *params)
        with self._locks.setdefault(key, Lock()):
            if key not in self._results:
                df, path = step(self, *params), f"{self._folder}/{step.__name__}-{uuid.uuid4().hex}"
                df.write.parquet(path)
                self._results[key] = df.sparkSession.read.schema(df.schema).parquet(path)
            return self._results[key]


def shared(step):
    """Compute ``step(catalog, *params)`` once for all analyses of a ``SharingCatalog``.

    For steps whose result is much smaller than the tables behind it.  The
    stored rows come back in any order.
    """

    @functools.wraps(step)
    def wrapper(catalog, *params):
        return catalog.result(step, *params) if isinstance(catalog, SharingCatalog) else step(catalog, *params)

    return wrapper

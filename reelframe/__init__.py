"""reelframe: film-catalogue analytics on Apache Spark.

The library reads six catalogue tables (films, ratings, genre labels, people,
directing credits and acting credits), and answers profiling, release-trend,
genre, rating, crew, studio and regional-market questions about them.  Every
analysis is a lazy function returning a Spark DataFrame built from built-in
DataFrame expressions, so Catalyst can prune, push down and plan it.
"""

from reelframe.sources.catalog import Catalog
from reelframe.version import __version__

__all__ = ["Catalog", "__version__"]

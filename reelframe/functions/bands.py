"""Labelling values by ordered bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucketize(bands: Sequence[tuple[Column, str]], default: str) -> Column:
    """The label of the first band whose predicate holds, else ``default``.

    A null predicate does not hold, so null inputs fall to ``default``.
    """
    expr = None
    for predicate, label in bands:
        expr = F.when(predicate, label) if expr is None else expr.when(predicate, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def rating_band(col="avg_rating") -> Column:
    """Rating category of an average rating.

    Above 8 is 'SuperHit'; 7 to 8 'Hit'; 5 to 6.9 'One time watch'; anything
    else, including a missing rating, 'Flop'.
    """
    c = F.col(col) if isinstance(col, str) else col
    return bucketize(
        [
            (c > 8, "SuperHit"),
            (c.between(7, 8), "Hit"),
            (c.between(5, 6.9), "One time watch"),
        ],
        "Flop",
    )


def duration_band(col="duration", edges: Sequence[int] = (90, 120, 150)) -> Column:
    """Running-time band of a duration in minutes, from ascending band ``edges``.

    The default edges give 'under 90', '90-119', '120-149' and '150 and
    over'; a missing duration is 'unknown'.
    """
    c = F.col(col) if isinstance(col, str) else col
    bands = [(c < edges[0], f"under {edges[0]}")]
    bands += [(c < hi, f"{lo}-{hi - 1}") for lo, hi in zip(edges, edges[1:])]
    bands.append((c >= edges[-1], f"{edges[-1]} and over"))
    return bucketize(bands, "unknown")


def size_band(col, edges: Sequence[int] = (1, 3, 6, 11)) -> Column:
    """Band of a count from ascending band ``edges``: 'none' below the first edge, then ranges.

    The default edges give 'none', '1-2', '3-5', '6-10' and '11 and more'.
    """
    c = F.col(col) if isinstance(col, str) else col
    bands = [(c < edges[0], "none")]
    bands += [(c < hi, f"{lo}-{hi - 1}") for lo, hi in zip(edges, edges[1:])]
    bands.append((c >= edges[-1], f"{edges[-1]} and more"))
    return bucketize(bands, "none")

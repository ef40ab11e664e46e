"""SQL fragments shared by the reference queries (DuckDB dialect) of the analyses.

The reference queries restate each analysis independently of its DataFrame
code, so tests can compare the two.  Rounded means use the same exact integer
half-up rule as the library: ``(2 * N * 10**s + D) // (2 * D)``.
"""

# Vote-weighted rating of the ratings rows aliased ``r``, rounded half up to one place.
WR = (
    "CAST((2 * SUM(CAST(r.avg_rating * 10 AS BIGINT) * r.total_votes) + SUM(r.total_votes))"
    " // NULLIF(2 * SUM(r.total_votes), 0) AS DOUBLE) / 10"
)


def mean_sql(col: str, scale: int) -> str:
    """Mean of the non-null values of integral ``col`` rounded half up to ``scale`` places."""
    f = 10**scale
    return (
        f"CAST((2 * SUM({col}) * {f} + COUNT({col})) // NULLIF(2 * COUNT({col}), 0) AS DOUBLE)"
        f" / {f}"
    )


def ratio_sql(num: str, den: str, scale: int) -> str:
    """``num / den`` for non-negative integers, rounded half up to ``scale`` places; NULL at a zero divisor."""
    f = 10**scale
    return f"CAST((2 * ({num}) * {f} + ({den})) // NULLIF(2 * ({den}), 0) AS DOUBLE) / {f}"


# Trimmed gross-income text of movies aliased ``m`` (outer white space removed).
INCOME_TRIMMED = r"regexp_replace(m.worlwide_gross_income, '^\s+|\s+$', '', 'g')"


# Films, rated films, hits (rating above 8), hit rate, votes and weighted rating of films aliased ``m``
# left-joined to ratings aliased ``r``.
PERFORMANCE = f"""CAST(COUNT(*) AS BIGINT) AS movie_count, CAST(COUNT(r.movie_id) AS BIGINT) AS rated_count,
       CAST(COUNT(*) FILTER (WHERE r.avg_rating > 8) AS BIGINT) AS hit_count,
       {ratio_sql('COUNT(*) FILTER (WHERE r.avg_rating > 8)', 'COUNT(r.movie_id)', 4)} AS hit_rate,
       CAST(SUM(r.total_votes) AS BIGINT) AS total_votes, {WR} AS avg_rating"""

"""Additive rating aggregates. Unlike means, counts and sums can be merged, which lets a job
pre-aggregate before a join or window and compute the mean afterwards.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

RATING_TOTALS_SCHEMA = "n_rows BIGINT, n_ratings BIGINT, total DOUBLE"


def rating_totals_aggs() -> list[Column]:
    """Return aggregate expressions for the row count, non-null rating count and rating sum."""
    return [
        count("*").alias("n_rows"),
        count("rating").alias("n_ratings"),
        F.sum("rating").alias("total"),
    ]


def merge_totals_aggs() -> list[Column]:
    """Return aggregate expressions that merge partial rating totals."""
    return [F.sum(name).alias(name) for name in ("n_rows", "n_ratings", "total")]


def mean_from_totals() -> Column:
    """Return the mean rating from the totals, or null if there are no ratings."""
    return try_divide("total", "n_ratings")

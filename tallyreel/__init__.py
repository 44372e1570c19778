"""Analytics for movie ratings, written as Spark jobs.

All jobs operate on two DataFrames::

    ratings(user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT)  -- ts: Unix seconds
    movies(movie_id BIGINT, title STRING, genres STRING)                -- movie_id is unique

``ratings`` may contain duplicate rows, and any of its values may be null or implausible.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value to ship the few NumPy helpers used in tasks with the job, so executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

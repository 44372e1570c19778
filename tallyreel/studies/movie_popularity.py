"""Distribution of rating counts per movie."""

from pyspark.sql import DataFrame

from tallyreel.analytics.distributions import count_density
from tallyreel.analytics.rankings import most_active
from tallyreel.studies.study import RESULT, Study, Tables


def compute(ratings: DataFrame) -> Tables:
    """Return the density curve and mean of per-movie rating counts, and the 20 most rated movies."""
    return {
        RESULT: count_density(ratings, "movie_id", lo=0, hi=200, points=200).orderBy(
            "point"
        ),
        "most_rated": most_active(ratings, "movie_id"),
    }


STUDY = Study("movie_popularity_distribution", compute, grouped_by="movie_id")

if __name__ == "__main__":
    STUDY.main()

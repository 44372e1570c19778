"""Top movies by mean rating."""

from pyspark.sql import DataFrame

from tallyreel.analytics.rankings import top_rated
from tallyreel.studies.study import RESULT, Study, Tables


def compute(ratings: DataFrame) -> Tables:
    """Return the top ten movies by mean rating among those with at least 20 ratings."""
    return {RESULT: top_rated(ratings)}


STUDY = Study("top_rated_movies", compute, grouped_by="movie_id")

if __name__ == "__main__":
    STUDY.main()

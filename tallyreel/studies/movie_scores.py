"""Distribution of mean ratings per movie."""

from pyspark.sql import DataFrame

from tallyreel.analytics.distributions import score_curve, score_histogram
from tallyreel.analytics.profiles import mean_rating
from tallyreel.studies.study import RESULT, Study, Tables


def compute(ratings: DataFrame) -> Tables:
    """Return a smoothed curve of rating volume by movie mean rating, and each movie's mean."""
    return {
        RESULT: score_curve(score_histogram(ratings, "movie_id")),
        "mean_ratings": mean_rating(ratings, "movie_id"),
    }


STUDY = Study("movie_score_distribution", compute, grouped_by="movie_id")

if __name__ == "__main__":
    STUDY.main()

"""Distribution of mean ratings per user."""

from pyspark.sql import DataFrame

from tallyreel.analytics.distributions import score_curve, score_histogram
from tallyreel.analytics.profiles import mean_rating
from tallyreel.studies.study import RESULT, Study, Tables


def compute(ratings: DataFrame) -> Tables:
    """Return a smoothed curve of rating volume by user mean rating, and each user's mean."""
    return {
        RESULT: score_curve(score_histogram(ratings, "user_id")),
        "mean_ratings": mean_rating(ratings, "user_id"),
    }


STUDY = Study("user_score_distribution", compute, grouped_by="user_id")

if __name__ == "__main__":
    STUDY.main()

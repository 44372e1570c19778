"""Distribution of rating counts per user."""

from pyspark.sql import DataFrame

from tallyreel.analytics.distributions import count_density
from tallyreel.analytics.rankings import most_active
from tallyreel.studies.study import RESULT, Study, Tables


def compute(ratings: DataFrame) -> Tables:
    """Return the density curve and mean of per-user rating counts, and the 20 most active users."""
    return {
        RESULT: count_density(ratings, "user_id", lo=0, hi=2000, points=2000).orderBy(
            "point"
        ),
        "most_active": most_active(ratings, "user_id"),
    }


STUDY = Study("user_activity_distribution", compute, grouped_by="user_id")

if __name__ == "__main__":
    STUDY.main()

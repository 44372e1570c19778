"""Correlation between rating dispersion and movie popularity."""

from pyspark.sql import DataFrame

from tallyreel.analytics.disagreement import rating_dispersion, spread_correlations
from tallyreel.studies.study import RESULT, Study, Tables


def compute(ratings: DataFrame) -> Tables:
    """Return the Pearson and Kendall correlations between per-movie rating dispersion and count."""
    return {RESULT: spread_correlations(rating_dispersion(ratings))}


STUDY = Study("disagreement_vs_popularity", compute, grouped_by="movie_id")

if __name__ == "__main__":
    STUDY.main()

"""Mean rating by user activity band."""

from pyspark.sql import DataFrame

from tallyreel.analytics.bands import band_curve, band_mean_rating
from tallyreel.sources.scratch import materialize
from tallyreel.studies.study import RESULT, Study, Tables


def compute(ratings: DataFrame) -> Tables:
    """Return a smoothed curve of mean rating by activity band, and the labelled bands."""
    bands = materialize(band_mean_rating(ratings))
    return {RESULT: band_curve(bands), "bands": bands.orderBy("band")}


STUDY = Study("activity_band_study", compute, grouped_by="user_id")

if __name__ == "__main__":
    STUDY.main()

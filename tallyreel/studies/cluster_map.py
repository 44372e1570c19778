"""Clustering of movies by rating similarity."""

from pyspark.sql import DataFrame

from tallyreel.analytics.matrix import rating_matrix
from tallyreel.models.clusters import cluster_map, movie_vectors
from tallyreel.studies.study import RESULT, Study, Tables


def compute(ratings: DataFrame, movies: DataFrame) -> Tables:
    """Group the catalogued movies into four clusters and project them onto two dimensions."""
    return {RESULT: cluster_map(movie_vectors(rating_matrix(ratings, movies)))}


STUDY = Study(
    "movie_cluster_map", compute, inputs=("ratings", "movies"), grouped_by="movie_id"
)

if __name__ == "__main__":
    STUDY.main()

"""Run all nine studies on the same input and publish the results, resuming an interrupted run."""

import argparse
from collections import Counter
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyreel.operators.frames import union_all
from tallyreel.operators.skew import find_hot_keys
from tallyreel.session import build_session
from tallyreel.sources.inputs import fingerprint
from tallyreel.sources.scratch import scratch_scope
from tallyreel.studies import (
    activity_bands,
    cluster_map,
    disagreement,
    first_impressions,
    movie_popularity,
    movie_scores,
    top_rated,
    user_activity,
    user_scores,
)
from tallyreel.studies.study import READERS, Study

# Schedule the slowest studies first so that faster ones use idle capacity between their stages.
STUDIES = (
    cluster_map.STUDY,
    disagreement.STUDY,
    first_impressions.STUDY,
    activity_bands.STUDY,
    movie_popularity.STUDY,
    user_activity.STUDY,
    movie_scores.STUDY,
    user_scores.STUDY,
    top_rated.STUDY,
)


def run_studies(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_dir: str,
    studies: Sequence[Study] = STUDIES,
    max_workers: int = 3,
) -> DataFrame:
    """Publish each study to its own directory under ``output_dir`` and count the published rows.

    Studies that already completed for the same input files are skipped. The columns of both inputs
    are validated before anything is published. Returns (job, n_rows).
    """
    paths = {"ratings": ratings_path, "movies": movies_path}
    fingerprints = {name: fingerprint(spark, path) for name, path in paths.items()}
    pending = [
        s
        for s in studies
        if not s.is_finished(spark, output_dir, s.label(fingerprints))
    ]
    if pending:
        with scratch_scope(), ExitStack() as stack:
            inputs = {name: READERS[name](spark, path) for name, path in paths.items()}
            cached_ratings = stack.enter_context(
                _cache_partitioned_ratings(inputs["ratings"], pending)
            )
            pool = stack.enter_context(ThreadPoolExecutor(max_workers))

            def publish(study: Study) -> None:
                ratings = cached_ratings.get(study.grouped_by, inputs["ratings"])
                with scratch_scope():
                    study.publish(
                        inputs | {"ratings": ratings},
                        output_dir,
                        study.label(fingerprints),
                    )

            futures = [
                pool.submit(inheritable_thread_target(spark)(publish), s)
                for s in pending
            ]
            for future in futures:
                future.result()
    return union_all(
        study.read(spark, output_dir, label=study.label(fingerprints)).agg(
            lit(study.name).alias("job"), count("*").alias("n_rows")
        )
        for study in studies
    )


@contextmanager
def _cache_partitioned_ratings(
    ratings: DataFrame, studies: Sequence[Study]
) -> Iterator[dict[str, DataFrame]]:
    """Yield cached ratings, repartitioned once per grouping key shared by multiple studies.

    With high-cardinality keys, partial aggregation barely reduces an input split, so each groupBy
    would reshuffle most of the rows. The cache is disk-only to leave memory for the studies.
    """
    key_counts = Counter(study.grouped_by for study in studies)
    cached_ratings = {}
    with ExitStack() as stack:
        for key, partition_fn in (
            ("movie_id", _by_movie),
            ("user_id", _partition_by_user),
        ):
            if key_counts[key] > 1:
                cached_ratings[key] = partition_fn(ratings).persist(
                    StorageLevel.DISK_ONLY
                )
                stack.callback(cached_ratings[key].unpersist)
                cached_ratings[key].count()
        yield cached_ratings


def _by_movie(ratings: DataFrame) -> DataFrame:
    partitioned = find_hot_keys(ratings, "movie_id").deal(ratings, together="user_id")
    # Sorting improves compression and makes floating-point sums deterministic across runs.
    return partitioned.sortWithinPartitions("movie_id", "ts", "user_id", "rating")


def _partition_by_user(ratings: DataFrame) -> DataFrame:
    columns = "user_id", "movie_id", "rating"
    partitioned = find_hot_keys(ratings, "user_id").partition(ratings.select(*columns))
    return partitioned.select(*columns).sortWithinPartitions(*columns)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--ratings", required=True, help="headed CSV file or folder")
    parser.add_argument("--movies", required=True, help="headed CSV file or folder")
    parser.add_argument("--output", required=True, help="folder to publish in")
    args = parser.parse_args(argv)
    spark = build_session("all_studies")
    run_studies(spark, args.ratings, args.movies, args.output).show(truncate=False)


if __name__ == "__main__":
    main()

"""Bootstrap confidence intervals for the metrics reported by the other studies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit, when, zeroifnull

from tallyreel.analytics.cohorts import initial_cohorts
from tallyreel.analytics.disagreement import rating_dispersion
from tallyreel.analytics.selection import filter_not_null
from tallyreel.analytics.trends import yearly_trend
from tallyreel.functions.scores import HIGH_SCORE, round_for_ranking
from tallyreel.functions.series import pearson
from tallyreel.operators.bootstrap import bootstrap_intervals
from tallyreel.operators.frames import literal_rows, union_all, with_summary
from tallyreel.operators.kendall import kendall_tau
from tallyreel.sources.scratch import materialize
from tallyreel.studies.study import RESULT, Study, Tables

# (metric name, sample it is computed on, statistic)
_METRICS = [
    ("spread_pearson", "movies", "pearson"),
    ("spread_tau", "movies", "tau"),
    ("yearly_pearson", "years", "pearson"),
    ("retention", "high_starters", "mean"),
]


def compute(ratings: DataFrame) -> Tables:
    """Estimate three correlations and high-cohort retention, each with a 95% bootstrap interval.

    The secondary table 'answers' holds the yearly correlation and the retention ratio in one row.
    """
    units = materialize(_sampling_units(ratings))
    point_estimates = units.groupBy("sample").agg(
        count("*").alias("n_units"),
        pearson("x", "y").alias("r"),
        avg("y").alias("share"),
    )
    tau_estimate = kendall_tau(units.filter("sample = 'movies'"), "x", "y").select(
        "tau_b"
    )
    measure = col("measure")

    def select_by_measure(
        if_pearson: Column, if_mean: Column, if_tau: Column
    ) -> Column:
        pearson_or_mean = when(measure == "pearson", if_pearson).when(
            measure == "mean", if_mean
        )
        return pearson_or_mean.otherwise(if_tau)

    def ci_bound(side: str) -> Column:
        tau = col("tau_b") + col("tau_shift")[side]
        return select_by_measure(col("pearson")[side], col("mean")[side], tau).alias(
            f"ci_{side}"
        )

    metrics = literal_rows(
        ratings.sparkSession, _METRICS, "figure", "sample", "measure"
    )
    findings = materialize(
        with_summary(metrics, tau_estimate)
        .join(
            point_estimates.join(bootstrap_intervals(units), "sample"), "sample", "left"
        )
        .select(
            "figure",
            zeroifnull("n_units").alias("n_units"),
            select_by_measure(col("r"), col("share"), col("tau_b")).alias("estimate"),
            ci_bound("low"),
            ci_bound("high"),
        )
    )
    summary = (
        findings.groupBy()
        .pivot("figure", ["yearly_pearson", "retention"])
        .max("estimate")
    )
    return {
        RESULT: findings,
        "answers": summary.withColumnRenamed("retention", "retention_ratio"),
    }


def _sampling_units(ratings: DataFrame) -> DataFrame:
    """Return the movie, year and high-cohort samples as (sample, unit, x, y) rows."""
    high_cohort = initial_cohorts(ratings).filter("cohort = 'high'")
    is_retained = (col("lifetime_mean") >= HIGH_SCORE).cast("int")
    samples = {
        "movies": rating_dispersion(ratings).select(
            "movie_id", round_for_ranking("stddev"), "n_ratings"
        ),
        "years": yearly_trend(ratings).select("year", "mean_rating", "n_ratings"),
        "high_starters": high_cohort.select("movie_id", lit(0.0), is_retained),
    }
    labelled_samples = [df.select(lit(name), "*") for name, df in samples.items()]
    units = union_all(df.toDF("sample", "unit", "x", "y") for df in labelled_samples)
    return filter_not_null(units, "x").withColumn("y", col("y").cast("double"))


STUDY = Study("study_findings", compute)

if __name__ == "__main__":
    STUDY.main()

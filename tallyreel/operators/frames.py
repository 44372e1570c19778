"""DataFrame reshaping helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sqrt,
    struct,
)

from tallyreel.session import hot_key_rows, shuffle_partitions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_rows(
    spark: SparkSession, rows: Iterable[tuple], *columns: str
) -> DataFrame:
    """Create a DataFrame from literals, such as a report's fixed rows, without a Python task."""
    structs = [struct(*[lit(v).alias(c) for v, c in zip(row, columns)]) for row in rows]
    return spark.range(0, 1, 1, 1).select(inline(array(*structs)))


def with_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each group's single summary row to its rows. Without ``by``, use a scalar subquery."""
    if by:
        return df.join(summary, list(by))
    summary_struct = summary.select(struct(*summary.columns)).scalar()
    return df.withColumn("_summary", summary_struct).select(*df.columns, "_summary.*")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, splitting very large counts across tasks."""
    spark = df.sparkSession
    count = col(count_col)
    skew_threshold = max(hot_key_rows(spark), 1)
    # The square root keeps both the number of chunks and the chunk size small.
    chunk_size = greatest(ceil(sqrt(count)), lit(skew_threshold))
    chunks = (
        df.filter(count > skew_threshold)
        .withColumn("_start", explode(sequence(lit(0), count - 1, lit(chunk_size))))
        .repartition(shuffle_partitions(spark), *df.columns, "_start")
        .withColumn(count_col, least(count - col("_start"), lit(chunk_size)))
        .drop("_start")
    )
    return (
        df.filter(count.between(1, skew_threshold))
        .unionByName(chunks)
        .withColumn(count_col, explode(sequence(lit(1), count)))
        .drop(count_col)
    )

"""Global and per-group top-k. Each task keeps only its local top rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the ``k`` smallest rows by ``order_by`` (nulls first), ranked from 1 in ``place``."""
    entry = struct(struct(*order_by).alias("key"), struct(*df.columns).alias("row"))
    return (
        df.orderBy(*order_by)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries.row").alias("index", "row"))
        .select((col("index") + 1).alias("place"), "row.*")
    )


def top_k_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    number: str = "place",
) -> DataFrame:
    """Return each group's first ``k`` rows by ``order_by``, ranked from 1 in column ``number``.

    Spark applies the limit on the map side for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), so a hot group needs no salting.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(number, row_number).filter(col(number) <= k)

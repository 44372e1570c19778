"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    grouping_id,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyreel.session import (
    estimate_memory_bounded_tasks,
    fits_broadcast,
    hot_key_rows,
    shuffle_partitions,
)

SALT = "_salt"
# Salt column added by ``HotKeys.deal``. Including it in the grouping keys avoids another shuffle.
PIECE = "_piece"

# Salted groups are hash-partitioned, so keep them smaller than a task to even out collisions.
_PIECES_PER_TASK = 4
# Use enough buckets that a bucket of regular keys stays below the hot key threshold.
_BUCKETS_PER_TASK = 8


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a key, stored as hashes to handle nulls and composite keys uniformly.

    Falsy when there are no hot keys. Which keys are hot affects only performance, never results.
    ``n_rows`` is the total row count of the table that was counted.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    salts: int
    n_rows: int

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def is_hot(self) -> Column:
        return xxhash64(*self.keys).isin(*self.hashes) if self else lit(False)

    @property
    def salted_keys(self) -> list[str]:
        """The join keys for the outputs of ``spread`` and ``replicate``."""
        return [*self.keys, SALT] if self else list(self.keys)

    def renamed(self, *keys: str) -> "HotKeys":
        """Return a copy with the same hot values and different key column names."""
        return replace(self, keys=keys)

    def spread(
        self, facts: DataFrame, salt_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Salt the rows of hot keys by hashing ``salt_by``, or all columns by default."""
        if not self:
            return facts
        # The partition id distributes duplicate rows. Unlike a random salt it does not depend on
        # row order, so salts are deterministic across task retries.
        salt = pmod(
            F.hash(*(salt_by or facts.columns), spark_partition_id()), lit(self.salts)
        )
        return facts.withColumn(SALT, when(self.is_hot, salt).otherwise(0))

    def partition(
        self, facts: DataFrame, salt_by: Sequence[str] | None = None, growth: int = 1
    ) -> DataFrame:
        """Repartition by key, splitting hot keys by salt.

        Partitions are sized to fit in memory after each row expands to about ``growth`` rows.
        """
        n_tasks = estimate_memory_bounded_tasks(
            facts.sparkSession, self.n_rows * growth
        )
        return self.spread(facts, salt_by).repartition(n_tasks, *self.salted_keys)

    def deal(self, facts: DataFrame, together: str) -> DataFrame:
        """Repartition by key, co-locating a hot key's rows with equal ``together`` in one ``PIECE``.

        Rows where ``together`` is null are salted by all columns. If no key is hot, no column is
        added.
        """
        if self:
            salt_hash = when(isnull(together), F.hash(*facts.columns)).otherwise(
                F.hash(together)
            )
            salt = pmod(salt_hash, lit(self.salts))
            facts = facts.withColumn(SALT, when(self.is_hot, salt).otherwise(0))
        return self.place(facts)

    def place(self, salted: DataFrame) -> DataFrame:
        """Co-partition salted rows, such as those from ``replicate``, with the output of ``deal``."""
        n_tasks = estimate_memory_bounded_tasks(salted.sparkSession, self.n_rows)
        return salted.repartition(n_tasks, *self.salted_keys).withColumnRenamed(
            SALT, PIECE
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row of a hot key once per salt value."""
        if not self:
            return lookup
        max_salt = when(self.is_hot, self.salts - 1).otherwise(0)
        return lookup.withColumn(SALT, explode(sequence(lit(0), max_salt)))


def split_key_columns(df: DataFrame) -> list[str]:
    """Return the extra grouping columns needed to avoid a shuffle after ``HotKeys.deal``."""
    return [PIECE] if PIECE in df.columns else []


def find_hot_keys(
    df: DataFrame, keys: str | Sequence[str], n_tasks: int | None = None
) -> HotKeys:
    """Find the keys with more rows than the average per task, using exact counts.

    The first job counts rows per hash bucket. Only a bucket above the threshold can contain a hot
    key, so a second job counts the keys in those buckets, if any. Other keys are not shuffled.

    Fewer than ``n_tasks`` keys can exceed the threshold, which bounds what the driver collects.
    """
    keys = (keys,) if isinstance(keys, str) else tuple(keys)
    n_tasks = n_tasks or shuffle_partitions(df.sparkSession)
    key_hash = xxhash64(*keys)
    bucket = pmod(key_hash, lit(n_tasks * _BUCKETS_PER_TASK))
    top_counts = _collect_largest_keys(df, bucket, n_tasks)
    if hot_buckets := _select_hot_keys(keys, top_counts, n_tasks):
        top_counts[1:] = _collect_largest_keys(
            df.filter(bucket.isin(*hot_buckets.hashes)), key_hash, n_tasks
        )[1:]
    return _select_hot_keys(keys, top_counts, n_tasks)


def find_hot_keys_from_counts(
    counts: DataFrame, key: str, count_col: str
) -> tuple[HotKeys, int]:
    """Return the hot keys and the total number of keys, given one row count per key."""
    n_tasks = shuffle_partitions(counts.sparkSession)
    # Map small keys to null so that they are aggregated together before the shuffle.
    large_key_hash = when(
        col(count_col) > hot_key_rows(counts.sparkSession), xxhash64(key)
    )
    top_counts = (
        counts.select(large_key_hash.alias("key"), count_col)
        .rollup("key")
        .agg(F.sum(count_col), count("*"), grouping_id())
        .toDF("key", "size", "n_keys", "is_total")
        .filter("key IS NOT NULL OR is_total = 1")
        .orderBy(desc("size"), "key")
        .take(n_tasks)
    )
    return _select_hot_keys((key,), top_counts, n_tasks), (
        top_counts[0].n_keys if top_counts else 0
    )


def _collect_largest_keys(df: DataFrame, key: Column, n_tasks: int) -> list[Row]:
    # The rollup adds the grand total as a row with a null key, which sorts first.
    return (
        df.select(key.alias("key"))
        .rollup("key")
        .agg(count("*").alias("size"))
        .filter(f"key IS NULL OR size > {hot_key_rows(df.sparkSession)}")
        .orderBy(desc("size"), "key")
        .take(n_tasks)
    )


def _select_hot_keys(
    keys: tuple[str, ...], top_counts: list[Row], n_tasks: int
) -> HotKeys:
    """Build ``HotKeys`` from ``top_counts``: the total row count, then the largest key counts."""
    n_rows = top_counts[0].size if top_counts else 0
    hot_counts = [row for row in top_counts[1:] if row.size * n_tasks > n_rows]
    n_salts = (
        math.ceil(_PIECES_PER_TASK * n_tasks * hot_counts[0].size / n_rows)
        if hot_counts
        else 1
    )
    return HotKeys(keys, tuple(row.key for row in hot_counts), n_salts, n_rows)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Join skewed ``facts`` to a ``lookup`` table of any size, salting the hot keys.

    Adaptive query execution cannot split a hot key when the lookup side is an aggregate on that
    key, which is the usual case here. Spark still broadcasts the lookup if it is small enough.
    ``on`` may be the hot keys of a table upstream of ``facts``, which avoids recounting.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the salted lookup rows.")
    hot_keys = on if isinstance(on, HotKeys) else find_hot_keys(facts, on)
    return (
        hot_keys.spread(facts)
        .join(hot_keys.replicate(lookup), hot_keys.salted_keys, how)
        .drop(SALT)
    )


def join_sized_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    n_lookup_rows: int,
    on: str | list[str] | HotKeys,
    how: str = "inner",
    bytes_per_row: int = 64,
) -> DataFrame:
    """Broadcast join a fixed-width lookup of known size if it fits, otherwise use ``join_lookup``.

    Choosing the broadcast up front avoids both counting and shuffling ``facts``.
    """
    if fits_broadcast(facts.sparkSession, n_lookup_rows, bytes_per_row):
        join_keys = list(on.keys) if isinstance(on, HotKeys) else on
        return facts.join(broadcast(lookup), join_keys, how)
    return join_lookup(facts, lookup, on, how)

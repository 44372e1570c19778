"""Filter a large stored table by the keys in a small batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallyreel.session import fits_broadcast

_MAX_PUSHDOWN_VALUES = 10_000


def filter_by_batch_keys(
    df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose integer ``keys`` appear in the materialized ``batch_df``.

    Up to 10,000 values of the first key are pushed down to the scan. If the table was written
    sorted by that key, Parquet skips the row groups that contain none of them.
    """
    batch_keys = batch_df.select(*keys).dropna()
    key_counts = batch_keys.groupBy(keys[0]).count().take(_MAX_PUSHDOWN_VALUES + 1)
    if len(key_counts) > _MAX_PUSHDOWN_VALUES:
        n_key_rows = batch_keys.count()
    else:
        n_key_rows = sum(n for _, n in key_counts)
        literals = [f"{value}L" for value, _ in key_counts]
        df = df.filter(f"{keys[0]} IN ({', '.join(literals) or 'NULL'})")
        if len(keys) == 1:
            return df
    return df.join(broadcast_if_small(batch_keys, n_key_rows), list(keys), "left_semi")


def broadcast_if_small(
    df: DataFrame, n_rows: int, bytes_per_row: int = 64
) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` fixed-width rows fit under the broadcast threshold."""
    return (
        broadcast(df) if fits_broadcast(df.sparkSession, n_rows, bytes_per_row) else df
    )

"""Commit labels for the historical load and feed batches in a versioned table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    lit,
    map_from_arrays,
    xxhash64,
)

from tallyreel.sources.versioned import Commit, VersionedTable

HISTORY = "history"
_FEED = "feed"


def get_pending_loads(table: VersionedTable, feed: DataFrame) -> dict[int, str]:
    """Return a label for each ``batch_no`` not yet committed with its current set of deliveries.

    The label includes a fingerprint of the delivery ids, so an exact replay is skipped, while a
    batch that was incomplete when it was loaded becomes pending again.
    """
    fingerprint = F.hex(bit_xor(xxhash64("delivery_id")))
    label = concat_ws(":", lit(_FEED), "batch_no", count("*"), fingerprint)
    committed_labels = {commit.label for commit in table.commits()}
    labels = sorted(feed.groupBy("batch_no").agg(label).collect())
    return {
        batch_no: label for batch_no, label in labels if label not in committed_labels
    }


def append_loads(
    table: VersionedTable, loads: Mapping[int, str], df: DataFrame
) -> None:
    """Commit the rows of each ``batch_no`` in ``loads`` under that batch's label."""
    if loads:
        labels = list(loads.values())
        label_by_batch = map_from_arrays(lit(list(loads)), lit(labels))
        table.append_batches(labels, df, label_by_batch[col("batch_no")])


def batch_number(commit: Commit) -> int | None:
    """Return the commit's feed batch number, or None if it is not a feed load."""
    kind, *details = commit.label.split(":")
    return int(details[0]) if kind == _FEED else None

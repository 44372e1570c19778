"""Level-wise frequent itemset mining with bitmap-based support counting.

Owners are hashed into blocks, and each block stores one owner bitmap per item. A candidate's
support is the population count of the bitwise AND of its items' bitmaps, summed over the blocks.
No task has to hold all owners of an item, and a very large basket costs only one bit per item,
whereas it would cause a stack overflow in MLlib's FP-tree.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    element_at,
    explode,
    lit,
    pmod,
    sequence,
    size,
)

from tallyreel.operators.frames import union_all
from tallyreel.operators.skew import join_sized_lookup
from tallyreel.sources.scratch import materialize

_OWNERS_PER_BLOCK = 32_768
_CANDIDATES_PER_TASK = 100_000
_CANDIDATES_AT_ONCE = 512


def frequent_itemsets(
    owner_items: DataFrame, n_owners: int, min_count: int
) -> DataFrame:
    """Return each sorted set of ``items`` with at least ``min_count`` owners, and its ``count``.

    ``owner_items`` must contain distinct BIGINT (owner, item) pairs for ``n_owners`` owners.
    """
    owner_items = owner_items.toDF("owner", "item")
    is_frequent = col("count") >= min_count
    n_blocks = math.ceil(n_owners / _OWNERS_PER_BLOCK)
    frequent_items = materialize(
        owner_items.groupBy("item").count().filter(is_frequent)
    )
    bitmaps = materialize(
        join_sized_lookup(
            owner_items, frequent_items, frequent_items.count(), "item", "left_semi"
        )
        .withColumn("block", _hash_partition_id(n_blocks, "owner"))
        .groupBy("block")
        .applyInArrow(_to_bitmaps, "block INT, item BIGINT, words ARRAY<BIGINT>")
    )
    levels = [frequent_items.select(array("item").alias("items"), "count")]
    while n_candidates := (
        candidates := materialize(_generate_candidates(levels[-1]))
    ).count():
        n_chunks = math.ceil(n_candidates / _CANDIDATES_PER_TASK)
        chunked = candidates.withColumn("chunk", _hash_partition_id(n_chunks, "items"))
        left = chunked.withColumn("block", _explode_partition_ids(n_blocks)).groupBy(
            "block", "chunk"
        )
        right = bitmaps.withColumn("chunk", _explode_partition_ids(n_chunks)).groupBy(
            "block", "chunk"
        )
        counts = left.cogroup(right).applyInArrow(
            _count, "items ARRAY<BIGINT>, count BIGINT"
        )
        totals = counts.groupBy("items").agg(F.sum("count").alias("count"))
        levels.append(materialize(totals.filter(is_frequent)))
    return union_all(levels)


def _hash_partition_id(n_partitions: int, key: str) -> Column:
    return pmod(F.hash(key), lit(max(n_partitions, 1)))


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _generate_candidates(itemsets: DataFrame) -> DataFrame:
    """Return the union of each pair of frequent itemsets that differ only in their last item."""
    split = itemsets.select(
        F.slice("items", 1, size("items") - 1), element_at("items", -1)
    )
    return (
        split.toDF("stem", "a")
        .join(split.toDF("stem", "b"), "stem")
        .filter("a < b")
        .select(concat("stem", array("a", "b")).alias("items"))
    )


def _to_bitmaps(block: pa.Table) -> pa.Table:
    items, item_idx = np.unique(block["item"].to_numpy(), return_inverse=True)
    owner_idx = np.unique(block["owner"].to_numpy(), return_inverse=True)[1]
    words = np.zeros((len(items), owner_idx.max() // 64 + 1), np.int64)
    np.bitwise_or.at(words, (item_idx, owner_idx // 64), 1 << owner_idx % 64)
    return pa.table(
        {"block": block["block"][: len(items)], "item": items, "words": list(words)}
    )


def _count(candidates: pa.Table, bitmaps: pa.Table) -> pa.Table:
    counts = np.zeros(len(candidates), np.int64)
    if len(candidates) and len(bitmaps):
        # Items missing from this block map to a trailing row of zeros.
        words = np.pad(np.stack(bitmaps["words"].to_numpy()), [(0, 1), (0, 0)]).view(
            np.uint64
        )
        item_idx = pc.index_in(pc.list_flatten(candidates["items"]), bitmaps["item"])
        rows = item_idx.fill_null(-1).to_numpy().reshape(len(candidates), -1)
        for start in range(0, len(rows), _CANDIDATES_AT_ONCE):
            batch = slice(start, start + _CANDIDATES_AT_ONCE)
            counts[batch] = np.bitwise_count(
                np.bitwise_and.reduce(words[rows[batch].T])
            ).sum(axis=1)
    return pa.table({"items": candidates["items"], "count": counts}).filter(counts > 0)

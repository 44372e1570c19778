"""Pack documents into full training sequences with balanced compute cost.

With attention masked to each document, a piece of ``n`` tokens costs ``n + n^2 / crossover``.
Two full sequences can therefore differ in cost, and a training step waits for the most expensive.
Pieces are assigned longest first, each to the lowest-cost sequence with enough free capacity.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    inline,
    lit,
    octet_length,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from tallyreel.llm.batches import map_rows, chunk_by_size, sanitize_text
from tallyreel.llm.tokens import TOKEN_DTYPE, Vocabulary
from tallyreel.session import shuffle_partitions

_SEQUENCES_SCHEMA = """
    sequence_id BIGINT, n_tokens BIGINT, cost DOUBLE, input_ids BINARY,
    pieces ARRAY<STRUCT<
        doc_id: BIGINT, start: BIGINT, length: BIGINT, doc_tokens: BIGINT, offset: BIGINT>>
"""
# Per-row overhead in bytes, so that a pool of empty texts is also bounded in size.
_ROW_BYTES = 64


class Piece(NamedTuple):
    doc: int
    start: int
    length: int


@dataclass(frozen=True)
class PackingConfig:
    """``crossover`` is the length at which attention costs as much as the rest of the model."""

    capacity: int = 1024
    crossover: float = 4096.0
    end_id: int = 0
    pad_id: int = 0

    def cost(self, length: int) -> float:
        return length + length * length / self.crossover

    def padding(self, n_tokens: int) -> int:
        """Return the padding needed to reach capacity, or 0 if ``n_tokens`` is a power of two."""
        return 0 if n_tokens.bit_count() == 1 else self.capacity - n_tokens


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    config: PackingConfig = PackingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    phase: Column | None = None,
    n_phases: int = 1,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    The columns are ``sequence_id``, ``n_tokens``, ``cost``, ``input_ids`` and ``pieces``.
    ``input_ids`` holds the padded token ids as little-endian 32-bit integers. A single shuffle
    hash-partitions documents into pools of about ``pool_bytes``. Each task encodes and packs one
    pool at a time, wasting less than one sequence per pool. To preserve curriculum order, pass a
    zero-based ``phase`` that splits the rows into ``n_phases`` phases of similar size; sequence ids
    then increase with the phase, at pool granularity.

    Every row is a document, including duplicates and rows with a null id. A null or empty text
    encodes to just ``end_id``, and a long text spans as many sequences as needed. Ties are broken
    by hash and id, so the result is independent of input partitioning. Empty input produces no
    sequences.
    """
    rows = docs.select(
        col(doc_id).cast("bigint").alias("id"),
        sanitize_text(text).cast("binary").alias("text"),
        (lit(0) if phase is None else coalesce(phase, lit(0))).alias("phase"),
    )
    n_bytes = rows.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
    n_pools = math.ceil(n_bytes / pool_bytes)
    n_partitions = min(n_pools, shuffle_partitions(docs.sparkSession))
    hash_fraction = shiftrightunsigned(xxhash64("id", "text"), 32) / 2.0**32
    pool = floor((col("phase") + col("draw")) / n_phases * n_pools)
    partitioned = (
        rows.withColumn("draw", hash_fraction)
        .withColumn("pool", pool)
        .repartitionById(
            n_partitions, (col("pool") * n_partitions / n_pools).cast("int")
        )
        .sortWithinPartitions("pool", "draw", "id")
        .select("pool", "id", "text")
    )

    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for pool_id, pool_rows in groupby(rows, itemgetter(0)):
            chunks = chunk_by_size(
                pool_rows, 2 * pool_bytes, lambda row: len(row[2]) + _ROW_BYTES
            )
            sequences = (
                row for chunk in chunks for row in _pack_pool(chunk, vocabulary, config)
            )
            yield from (
                (seq_id, *row) for seq_id, row in enumerate(sequences, pool_id << 32)
            )

    return map_rows(partitioned, pack_partition, _SEQUENCES_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per document piece, with its sequence position, token ``ids`` and checksum."""
    first_byte = col("offset") * TOKEN_DTYPE.itemsize + 1
    n_bytes = col("length") * TOKEN_DTYPE.itemsize
    token_ids = substring("input_ids", first_byte, n_bytes).alias("ids")
    checksum = crc32(token_ids).alias("ids_crc32")
    return sequences.select("sequence_id", "input_ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        token_ids,
    )


def bin_pack(lengths: Sequence[int], config: PackingConfig) -> list[list[Piece]]:
    """Pack documents of the given lengths into the minimum number of sequences.

    Documents longer than a sequence are split at its capacity. Otherwise a document is split only
    if it fits in no sequence: it fills the one with the most free space, and the remainder is
    requeued with the shorter pieces.
    """
    capacity = config.capacity
    full_bins = [
        [Piece(doc, start, capacity)]
        for doc, n in enumerate(lengths)
        for start in range(0, n - capacity + 1, capacity)
    ]
    piece_heap = sorted(
        (-remainder, doc, n - remainder)
        for doc, n in enumerate(lengths)
        if (remainder := n % capacity)
    )
    shared_bins: list[list[Piece]] = [
        [] for _ in range(math.ceil(sum(lengths) / capacity) - len(full_bins))
    ]
    # Sequences stay in a max-heap on free space until the pieces are short enough to fit.
    space_heap = [(-capacity, 0.0, index) for index in range(len(shared_bins))]
    cost_heap = []
    while piece_heap:
        neg_length, doc, start = heapq.heappop(piece_heap)
        length = -neg_length
        while space_heap and (-space_heap[0][0] >= length or not cost_heap):
            neg_free_space, cost, index = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, index, -neg_free_space))
        cost, index, free_space = heapq.heappop(cost_heap)
        n_packed = min(length, free_space)
        shared_bins[index].append(Piece(doc, start, n_packed))
        if n_packed < free_space:
            heapq.heappush(
                space_heap, (n_packed - free_space, cost + config.cost(n_packed), index)
            )
        if n_packed < length:
            heapq.heappush(piece_heap, (n_packed - length, doc, start + n_packed))
    return full_bins + shared_bins


def _pack_pool(
    rows: list[tuple], vocabulary: Vocabulary, config: PackingConfig
) -> Iterator[tuple]:
    _, doc_ids, texts = zip(*rows)
    token_ids, bounds = vocabulary.encode(texts)
    token_ids = np.insert(token_ids, bounds[1:], config.end_id).astype(
        TOKEN_DTYPE, copy=False
    )
    doc_starts = (bounds + np.arange(len(bounds))).tolist()
    lengths = (np.diff(bounds) + 1).tolist()
    pad_ids = np.full(config.capacity, config.pad_id, TOKEN_DTYPE)
    for sequence in bin_pack(lengths, config):
        offset, token_slices, pieces = 0, [], []
        for doc, start, length in sequence:
            token_slices.append(token_ids[doc_starts[doc] + start :][:length])
            pieces.append((doc_ids[doc], start, length, lengths[doc], offset))
            offset += length
        cost = sum(config.cost(piece.length) for piece in sequence)
        yield offset, cost, b"".join(
            [*token_slices, pad_ids[: config.padding(offset)]]
        ), pieces

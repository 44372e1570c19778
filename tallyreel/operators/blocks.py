"""Iterative aggregations over a block-partitioned sparse matrix, without reshuffling its entries.

Rows and columns are hash-partitioned into blocks, and the entries of each block pair are cached as
a packed tile. A key's vector is sent once to each block in which it has entries: compressed,
without its key, and never through the driver. Shuffle volume per pass is therefore proportional to
the number of keys times the small number of blocks that each key appears in.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, pmod, when, xxhash64
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tallyreel.operators.skew import HotKeys
from tallyreel.operators.vectors import (
    BatchFunction,
    to_matrix,
    to_vectors,
    pack_array,
    unpack_array,
)
from tallyreel.sources.scratch import IterationCheckpoint, materialize

_MIN_ENTRIES_PER_BLOCK = 50_000
_MAX_ENTRIES_PER_BLOCK = 8_000_000
_ENTRIES_PER_BATCH = 1_000_000
_KEYS_PER_BATCH = 65_536
_PIECES_SCHEMA = "block INT, peer INT, own BINARY, other BINARY, value BINARY"
_TILES_SCHEMA = "block INT, peer INT, keys BINARY, peer_keys BINARY, own BINARY, other BINARY, value BINARY"
_MESSAGES_SCHEMA = "block INT, peer INT, vectors BINARY, present BINARY, wanted BINARY"
_RELAY_SCHEMA = "block INT, peer INT, vectors BINARY, rest BINARY"
_REPLIES_SCHEMA = "block INT, peer INT, vectors BINARY, present BINARY, squares BINARY"


@dataclass(frozen=True)
class SumSpec:
    """Specification of the sums to compute over each key's entries.

    ``terms`` takes the entry values and an iterator over the components of the opposite keys'
    vectors, and yields one array per sum. ``finish`` converts the final sums, one row per key,
    into vectors.
    """

    terms: Callable[[np.ndarray, Iterator[np.ndarray]], Iterable[np.ndarray]]
    finish: BatchFunction = np.asarray


PRODUCT = SumSpec(
    lambda values, components: (values * component for component in components)
)


def blocks_for(entries: DataFrame, n_entries: int) -> int:
    """Return the number of blocks: at most one per core, unless more are needed to fit in memory.

    The count is kept low because vectors are replicated to each block.
    """
    cores = entries.sparkSession.sparkContext.defaultParallelism
    parallelism = min(cores, n_entries // _MIN_ENTRIES_PER_BLOCK + 1)
    return parallelism * max(
        math.ceil(n_entries / _MAX_ENTRIES_PER_BLOCK / parallelism), 1
    )


class BlockedMatrix:
    """Sparse matrix of (BIGINT row key, BIGINT column key, ``value``), cached in a ``with`` block.

    The entries of ``hot_keys`` are spread across all blocks. Lost tiles are recomputed from
    ``entries``. If there are no hot rows, ``levels`` may provide a ``level`` for every row, an
    offset that is subtracted from the row's values.
    """

    def __init__(
        self,
        entries: DataFrame,
        row: str,
        column: str,
        n_blocks: int,
        hot_keys: Sequence[HotKeys],
        levels: DataFrame | None = None,
    ):
        self.row = row
        self.column = column
        self.n_blocks = n_blocks
        self._hot = {hot.keys[0]: hot.is_hot for hot in hot_keys if hot}
        salted_block = self._block(row, column)
        block, peer = (
            when(self._hot.get(key, lit(False)), salted_block).otherwise(
                self._block(key)
            )
            for key in (column, row)
        )
        pieces = (
            entries.select(block, peer, column, row, col("value").cast("double"))
            .toDF("block", "peer", "own", "other", "value")
            .mapInArrow(_pieces, _PIECES_SCHEMA)
        )
        by_column = self._placed(self._cut(pieces, levels))
        transposed = by_column.select(
            "peer", "block", "peer_keys", "other", "own", "value"
        )
        transposed = transposed.toDF("block", "peer", "keys", "own", "other", "value")
        self._tiles = {column: by_column, row: self._placed(transposed)}
        self._row_keys = self._placed(transposed.select("block", "peer", "keys"))
        self._relay_loop = IterationCheckpoint()

    def __enter__(self) -> "BlockedMatrix":
        for df in (*self._tiles.values(), self._row_keys):
            df.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        for df in (self._row_keys, *reversed(self._tiles.values())):
            df.unpersist()

    @property
    def has_hot_keys(self) -> bool:
        return bool(self._hot)

    def gather(
        self,
        source: DataFrame,
        spec: SumSpec,
        save: Callable[[DataFrame], DataFrame] = materialize,
    ) -> DataFrame:
        """Aggregate row vectors into materialized column vectors, or vice versa.

        ``source`` must have a ``vector`` for every key on its side of the matrix.
        """
        source_key, target_key = self.row, self.column
        if source_key not in source.columns:
            source_key, target_key = target_key, source_key
        return self._summed(target_key, self._scatter(source_key, source), spec, save)

    def relay(
        self,
        rows: DataFrame,
        forward: SumSpec,
        width: int,
        backward: SumSpec,
        save: Callable[[DataFrame], DataFrame] = materialize,
    ) -> tuple[DataFrame, DataFrame]:
        """Run ``gather`` to the columns, then gather their first ``width`` components to the rows.

        Unless there are hot columns, the column vectors are forwarded by the tasks that compute
        them, without being materialized. Returns the row vectors, and vectors that sum to the
        totals of the remaining components.
        """
        if self.column in self._hot:
            columns = self.gather(rows, forward, self._relay_loop.save)
            leading = columns.withColumn("vector", F.slice("vector", 1, width))
            remainder = F.slice("vector", width + 1, F.size("vector")).alias("vector")
            return self.gather(leading, backward, save), columns.select(remainder)

        def relay_vectors(tiles: pa.Table, received: pa.Table) -> pa.Table:
            return _build_relay_messages(
                _pair_tiles_with_messages(tiles, received), forward, width
            )

        messages = (
            self._tile_groups(self.column, "keys", "own", "other", "value")
            .cogroup(self._scatter(self.row, rows))
            .applyInArrow(relay_vectors, _RELAY_SCHEMA)
        )
        summed = self._summed(self.row, self._grouped(messages), backward, save)
        is_remainder = isnull(self.row)
        return summed.filter(~is_remainder), summed.filter(is_remainder).select(
            "vector"
        )

    def _scatter(self, key: str, source: DataFrame) -> GroupedData:
        hot_key_blocks = when(
            self._hot.get(key, lit(False)), lit(list(range(self.n_blocks)))
        )
        block = explode(hot_key_blocks.otherwise(F.array(self._block(key)))).alias(
            "block"
        )
        return self._send(key, self._grouped(source.select(key, "vector", block)))

    def _summed(
        self,
        key: str,
        messages: GroupedData,
        spec: SumSpec,
        save: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        schema = f"{key} BIGINT, vector ARRAY<DOUBLE>"
        is_hot = self._hot.get(key)

        def sum_block(tiles: pa.Table, received: pa.Table) -> pa.Table:
            keys, totals = _sum_by_key(_pair_tiles_with_messages(tiles, received), spec)
            return _append_remainder_row(
                pa.table({key: keys, "vector": to_vectors(totals)}), received
            )

        def finalize_complete_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_partial = batch["partial"].to_numpy(zero_copy_only=False)
                yield batch.filter(is_partial).drop_columns("partial")
                if complete := batch.filter(~is_partial):
                    vectors = to_vectors(spec.finish(to_matrix(complete["vector"])))
                    yield pa.record_batch(
                        [complete[key], vectors], batch.schema.remove(2)
                    )

        def sum_and_finalize(tiles: pa.Table, received: pa.Table) -> pa.Table:
            keys, totals = _sum_by_key(_pair_tiles_with_messages(tiles, received), spec)
            vectors = to_vectors(_finalize_sums(totals, spec))
            return _append_remainder_row(
                pa.table({key: keys, "vector": vectors}), received
            )

        def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
            total = np.sort(_vector_matrix(partial_sums), axis=0).sum(
                axis=0, keepdims=True
            )
            return pa.table(
                {key: partial_sums[key][:1], "vector": to_vectors(spec.finish(total))}
            )

        cogrouped = self._tile_groups(key, "keys", "own", "other", "value").cogroup(
            messages
        )
        if is_hot is None:
            return save(cogrouped.applyInArrow(sum_and_finalize, schema))
        sums = cogrouped.applyInArrow(sum_block, schema).withColumn(
            "partial", is_hot | isnull(key)
        )
        saved = save(sums.mapInArrow(finalize_complete_sums, schema))
        return saved.filter(~is_hot).union(
            materialize(
                saved.filter(is_hot)
                .groupBy(key)
                .applyInArrow(merge_partial_sums, schema)
            )
        )

    def round_trip(
        self, rows: DataFrame, forward: SumSpec, backward: SumSpec
    ) -> DataFrame:
        """Replace every row's ``vector`` by gathering it to the columns and then back.

        Without hot keys, the column vectors stay local to their tasks. In that case, rows whose
        optional ``wanted`` flag is false get zeros, as do components with a 0 in a row's optional
        ``needed`` array. The result then also has a ``squares`` column, null in most rows, whose
        total is the per-component sum of squares of the column vectors.
        """
        if self._hot:
            row_vectors = self.gather(self.gather(rows, forward), backward)
            return rows.drop("vector").join(row_vectors.hint("merge"), self.row)

        def build_replies(tiles: pa.Table, received: pa.Table) -> pa.Table:
            return _build_replies(
                _pair_tiles_with_messages(tiles, received), forward, backward
            )

        def merge_replies(block_rows: pa.Table, replies: pa.Table) -> pa.Table:
            return _merge_replies(
                block_rows.sort_by(key).drop_columns(["block", "vector"]),
                replies,
                backward,
            )

        key = self.row
        vector_type = ArrayType(DoubleType())
        new_fields = [
            StructField("vector", vector_type),
            StructField("squares", vector_type),
        ]
        partitioned = rows.withColumn("block", self._block(key)).repartitionById(
            self.n_blocks, "block"
        )
        replies = (
            self._tile_groups(self.column, "keys", "own", "other", "value")
            .cogroup(self._send(key, _group_by_block(partitioned)))
            .applyInArrow(build_replies, _REPLIES_SCHEMA)
        )
        return (
            _group_by_block(partitioned)
            .cogroup(self._grouped(replies))
            .applyInArrow(
                merge_replies, StructType([*rows.drop("vector").schema, *new_fields])
            )
        )

    def _cut(self, pieces: DataFrame, levels: DataFrame | None) -> DataFrame:
        """Build tiles from pieces, cogrouping any ``levels`` by row block to avoid a join."""
        if levels is None:
            by_tile = pieces.repartitionById(self.n_blocks, "block").groupBy(
                "block", "peer"
            )
            return by_tile.applyInArrow(
                lambda tile_pieces: _build_tile(tile_pieces), _TILES_SCHEMA
            )

        def build_tiles(packed: pa.Table, offsets: pa.Table) -> pa.Table:
            blocks, offsets = packed["block"].to_numpy(), offsets.sort_by("key")
            tiles = [
                _build_tile(packed.filter(blocks == block), offsets)
                for block in np.unique(blocks)
            ]
            return pa.concat_tables([_to_packed_table([], _TILES_SCHEMA), *tiles])

        row_levels = levels.select(self._block(self.row), self.row, "level").toDF(
            "peer", "key", "level"
        )
        grouped_pieces, grouped_levels = (
            df.repartitionById(self.n_blocks, "peer").groupBy("peer")
            for df in (pieces, row_levels)
        )
        return grouped_pieces.cogroup(grouped_levels).applyInArrow(
            build_tiles, _TILES_SCHEMA
        )

    def _send(self, key: str, grouped_vectors: GroupedData) -> GroupedData:
        def build_messages(block_rows: pa.Table, tiles: pa.Table) -> pa.Table:
            return _build_messages(block_rows, key, tiles)

        routes = (
            _group_by_block(self._row_keys)
            if key == self.row
            else self._tile_groups(key, "keys")
        )
        return self._grouped(
            grouped_vectors.cogroup(routes).applyInArrow(
                build_messages, _MESSAGES_SCHEMA
            )
        )

    def _tile_groups(self, key: str, *columns: str) -> GroupedData:
        return _group_by_block(self._tiles[key].select("block", "peer", *columns))

    def _block(self, *keys: str) -> Column:
        return pmod(xxhash64(*keys), lit(self.n_blocks)).cast("int")

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.n_blocks, "block").sortWithinPartitions("block")

    def _grouped(self, df: DataFrame) -> GroupedData:
        return _group_by_block(df.repartitionById(self.n_blocks, "block"))


def _group_by_block(df: DataFrame) -> GroupedData:
    """Group by block, re-aliasing columns so ``df`` can be cogrouped with a derived DataFrame."""
    return df.toDF(*df.columns).groupBy("block")


def _vector_matrix(rows: pa.Table) -> np.ndarray:
    return to_matrix(rows["vector"].combine_chunks())


def _to_packed_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows of two block IDs followed by packed arrays."""
    names = [field.split()[0] for field in schema.split(",")]
    fields = [
        (name, pa.binary() if i > 1 else pa.int32()) for i, name in enumerate(names)
    ]
    return pa.Table.from_pylist(
        [dict(zip(names, row)) for row in rows], pa.schema(fields)
    )


def _packed_rows_by_peer(table: pa.Table) -> dict[int, dict]:
    """Index a block's rows by peer, without copying the packed arrays."""
    rows = table.select(["block", "peer"]).to_pylist()
    for name in table.column_names[2:]:
        for row, packed in zip(rows, table[name]):
            row[name] = memoryview(packed.as_buffer())
    return {row["peer"]: row for row in sorted(rows, key=lambda row: row["peer"])}


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the entries by tile before they are shuffled."""
    pending, size = [], 0
    for batch in batches:
        pending.append(batch)
        if (size := size + len(batch)) >= _ENTRIES_PER_BATCH:
            yield from _split_by_tile(pending)
            pending, size = [], 0
    if size:
        yield from _split_by_tile(pending)


def _split_by_tile(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    block, peer, keys, peer_keys, values = (
        c.to_numpy() for c in pa.Table.from_batches(batches).columns
    )
    order = np.lexsort((peer_keys, peer, block))
    boundaries = np.flatnonzero(np.diff(block[order]) | np.diff(peer[order])) + 1
    pieces = [
        (
            block[idx[0]],
            peer[idx[0]],
            *(pack_array(array[idx]) for array in (keys, peer_keys, values)),
        )
        for idx in np.split(order, boundaries)
    ]
    return _to_packed_table(pieces, _PIECES_SCHEMA).to_batches()


def _build_tile(pieces: pa.Table, levels: pa.Table | None = None) -> pa.Table:
    """Pack each side's sorted keys and the entries as indices into them, in deterministic order."""
    own, other, values = (
        np.concatenate([unpack_array(piece) for piece in pieces[name].to_pylist()])
        for name in ("own", "other", "value")
    )
    keys, own = np.unique(own.astype(np.int64), return_inverse=True)
    peer_keys, other = np.unique(other.astype(np.int64), return_inverse=True)
    if levels is not None:
        level_idx = levels["key"].to_numpy().searchsorted(peer_keys)
        values = values - levels["level"].to_numpy()[level_idx][other]
    order = np.argsort(other * len(keys) + own)
    indices = (side[order].astype(np.int32) for side in (own, other))
    arrays = keys, peer_keys, *indices, values[order]
    tile_id = pieces["block"][0].as_py(), pieces["peer"][0].as_py()
    return _to_packed_table([(*tile_id, *map(pack_array, arrays))], _TILES_SCHEMA)


def _build_messages(rows: pa.Table, key: str, tiles: pa.Table) -> pa.Table:
    """Build one message per tile in a block, holding the vectors of its keys in key order."""
    if not tiles:
        return _to_packed_table([], _MESSAGES_SCHEMA)
    order = np.argsort(rows[key].to_numpy())
    keys = rows[key].to_numpy()[order]
    vectors = _downcast_binary_vectors(_vector_matrix(rows))[order]
    messages = []
    sums_mask = _requested_sums_mask(rows)[order]
    row_mask = sums_mask.any(axis=1)
    for tile in tiles.to_pylist():
        present = np.zeros(len(keys), bool)
        present[keys.searchsorted(unpack_array(tile["keys"]))] = True
        arrays = vectors[present], present & row_mask, sums_mask[present]
        messages.append((tile["peer"], tile["block"], *map(pack_array, arrays)))
    return _to_packed_table(messages, _MESSAGES_SCHEMA)


def _requested_sums_mask(rows: pa.Table) -> np.ndarray:
    """Return a mask of each row's requested sums: one flag per sum, or a single flag for all."""
    mask = np.ones((len(rows), 1), bool)
    if "needed" in rows.column_names:
        mask = to_matrix(rows["needed"].combine_chunks()) != 0
    if "wanted" in rows.column_names:
        mask &= rows["wanted"].to_numpy()[:, None]
    return mask


def _downcast_binary_vectors(vectors: np.ndarray) -> np.ndarray:
    """Downcast to one-byte booleans if all values are 0 or 1, as in membership vectors."""
    flags = vectors.astype(bool)
    return flags if (flags == vectors).all() else vectors


def _pair_tiles_with_messages(tiles: pa.Table, received: pa.Table) -> list[dict]:
    """Pair each tile with its message, in a fixed order so floating-point sums are reproducible."""
    messages = _packed_rows_by_peer(received)
    return [tile | messages[peer] for peer, tile in _packed_rows_by_peer(tiles).items()]


def _sum_by_key(tiles: list[dict], spec: SumSpec) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's keys and one row of sums per key."""
    keys = np.sort(np.concatenate([unpack_array(tile["keys"]) for tile in tiles]))
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    totals = []
    for tile in tiles:
        key_idx, peer_idx = (
            unpack_array(tile[side]).astype(np.intp) for side in ("own", "other")
        )
        positions = keys.searchsorted(unpack_array(tile["keys"]))
        components = (
            component.astype(float)[peer_idx]
            for component in unpack_array(tile["vectors"]).T
        )
        for i, term in enumerate(spec.terms(unpack_array(tile["value"]), components)):
            if i == len(totals):
                totals.append(np.zeros(len(keys)))
            totals[i][positions] += np.bincount(key_idx, term)
    stacked = np.empty((len(totals), len(keys)))
    for total in stacked[::-1]:
        total[:] = totals.pop()
    return keys, stacked.T


def _finalize_sums(totals: np.ndarray, spec: SumSpec) -> np.ndarray:
    if spec.finish is np.asarray:
        return totals
    starts = range(0, len(totals), _KEYS_PER_BATCH)
    return np.vstack(
        [spec.finish(totals[start : start + _KEYS_PER_BATCH]) for start in starts]
    )


def _build_relay_messages(tiles: list[dict], forward: SumSpec, width: int) -> pa.Table:
    """Build one message per tile with the first ``width`` components of its keys' vectors.

    Only the first message includes the totals of the remaining components, so they count once.
    """
    keys, totals = _sum_by_key(tiles, forward)
    vectors = _finalize_sums(totals, forward)
    messages = []
    remainder = vectors[:, width:].sum(axis=0)
    for tile in tiles:
        leading = vectors[keys.searchsorted(unpack_array(tile["keys"])), :width]
        messages.append(
            (tile["peer"], tile["block"], pack_array(leading), pack_array(remainder))
        )
        remainder = np.zeros_like(remainder)
    return _to_packed_table(messages, _RELAY_SCHEMA)


def _append_remainder_row(summed: pa.Table, received: pa.Table) -> pa.Table:
    """Append a null-key row with the remainder totals from relay messages, if present."""
    if "rest" not in received.column_names:
        return summed
    remainder = sum(
        unpack_array(message["rest"])
        for message in _packed_rows_by_peer(received).values()
    )
    return pa.concat_tables(
        [summed, pa.table([[None], [remainder]], schema=summed.schema)]
    )


def _build_replies(tiles: list[dict], forward: SumSpec, backward: SumSpec) -> pa.Table:
    """Compute a column block's partial sums for the requested rows in each of its tiles."""
    keys, totals = _sum_by_key(tiles, forward)
    vectors = _finalize_sums(totals, forward)
    replies = []
    squares = np.einsum("ij,ij->j", vectors, vectors)
    for tile in tiles:
        sums_mask, row_idx = unpack_array(tile["wanted"]), unpack_array(tile["other"])
        row_mask = sums_mask.any(axis=1)
        entry_mask = row_mask[row_idx]
        col_idx = keys.searchsorted(unpack_array(tile["keys"]))[
            unpack_array(tile["own"])[entry_mask]
        ]
        row_idx = (np.cumsum(row_mask) - 1)[row_idx[entry_mask]]
        terms = backward.terms(
            unpack_array(tile["value"])[entry_mask],
            (component[col_idx] for component in vectors.T),
        )
        partial_sums = np.column_stack([np.bincount(row_idx, term) for term in terms])
        if sums_mask.shape[1] > 1:
            partial_sums = partial_sums[sums_mask[row_mask]]
        replies.append(
            (
                tile["peer"],
                tile["block"],
                pack_array(partial_sums),
                tile["present"],
                pack_array(squares),
            )
        )
        squares = np.zeros_like(squares)
    return _to_packed_table(replies, _REPLIES_SCHEMA)


def _merge_replies(rows: pa.Table, replies: pa.Table, backward: SumSpec) -> pa.Table:
    totals = None
    squares = 0
    sums_mask = _requested_sums_mask(rows)
    for reply in _packed_rows_by_peer(replies).values():
        partial_sums = unpack_array(reply["vectors"])
        present = unpack_array(reply["present"])
        if sums_mask.shape[1] > 1:
            requested = partial_sums
            partial_sums = np.zeros((present.sum(), sums_mask.shape[1]))
            partial_sums[sums_mask[present]] = requested
        if totals is None:
            totals = np.zeros((len(rows), partial_sums.shape[1]))
        totals[present] += partial_sums
        squares += unpack_array(reply["squares"])
    first_row = to_vectors(squares[None])
    squares_column = pa.concat_arrays(
        [first_row, pa.nulls(len(rows) - 1, first_row.type)]
    )
    vectors = to_vectors(_finalize_sums(totals, backward))
    return rows.append_column("vector", vectors).append_column(
        "squares", squares_column
    )

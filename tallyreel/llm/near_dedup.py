"""Near-duplicate document clustering with MinHash LSH, odd sketches and exact verification.

Documents with identical shingle sets are deduplicated first. The rest become candidate pairs if
they share an LSH bucket; odd sketches prune most candidates, and the remainder are verified on
their full shingle sets. To avoid quadratic cost on large clusters, edges are found in two passes:

1. Compare each document with one candidate: the most similar of its buckets' representatives
   (minimum ids). This connects most of each cluster in linear time.
2. In buckets that still span several components, compare each member outside the largest component
   with all members of other components, tile by tile. Only already connected pairs are skipped.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    inline,
    lit,
    nullif,
    pmod,
    sequence,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyreel.llm.batches import map_rows, sanitize_text
from tallyreel.llm.odd_sketch import SimilarityConfig, hamming_distances
from tallyreel.operators.graph import min_reachable_nodes
from tallyreel.operators.skew import join_sized_lookup
from tallyreel.session import shuffle_partitions
from tallyreel.sources.scratch import materialize

_SIGNATURES_SCHEMA = """
    id BIGINT, n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>, sketch ARRAY<BIGINT>
"""
_CANDIDATES_SCHEMA = (
    "block BIGINT, other_block BIGINT, id BIGINT, partners ARRAY<BIGINT>"
)
# Per-document overhead, in shingles, used when sizing blocks. Also bounds the partner lists.
_ROW_SHINGLES = 500


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_sketches: int = 2048,
    tile_shingles: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the minimum id in the connected component, and that document is kept. The
    tile sizes limit how much of a bucket or cluster a task holds and never affect the result.

    Null texts and texts with no words never match; long texts are not truncated. Rows with a null
    id never match, have a null component and are kept. Rows with the same id share a component and
    are all returned. Empty input produces an empty result.
    """
    texts = docs.select(
        col(doc_id).cast("bigint").alias("id"),
        sanitize_text(text).cast("binary").alias("text"),
    )

    def compute_signatures(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row_id, content in rows:
            shingles = similarity.shingles(content)
            digest = xxhash.xxh3_128_digest(shingles)
            yield row_id, len(shingles), digest, *similarity.summarise(shingles)

    signatures = materialize(map_rows(texts, compute_signatures, _SIGNATURES_SCHEMA))
    valid = signatures.filter("id IS NOT NULL AND n_shingles > 0")
    duplicates = _find_exact_duplicates(valid)
    deduped = join_sized_lookup(
        valid, duplicates, duplicates.count(), ["id", "digest"], "left_anti"
    )
    search = _NearDuplicateSearch(
        texts, deduped, similarity, tile_sketches, tile_shingles
    )
    initial_components = min_reachable_nodes(search.confirm(search.likest_partners()))
    cross_edges = search.confirm(search.pairs_across(initial_components))
    components = min_reachable_nodes(
        initial_components.union(cross_edges).union(duplicates.drop("digest"))
    )
    shingle_counts = signatures.select(col("id").alias("node"), "n_shingles")
    component_id = coalesce("smallest", "node")
    return join_sized_lookup(
        shingle_counts, components, components.count(), "node", "left"
    ).select(
        col("node").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, deduplicated on id and text."""
    components = near_duplicate_groups(docs, doc_id, text, similarity)
    drop_ids = materialize(components.filter(~col("kept")).select("doc_id").distinct())
    if (
        not docs.select(doc_id)
        .toDF("id")
        .groupBy("id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        docs = docs.dropDuplicates([doc_id, text])
    rows = docs.select(col(doc_id).alias("id"), struct("*").alias("row"))
    return join_sized_lookup(
        rows, drop_ids.toDF("id"), drop_ids.count(), "id", "left_anti"
    ).select("row.*")


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Materialize each ``id`` that has the same shingle set as a smaller ``original`` id."""
    digests = signatures.select("digest", "id")
    duplicate_digests = materialize(
        digests.groupBy("digest")
        .agg(F.min("id").alias("original"), F.max("id").alias("last"))
        .filter("original < last")
    )
    joined = join_sized_lookup(
        digests, duplicate_digests, duplicate_digests.count(), "digest"
    )
    return materialize(
        joined.filter("id > original").select("id", "original", "digest").distinct()
    )


class _NearDuplicateSearch:
    """Candidate generation and verification for documents that share an LSH bucket.

    ``_members`` has one row per shared bucket and document. ``_suspects`` has one row per candidate
    document, with its sketch and ``block``. Documents likely to be compared share size-bounded
    blocks, so each text is shuffled once per block pair rather than once per document pair.
    """

    def __init__(
        self,
        texts: DataFrame,
        signatures: DataFrame,
        similarity: SimilarityConfig,
        tile_sketches: int,
        tile_shingles: int,
    ):
        self._similarity = similarity
        self._tile_sketches = tile_sketches
        self._n_tasks = shuffle_partitions(texts.sparkSession)
        doc_buckets = signatures.select("id", explode("buckets").alias("bucket"))
        shared_buckets = materialize(
            doc_buckets.groupBy("bucket")
            .agg(F.min("id").alias("first"), F.max("id").alias("last"))
            .filter("first < last")
            .drop("last")
        )
        self._members = materialize(
            join_sized_lookup(
                doc_buckets,
                shared_buckets,
                shared_buckets.count(),
                "bucket",
                bytes_per_row=48,
            )
        )
        representatives = self._members.groupBy("id").agg(
            collect_set("first").alias("firsts")
        )
        sketches = materialize(
            signatures.select("id", "n_shingles", "sketch")
            .join(representatives, "id")
            .distinct()
            .withColumn("family", array_min("firsts"))
        )
        self._n_suspects = n_docs = sketches.count()
        block_counts = sketches.groupBy("family").agg(
            ceil(F.sum(col("n_shingles") + _ROW_SHINGLES) / tile_shingles).alias(
                "n_blocks"
            )
        )
        block = xxhash64("family", pmod(xxhash64("id"), "n_blocks")).alias("block")
        self._suspects = materialize(
            join_sized_lookup(sketches, block_counts, n_docs, "family").select(
                "id", "sketch", block, "firsts"
            )
        )
        candidate_texts = join_sized_lookup(
            texts, sketches.select("id"), n_docs, "id", "left_semi"
        )
        self._texts = materialize(candidate_texts.distinct())

    def likest_partners(self) -> DataFrame:
        """Pair each document with its nearest bucket representative by Hamming distance."""
        pairs = self._suspects.select(
            "id", "sketch", "block", explode("firsts").alias("first")
        )
        sketch_lookup = self._suspects.drop("firsts").toDF(
            "first", "other_sketch", "other_block"
        )
        n_words = self._similarity.sketch_bits // 64
        xors = [
            col("sketch")[i].bitwiseXOR(col("other_sketch")[i]) for i in range(n_words)
        ]
        best_matches = (
            self._join_suspects(pairs.filter("first < id"), sketch_lookup, "first")
            .withColumn("bits", sum(map(bit_count, xors)))
            .filter(col("bits") <= self._similarity.max_differing_bits)
            .groupBy("id", "block")
            .agg(F.min(struct("bits", "first", "other_block")).alias("best"))
        )
        partner = col("best.first")
        pair_rows = stack(
            lit(2), "id", array(partner), partner, F.slice(array(partner), 1, 0)
        )
        return best_matches.select(
            "block", "best.other_block", pair_rows.alias("id", "partners")
        )

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return cross-component candidate pairs that share a bucket and have similar sketches."""
        n_docs = self._n_suspects
        joined = join_sized_lookup(
            self._members, components.toDF("id", "group"), n_docs, "id", "left"
        )
        members = joined.select("bucket", "id", coalesce("group", "id").alias("group"))
        bucket_size = F.sum("count")
        largest = F.max(struct("count", "group"))
        mixed_buckets = materialize(
            members.groupBy("bucket", "group")
            .count()
            .groupBy("bucket")
            .agg(
                largest["group"].alias("largest"),
                ceil((bucket_size - largest["count"]) / self._tile_sketches).alias(
                    "n_rows"
                ),
                ceil(bucket_size / self._tile_sketches).alias("n_columns"),
            )
            .filter("n_rows > 0")
        )
        unresolved = join_sized_lookup(
            members, mixed_buckets, mixed_buckets.count(), "bucket"
        ).distinct()
        tiles = (
            self._join_suspects(unresolved, self._suspects.drop("firsts"), "id")
            .select("*", inline(_assign_tiles()))
            .repartition(self._n_tasks, "bucket", "row", "column")
            .sortWithinPartitions("bucket", "row", "column", "asks")
        )
        # Probe each pair from the higher component id; the largest component (null) ranks lowest.
        rank = nullif("group", "largest")
        columns = ["bucket", "row", "column", "asks", "id", rank, "block", "sketch"]
        max_distance = self._similarity.max_differing_bits
        return map_rows(
            tiles.select(columns),
            lambda rows: _screen_candidates(rows, max_distance),
            _CANDIDATES_SCHEMA,
        )

    def confirm(self, candidates: DataFrame) -> DataFrame:
        """Verify candidates on full shingle sets and return edges connecting all true matches."""
        tile_keys = ["block", "other_block"]
        similarity = self._similarity
        partners = array_distinct(flatten(collect_set("partners"))).alias("partners")
        partner_lists = candidates.groupBy(*tile_keys, "id").agg(partners)
        tiles = (
            partner_lists.join(self._texts, "id")
            .repartition(self._n_tasks, *tile_keys)
            .sortWithinPartitions(*tile_keys)
            .select(*tile_keys, "id", "partners", "text")
        )
        return map_rows(
            tiles,
            lambda rows: _verify_candidates(rows, similarity),
            "a BIGINT, b BIGINT",
        )

    def _join_suspects(
        self, facts: DataFrame, sketch_lookup: DataFrame, on: str
    ) -> DataFrame:
        row_bytes = 96 + self._similarity.sketch_bits // 8
        return join_sized_lookup(
            facts, sketch_lookup, self._n_suspects, on, bytes_per_row=row_bytes
        )


def _assign_tiles() -> Column:
    """Assign a member to tiles in its bucket's grid: to the build side of one column and, unless
    it is in the largest component, to the probe side (``asks``) of one row."""

    def make_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_probe).alias("asks")
        )

    (row_index, rows), (column_index, columns) = (
        (pmod(xxhash64("id"), count_col), sequence(lit(0), col(count_col) - 1))
        for count_col in ("n_rows", "n_columns")
    )
    build_tiles = transform(rows, lambda row: make_tile(row, column_index, False))
    probe_tiles = transform(columns, lambda column: make_tile(row_index, column, True))
    in_largest = col("group") == col("largest")
    return when(in_largest, build_tiles).otherwise(concat(build_tiles, probe_tiles))


def _screen_candidates(rows: Iterator[tuple], max_distance: int) -> Iterator[tuple]:
    """Filter each tile's pairs by the Hamming distance between their sketches.

    Each matched partner also gets a row with an empty partner list, so its text is joined later.
    """
    for _, tile_rows in groupby(rows, itemgetter(0, 1, 2)):
        sides = [
            [row[4:] for row in side] for _, side in groupby(tile_rows, itemgetter(3))
        ]
        if len(sides) < 2:
            continue
        ids, components, blocks, sketches = zip(*sides[0])
        in_largest = np.array([component is None for component in components])
        ids, components, blocks = np.array(
            [ids, [component or 0 for component in components], blocks]
        )
        sketches = np.array(sketches)
        matches_by_block = {}
        for doc_id, component, block, sketch in sides[1]:
            distances = hamming_distances(sketch, sketches)
            is_match = (distances <= max_distance) & (
                in_largest | (components < component)
            )
            for other_block in set(blocks[is_match].tolist()):
                yield block, other_block, doc_id, ids[
                    is_match & (blocks == other_block)
                ]
            matches_by_block[block] = matches_by_block.get(block, False) | is_match
        for block, is_match in matches_by_block.items():
            yield from (
                (block, *partner, [])
                for partner in zip(blocks[is_match], ids[is_match])
            )


def _verify_candidates(
    rows: Iterator[tuple], similarity: SimilarityConfig
) -> Iterator[tuple]:
    """Yield pairs that pass the exact Jaccard check, skipping any already connected in the tile."""
    for _, tile_rows in groupby(rows, itemgetter(0, 1)):
        shingle_sets, partners_by_id = {}, {}
        for _, _, doc_id, partners, text in tile_rows:
            partners_by_id[doc_id] = np.array(partners)
            shingle_sets.setdefault(doc_id, []).append(similarity.shingles(text))
        component_by_id = {doc_id: [doc_id] for doc_id in shingle_sets}
        for a, partners in partners_by_id.items():
            for b in partners.tolist():
                if component_by_id[a] is component_by_id[b]:
                    continue
                if any(
                    similarity.is_near(x, y)
                    for x in shingle_sets[a]
                    for y in shingle_sets[b]
                ):
                    smaller, larger = sorted(
                        [component_by_id[a], component_by_id[b]], key=len
                    )
                    larger += smaller
                    component_by_id |= dict.fromkeys(smaller, larger)
                    yield a, b

"""Jaccard similarity self-join using MinHash LSH banding, with exact verification."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    transform,
    xxhash64,
)

from tallyreel.operators.skew import SALT, find_hot_keys, join_lookup
from tallyreel.sources.scratch import materialize

# Bits kept from each MinHash value (b-bit MinHash). Each bit position is stored in a separate word.
_BIT_PLANES = 4
_WORD_BITS = 64
# Tolerance for signature mismatches, in standard deviations above the expected count.
_SLACK = 3.0


def find_similar_sets(
    members: DataFrame,
    set_id_col: str,
    member_col: str,
    min_jaccard: float,
    min_size: int = 1,
    n_bands: int = 32,
    hashes_per_band: int = 3,
) -> DataFrame:
    """Find pairs of sets with a Jaccard similarity of at least ``min_jaccard``.

    There are no false positives. A pair with similarity s is missed with probability
    (1 - s^``hashes_per_band``)^``n_bands``: by default 1.4% at 0.5 and 0.04% at 0.6.
    Chance bucket collisions are filtered out in the join by comparing signatures, before any
    member lookup; this adds 0.1% to the false negative rate for pairs near the threshold.

    Returns the set ids ``a`` < ``b``, n_common and jaccard.
    """
    # Partition by set so that signatures can be fully aggregated before the shuffle.
    members = members.select(set_id_col, member_col)
    hot_keys = find_hot_keys(members, set_id_col)
    members = materialize(hot_keys.partition(members.distinct()).drop(SALT))

    n_hashes = n_bands * hashes_per_band
    minhash_sql = ", ".join(
        f"min(xxhash64({member_col}, {seed}))" for seed in range(n_hashes)
    )
    band_keys = transform(
        sequence(lit(1), lit(n_hashes), lit(hashes_per_band)),
        lambda start: xxhash64(F.slice("minima", start, hashes_per_band)),
    )
    signatures = materialize(
        members.groupBy(col(set_id_col).alias("owner"))
        .agg(count("*").alias("size"), expr(f"array({minhash_sql})").alias("minima"))
        .filter(col("size") >= min_size)
        .select(
            "owner", "size", _signature(n_hashes).alias("bits"), band_keys.alias("keys")
        )
    )

    def explode_buckets(side: str) -> DataFrame:
        buckets = signatures.select(explode("keys"), "owner", "size", "bits")
        return buckets.toDF("bucket", side, f"{side}_size", f"{side}_bits")

    expected_mismatches = n_hashes * (1 - min_jaccard)
    is_likely_match = _count_signature_mismatches(
        n_hashes
    ) <= expected_mismatches + _SLACK * math.sqrt(expected_mismatches * min_jaccard)
    short_size = col("short_size")
    long_size = col("long_size")
    is_ordered = (short_size < long_size) | (
        (short_size == long_size) & expr("short < long")
    )
    candidates = materialize(
        join_lookup(explode_buckets("short"), explode_buckets("long"), "bucket")
        .filter(is_ordered & (short_size >= min_jaccard * long_size) & is_likely_match)
        .select("short", "long", (short_size + long_size).alias("both_sizes"))
        .distinct()
    )
    # Compute the intersection by looking up only the smaller set's members in the larger set.
    return (
        join_lookup(
            members.withColumnRenamed(set_id_col, "short"),
            candidates,
            hot_keys.renamed("short"),
        )
        .join(members.withColumnRenamed(set_id_col, "long"), ["long", member_col])
        .groupBy(
            least("short", "long").alias("a"),
            greatest("short", "long").alias("b"),
            "both_sizes",
        )
        .agg(count("*").alias("n_common"))
        .select(
            "a",
            "b",
            "n_common",
            expr("n_common / (both_sizes - n_common)").alias("jaccard"),
        )
        .filter(col("jaccard") >= min_jaccard)
    )


def _signature(n_hashes: int) -> Column:
    """Pack the low bits of ``minima`` into one word per bit plane for every 64 hashes."""
    words = [
        f"aggregate(slice(minima, {start + 1}, {_WORD_BITS}), 0L, "
        f"(word, minimum) -> shiftleft(word, 1) | bit_get(minimum, {plane}))"
        for start in range(0, n_hashes, _WORD_BITS)
        for plane in range(_BIT_PLANES)
    ]
    return expr(f"array({', '.join(words)})")


def _count_signature_mismatches(n_hashes: int) -> Column:
    """Return a lower bound on the number of differing MinHash values, from the two signatures."""
    n_words = math.ceil(n_hashes / _WORD_BITS) * _BIT_PLANES
    xors = [f"(short_bits[{i}] ^ long_bits[{i}])" for i in range(n_words)]
    mismatch_masks = [
        " | ".join(xors[i : i + _BIT_PLANES]) for i in range(0, n_words, _BIT_PLANES)
    ]
    return expr(" + ".join(f"bit_count({mask})" for mask in mismatch_masks))

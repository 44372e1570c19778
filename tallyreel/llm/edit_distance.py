"""Column expressions for bounded edit distance and a fast lower-bound filter."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    bit_count,
    bit_get,
    bitwise_not,
    call_function,
    get,
    least,
    left,
    length,
    lit,
    right,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

# The band of 2 * limit + 1 diagonals, plus a carry bit, must fit in a signed 64-bit integer.
MAX_EDITS = 30


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so Spark cannot inline and recompute it."""
    return transform(array(value), lambda bound: body(bound))[0]


def edit_distance(a: Column, b: Column, limit: int) -> Column:
    """Return the Levenshtein distance in code points, capped at ``limit + 1``.

    Returns null if either input is null. The common prefix and suffix are found by binary search
    and stripped first, so long lines with one small change are cheap to compare.
    """
    if not 0 <= limit <= MAX_EDITS:
        raise ValueError(f"The limit must be from 0 to {MAX_EDITS} edits.")
    min_length = least(length(a), length(b))

    def distance_after_prefix(prefix_len: Column) -> Column:
        suffix_len = _bisect_max_length(
            min_length - prefix_len, lambda n: right(a, n) == right(b, n)
        )
        return let(
            suffix_len, lambda suffix_len: trimmed_distance(prefix_len, suffix_len)
        )

    def trimmed_distance(prefix_len: Column, suffix_len: Column) -> Column:
        trimmed = [
            substring(s, prefix_len + 1, length(s) - prefix_len - suffix_len)
            for s in (a, b)
        ]
        x, y = map(_split_chars, trimmed)
        return let(x, lambda x: let(y, lambda y: _banded_distance(x, y, limit)))

    exceeds_limit = F.abs(length(a) - length(b)) > limit
    return when(exceeds_limit, limit + 1).when(
        ~exceeds_limit, let(common_prefix_length(a, b), distance_after_prefix)
    )


def common_prefix_length(a: Column, b: Column) -> Column:
    """Return the length of the common prefix of two strings, in code points."""
    return _bisect_max_length(
        least(length(a), length(b)), lambda n: left(a, n) == left(b, n)
    )


def ngram_parity_bitmaps(text: Column) -> Column:
    """Return two 64-bit bitmaps of the character unigram and bigram hashes with odd counts."""

    def parity_bitmap(ngrams: Column) -> Column:
        return aggregate(
            ngrams, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(_bit_mask(x))
        )

    def build_bitmaps(unigrams: Column) -> Column:
        bigrams = transform(
            unigrams, lambda unigram, i: F.hash(unigram, get(unigrams, i + 1))
        )
        return struct(
            parity_bitmap(unigrams).alias("singles"),
            parity_bitmap(bigrams).alias("pairs"),
        )

    return let(transform(split(text, ""), lambda char: F.hash(char)), build_bitmaps)


def passes_parity_filter(a: Column, b: Column, max_edits: Column) -> Column:
    """Check whether two ``ngram_parity_bitmaps`` allow a distance of at most ``max_edits``.

    Each edit flips at most 2 unigram bits and 4 bigram bits.
    """
    unigram_diff, bigram_diff = (
        bit_count(a[key].bitwiseXOR(b[key])) for key in ("singles", "pairs")
    )
    return (unigram_diff <= 2 * max_edits) & (bigram_diff <= 4 * max_edits)


def _banded_distance(x: Column, y: Column, limit: int) -> Column:
    """Compute the edit distance of character arrays with banded bit-parallel Myers (Hyyro 2003).

    Bit ``t`` represents the row ``t - limit`` below the main diagonal. ``vp``/``vn`` and
    ``hp``/``hn`` mark the positive/negative vertical and horizontal deltas, and ``d0`` marks the
    zero diagonal deltas. ``score`` tracks the distance along the last cell's diagonal.
    """
    band_mask = (1 << 2 * limit + 1) - 1
    upper_band_mask = (1 << limit) - 1
    last_diagonal = limit + size(x) - size(y)

    def build_state(
        column_index: Column, vp: Column, vn: Column, score: Column
    ) -> Column:
        vp, vn = (bits.cast("bigint").bitwiseAND(band_mask) for bits in (vp, vn))
        return struct(
            column_index.alias("j"),
            vp.alias("up"),
            vn.alias("down"),
            score.alias("score"),
        )

    def step(state: Column, char: Column) -> Column:
        vp, vn = state["up"], state["down"]
        band_chars = [get(x, state["j"] + (t - limit)) for t in range(2 * limit + 1)]
        match_bits = [
            when(c == char, 1 << t).otherwise(0) for t, c in enumerate(band_chars)
        ]

        def compute_d0(match_mask: Column) -> Column:
            return _bitwise_or(
                (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp), match_mask, vn
            ).bitwiseAND(band_mask)

        def advance(d0: Column) -> Column:
            hp = _bitwise_or(vn, bitwise_not(_bitwise_or(d0, vp)))
            hn = d0.bitwiseAND(vp)
            shifted_d0 = shiftright(d0, 1)
            return build_state(
                state["j"] + 1,
                _bitwise_or(hn, bitwise_not(_bitwise_or(shifted_d0, hp))),
                shifted_d0.bitwiseAND(hp),
                state["score"] + 1 - bit_get(d0, last_diagonal),
            )

        next_state = let(let(_bitwise_or(*match_bits), compute_d0), advance)
        return when(state["score"] > limit, state).otherwise(next_state)

    initial_state = build_state(
        lit(0), lit(~upper_band_mask), lit(upper_band_mask), F.abs(size(x) - size(y))
    )
    return aggregate(y, initial_state, step)["score"]


def _bisect_max_length(
    max_length: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Binary search, bit by bit, for the largest length that satisfies ``predicate``.

    The predicate must be monotonic: if it holds for a length, it holds for all shorter lengths.
    """
    highest_bit = length(F.bin(max_length)) - 1

    def extend(n: Column, step: Column) -> Column:
        return when((n + step <= max_length) & predicate(n + step), n + step).otherwise(
            n
        )

    steps = transform(
        sequence(highest_bit, lit(0)), lambda bit: _bit_mask(bit).cast("int")
    )
    return aggregate(steps, lit(0), extend)


def _split_chars(text: Column) -> Column:
    return array_remove(split(text, ""), "")


def _bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` modulo 64 set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def _bitwise_or(*masks: Column) -> Column:
    return reduce(lambda a, b: a.bitwiseOR(b), masks)

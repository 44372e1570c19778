"""Blocking keys for edit-distance joins: near-duplicate lines always share at least one key.

If two lines are within ``t`` edits and one is split into ``t + 1`` segments, some segment appears
unchanged in the other at a nearby offset (Pass-Join; Li, Deng, Wang and Feng 2011). Each line
therefore indexes its segments by length class and probes the few substrings that could match them.

Removing the shared segment leaves the two lines within ``t`` edits. Hot keys, such as those from
templated lines, can therefore be split by segmenting the remaining text in the same way.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    overlay,
    posexplode,
    reverse,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyreel.llm.edit_distance import common_prefix_length
from tallyreel.operators.skew import join_sized_lookup
from tallyreel.sources.scratch import materialize


@dataclass(frozen=True)
class Tolerance:
    """Edit-distance threshold for near-duplicate lines.

    Allows one edit per ``chars_per_edit`` characters of the shorter line, up to ``max_edits``.
    Lines shorter than ``chars_per_edit`` must match exactly, as one edit could change the meaning.
    """

    max_edits: int = 2
    chars_per_edit: int = 16

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.chars_per_edit:
            raise ValueError(
                "max_edits must be at least 0 and less than chars_per_edit."
            )

    def length_class(self, length: Column) -> Column:
        return (greatest(length, lit(0)) / self.chars_per_edit).cast("int")

    def edits(self, length: Column) -> Column:
        return least(self.length_class(length), lit(self.max_edits))

    def cut(self, length: Column) -> Column:
        """Return the segment layout for a line. Segment width is constant within a length class."""
        length_class = self.length_class(length)
        return _cut(
            length_class, length_class * self.chars_per_edit, self.edits(length)
        )


def line_keys(line: Column, length: Column, tolerance: Tolerance) -> Column:
    """Return an array of a line's segment and probe keys, with nulls for those not needed."""
    own_layout = tolerance.cut(length)
    shorter_layout = tolerance.cut(length - tolerance.max_edits)
    probes = [list(map(lit, probe)) for probe in _probes(tolerance)]
    own_keys, shorter_keys = (
        [_probe(line, length, layout, *p)[0] for p in probes]
        for layout in (own_layout, shorter_layout)
    )
    return array(
        *own_keys,
        *(
            when(shorter_layout["family"] < own_layout["family"], key)
            for key in shorter_keys
        )
    )


def build_index_entries(lines: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Explode each ``line`` into one row per key in ``line_keys``, replacing that column.

    Each row has the ``key``, ``rest`` (the line without the key's substring), ``edits`` (the key's
    edit limit), ``indexed`` (true for an indexed segment, false for a probe-only entry) and
    ``divisible`` (whether ``split_hot_keys`` can split the key further).
    """
    texts = lines.withColumnRenamed("line", "rest").withColumn(
        "edits", lit(tolerance.max_edits)
    )
    return _build_probe_entries(texts, tolerance.cut, tolerance)


def split_hot_keys(hot_entries: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Materialize entries with more selective keys; each near-duplicate pair still shares one.

    The prefix and suffix common to all ``rest`` values of a key are stripped first, which preserves
    edit distances. Keys with a single row or no indexed segment are dropped.
    """
    remainder = col("rest")
    can_match = bool_or("indexed") & (count("*") > 1)
    affixes = materialize(
        hot_entries.groupBy("key")
        .agg(
            common_prefix_length(F.min(remainder), F.max(remainder)).alias("prefix"),
            common_prefix_length(
                F.min(reverse(remainder)), F.max(reverse(remainder))
            ).alias("suffix"),
            F.min(F.length(remainder)).alias("shortest"),
            can_match.alias("useful"),
        )
        .filter("useful")
    )
    affix_length = least(col("prefix") + col("suffix"), "shortest")
    trimmed = join_sized_lookup(
        hot_entries, affixes, affixes.count(), "key"
    ).withColumn(
        "rest",
        substring(remainder, col("prefix") + 1, F.length(remainder) - affix_length),
    )

    def get_layout(length: Column) -> Column:
        """Return the layout: long remainders share one per key, and short ones need their own."""
        capped_length = least(length, lit(tolerance.chars_per_edit))
        return _cut(
            col("key"),
            greatest(capped_length, col("shortest") - affix_length),
            col("edits"),
        )

    rekeyed = _build_probe_entries(trimmed, get_layout, tolerance).select(
        hot_entries.columns
    )
    keys = materialize(
        rekeyed.groupBy("key").agg(can_match.alias("useful")).filter("useful")
    )
    return materialize(
        join_sized_lookup(rekeyed, keys, keys.count(), "key", "left_semi").distinct()
    )


def _cut(family: Column, n_chars: Column, max_edits: Column) -> Column:
    """Return the layout of the widest ``max_edits + 1`` equal segments that fit in ``n_chars``.

    ``family`` namespaces the keys, so only segments in the same family can match.
    """
    width = (n_chars / (max_edits + 1)).cast("int")
    return struct(
        family.alias("family"), max_edits.alias("edits"), width.alias("width")
    )


def _probes(tolerance: Tolerance) -> list[list[int]]:
    """List the ``[segment index, shift]`` pairs at which a longer text may contain a segment.

    A matching segment ``i`` can be assumed to have at most ``i`` edits before it and the rest
    after it, which bounds its shift.
    """
    max_edits = tolerance.max_edits
    return [
        [i, s] for i in range(max_edits) for s in range(-min(i, max_edits - i), i + 1)
    ] + [[max_edits, 0]]


def _probe(
    text: Column, length: Column, layout: Column, segment_index: Column, shift: Column
) -> tuple[Column, Column]:
    """Return a substring's key (null if no pair needs it) and the text without that substring.

    The last segment is positioned relative to the end of the text, the others to its start.
    """
    max_edits = layout["edits"]
    width = layout["width"]
    start = (
        when(max_edits == segment_index, length - width).otherwise(
            segment_index * width + shift
        )
        + 1
    )
    edits_after = when(shift == 0, 0).otherwise(greatest(-shift, lit(1)))
    is_needed = max_edits >= greatest(segment_index + edits_after, lit(1))
    key = xxhash64(layout["family"], segment_index, substring(text, start, width))
    return when(is_needed, key), overlay(text, lit(""), start, width)


def _build_probe_entries(
    texts: DataFrame, get_layout: Callable[[Column], Column], tolerance: Tolerance
) -> DataFrame:
    """Build entries for each ``rest`` using its own layout and that of a text ``edits`` shorter."""
    length = col("rest_length")
    layout = col("cut")
    probe = col("probe")
    layouts = array_distinct(
        array(get_layout(length), get_layout(length - col("edits")))
    )
    key, remainder = _probe(col("rest"), length, layout, probe[0], probe[1])
    is_indexed = (col("below") == 0) & (probe[1] == 0)
    is_divisible = layout["width"] > 0
    return (
        texts.withColumn("rest_length", F.length("rest"))
        .select("*", posexplode(layouts).alias("below", "cut"))
        .withColumn("probe", explode(lit(_probes(tolerance))))
        # A text too short to split has only empty segments, so keep just one.
        .filter(is_divisible | (probe[0] == 0))
        .withColumns({"key": key, "rest": remainder, "edits": layout["edits"]})
        .withColumns({"indexed": is_indexed, "divisible": is_divisible})
        .filter("key IS NOT NULL")
        .drop("rest_length", "below", "cut", "probe")
    )

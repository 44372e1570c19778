"""Removing lines that repeat an earlier line of the corpus, exactly or within a few edits.

Near lines meet under the key of a segment that they share (see ``line_segments``), and are verified
by a banded bit-parallel edit distance. A key with too many lines to compare is split by further
segments. No pair is missed.

Everything runs on built-in functions. The corpus is shuffled as hashes; only the lines that share a
segment with a different line ever travel as text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyreel.llm.edit_distance import (
    edit_distance,
    ngram_parity_bitmaps,
    let,
    passes_parity_filter,
)
from tallyreel.llm.line_segments import (
    Tolerance,
    split_hot_keys,
    build_index_entries,
    line_keys,
)
from tallyreel.operators.ordered import with_window_measures, row_number
from tallyreel.operators.skew import (
    HotKeys,
    find_hot_keys,
    join_sized_lookup,
    join_lookup,
)
from tallyreel.sources.scratch import materialize

MAX_LINES_PER_KEY = 2048

_INITIAL_ROUND_SIZE = 2
_ROUND_GROWTH_FACTOR = 64


def dedup_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    tolerance: Tolerance = Tolerance(),
    removed: str | None = None,
) -> DataFrame:
    r"""``docs`` without the lines that are within ``tolerance`` of any earlier line.

    Lines end at ``\n``, and are earlier by id (null first), then by their place in the text. With
    ``removed``, a column of that name lists each removed ``line``, from 0, and the ``doc_id`` of
    the earliest line that it repeats. Other columns pass through.

    Every row stays, even if it loses all its lines. Null texts and blank lines are left alone, and
    a line of any length is compared in full. Rows with the same id and text count as one document
    and come out alike; different texts under one id are ordered by hash. No rows give no rows.
    """
    key = struct(col(doc_id).alias("id"), xxhash64(text).alias("version"))
    lines = (
        docs.select(key.alias("doc"), col(text).alias("text"))
        .select("doc", posexplode(split("text", "\n")).alias("number", "line"))
        .filter(col("line").rlike(r"\S"))
        .select(struct("doc", "number").alias("place"), "line")
    )
    repeats = find_duplicate_lines(lines, tolerance)
    entry = struct(
        col("place.number").alias("line"), col("earliest.doc.id").alias("doc_id")
    )
    lists = materialize(
        repeats.groupBy("place.doc").agg(
            sort_array(collect_list(entry)).alias("removed")
        )
    )
    n_entries = lists.agg(F.sum(size("removed"))).first()[0] or 0
    rows = docs.select(key.alias("doc"), struct("*").alias("row"))
    marked = join_sized_lookup(rows, lists, n_entries, "doc", "left", bytes_per_row=96)
    columns = {name: col("row")[name] for name in docs.columns}
    gone = col("removed")
    columns[text] = _drop_lines(columns[text], gone["line"])
    if removed:
        columns[removed] = coalesce(gone, array())
    return marked.select([column.alias(name) for name, column in columns.items()])


def find_duplicate_lines(
    lines: DataFrame,
    tolerance: Tolerance = Tolerance(),
    crowd_lines: int = MAX_LINES_PER_KEY,
) -> DataFrame:
    """Each ``place`` whose ``line`` is near one at a smaller place, and the ``earliest`` such.

    A key with more than ``crowd_lines`` lines is split, which never changes the result.
    """
    # Two hashes, as one would collide among the lines of a large corpus.
    identity = struct(xxhash64("line").alias("a"), xxhash64(lit(1), "line").alias("b"))
    lines = lines.withColumns({"identity": identity, "length": length("line")})
    keys = line_keys(col("line"), col("length"), tolerance).alias("keys")
    hashed = materialize(lines.select("place", "identity", keys))
    firsts = hashed.groupBy("identity").agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    copied = firsts.filter("n > 1").select("identity", "first")
    near = _find_earliest_matches(_suspects(lines, hashed), tolerance, crowd_lines)
    earliest = materialize(
        copied.union(near).groupBy("identity").agg(F.min("first").alias("earliest"))
    )
    places = hashed.select("identity", "place")
    matched = join_sized_lookup(
        places, earliest, earliest.count(), "identity", bytes_per_row=160
    )
    return matched.filter("earliest < place").select("place", "earliest").distinct()


def _drop_lines(text: Column, numbers: Column) -> Column:
    def staying(lines: Column) -> Column:
        others = array_except(sequence(lit(0), size(lines) - 1), numbers)
        return array_join(transform(others, lambda number: lines[number]), "\n")

    return when(numbers.isNull(), text).otherwise(let(split(text, "\n"), staying))


def _suspects(lines: DataFrame, hashed: DataFrame) -> DataFrame:
    """The distinct lines that share a key with a different line, each at its ``first`` place."""
    entries = hashed.select("identity.a", explode("keys")).toDF("hash", "key").dropna()
    shared = materialize(
        entries.groupBy("key")
        .agg((F.min("hash") != F.max("hash")).alias("mixed"))
        .filter("mixed")
    )
    sharing = join_sized_lookup(
        entries, shared, shared.count(), "key", "left_semi", bytes_per_row=32
    )
    wanted = materialize(sharing.select("hash").distinct())
    texts = lines.withColumn("hash", col("identity.a"))
    return materialize(
        join_sized_lookup(
            texts, wanted, wanted.count(), "hash", "left_semi", bytes_per_row=32
        )
        .groupBy("hash", "identity", "length", "line")
        .agg(F.min("place").alias("first"))
        .withColumn("parities", ngram_parity_bitmaps(col("line")))
    )


def _find_earliest_matches(
    suspects: DataFrame, tolerance: Tolerance, crowd_lines: int
) -> DataFrame:
    """For each ``identity`` that is near an earlier line, the ``earliest`` place of those.

    The lines under a key are offered earliest first, in rounds of growing size. A line stops asking
    once nothing earlier than its match is left, so a crowd of near copies is settled by its first
    few members. Where lines still ask after ``crowd_lines`` offers, those not yet offered begin
    again under finer keys. In neither case are all the pairs of a crowd formed.
    """
    entries = build_index_entries(suspects.drop("hash"), tolerance)
    rank = col("rank")
    waits = (rank > crowd_lines) & col("divisible")
    found = suspects.select("identity", col("first").alias("earliest")).limit(0)
    while True:
        hot = find_hot_keys(entries, "key")
        slim = entries.select(
            "key", "divisible", "identity", "first", "length", "parities"
        )
        ranked = materialize(
            with_window_measures(slim, ["key"], ["first"], hot, rank=row_number())
        )
        offers_before = when(waits, crowd_lines).otherwise(rank - 1)
        n_offers, is_crowded = ranked.agg(F.max(offers_before), bool_or(waits)).first()
        start, end = 1, _INITIAL_ROUND_SIZE
        while start <= (n_offers or 0):
            offers = ranked.filter(rank.between(start, end) & ~waits)
            asking = _filter_unresolved(
                ranked.filter(rank > start), offers.filter(rank == start), found, hot
            )
            candidates = materialize(
                _generate_candidate_pairs(asking, offers, hot, tolerance)
            )
            matches = found.union(
                _verify_candidates(candidates, suspects, tolerance)
            ).groupBy("identity")
            found = materialize(matches.agg(F.min("earliest").alias("earliest")))
            start, end = end + 1, end * _ROUND_GROWTH_FACTOR
        if not is_crowded:
            return found
        waiting = ranked.filter(waits)
        asking = _filter_unresolved(
            waiting, waiting.filter(rank == crowd_lines + 1), found, hot
        )
        open_keys = materialize(asking.select("key").distinct())
        if open_keys.isEmpty():
            return found
        unsettled = join_lookup(
            waiting.select("key", "identity"), open_keys, hot, "left_semi"
        )
        crowds = materialize(entries.join(unsettled, ["key", "identity"], "left_semi"))
        entries = split_hot_keys(crowds, tolerance)


def _filter_unresolved(
    ranked: DataFrame, next_offers: DataFrame, found: DataFrame, hot: HotKeys
) -> DataFrame:
    """The rows whose key's next offer is earlier than the place that they have ``to_beat``."""
    return (
        join_lookup(
            ranked, next_offers.select("key", col("first").alias("next_offer")), hot
        )
        .join(found, "identity", "left")
        .withColumn("to_beat", least("first", "earliest"))
        .filter("next_offer < to_beat")
    )


def _generate_candidate_pairs(
    asking: DataFrame, offers: DataFrame, hot: HotKeys, tolerance: Tolerance
) -> DataFrame:
    """The pairs under a key that lengths and parities don't rule out, and the edits allowed."""
    offers = offers.select("key", struct("*").alias("other"))
    other = col("other")
    edits = tolerance.edits(least("length", other["length"]))
    return (
        join_lookup(asking, offers, hot)
        .filter(F.abs(col("length") - other["length"]) <= edits)
        .filter(passes_parity_filter(col("parities"), other["parities"], edits))
        .filter(other["first"] < col("to_beat"))
        .select("identity", other["identity"].alias("other"), edits.alias("edits"))
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, suspects: DataFrame, tolerance: Tolerance
) -> DataFrame:
    """The ``identity`` of each candidate that is near enough, and the other line's place."""
    others = suspects.select("identity", "line", "first").toDF(
        "other", "other_line", "earliest"
    )
    distance = edit_distance(col("line"), col("other_line"), tolerance.max_edits)
    return (
        join_lookup(candidates, others, "other")
        .join(suspects.select("identity", "line"), "identity")
        .filter(distance <= col("edits"))
        .select("identity", "earliest")
    )

"""Format conversations as token ids with a loss mask.

Each turn has the form ``<turn>role<text>content</turn>``. Roles and contents are tokenized
separately and the three markers are inserted as reserved ids, so no token spans a boundary and
content cannot inject a marker. Literal markers inside a role or content are escaped, which keeps
the decoded text unambiguous too.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    floor,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from tallyreel.llm.batches import map_rows, chunk_by_size, sanitize_text
from tallyreel.llm.tokens import Vocabulary
from tallyreel.operators import ordered

# Listed in order of their reserved ids, which start after the last vocabulary id.
MARKERS = ("<turn>", "<text>", "</turn>")

_CHARS_PER_BATCH = 4 << 20
_FORMATTED_SCHEMA = """
    conv_id BIGINT, part BIGINT, n_parts BIGINT, input_ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>
"""
_DECODED_SCHEMA = """
    conv_id BIGINT, part BIGINT, n_parts BIGINT, counts ARRAY<BIGINT>, turns BINARY, loss BINARY
"""
_AUDIT_SCHEMA = """
    conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,
    formatted_chars BIGINT
"""


@dataclass(frozen=True)
class ChatTemplate:
    """A template for encoding and decoding chat turns.

    The loss mask covers content from ``trained_roles`` and, if ``train_on_end`` is set, the end
    markers of those turns.
    """

    vocabulary: Vocabulary
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def escape(self, text: str) -> str:
        r"""Escape markers and special tokens, leaving other text unchanged.

        For example, ``</turn>`` becomes ``<\/turn>``, and ``<\/turn>`` becomes ``<\\/turn>``.
        """
        return self._control_strings.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", text
        )

    def unescape(self, text: str) -> str:
        return self._control_strings.sub(
            lambda match: match[0].replace("\\", "", 1), text
        )

    def assemble(self, turns: Sequence[tuple[str, str]]) -> tuple[np.ndarray, ...]:
        """Encode (role, content) turns as concatenated token ids, a loss mask and turn offsets."""
        segments = [self.escape(segment).encode() for turn in turns for segment in turn]
        ids, offsets = self.vocabulary.encode(segments)
        # Each turn's markers go before its role, before its content and after its content.
        insert_positions = np.stack(
            [offsets[:-1:2], offsets[1::2], offsets[2::2]], axis=1
        ).ravel()
        marker_ids = self.vocabulary.size + np.arange(len(insert_positions)) % len(
            MARKERS
        )
        input_ids = np.insert(ids.astype(np.int32), insert_positions, marker_ids)
        turn_starts, text_markers, turn_ends = (
            (insert_positions + np.arange(len(insert_positions)))
            .reshape(-1, len(MARKERS))
            .T
        )
        is_trained = np.array([role in self.trained_roles for role, _ in turns], bool)
        mask_deltas = np.zeros(len(input_ids) + 1, np.int8)
        mask_deltas[text_markers[is_trained] + 1] += 1
        mask_deltas[turn_ends[is_trained] + self.train_on_end] -= 1
        return (
            input_ids,
            mask_deltas[:-1].cumsum() > 0,
            np.append(turn_starts, len(input_ids)),
        )

    def render(self, ids: np.ndarray) -> str:
        """Decode the token ids of complete turns into formatted text."""
        return "".join(MARKERS[marker] + text for marker, text in self._segments(ids))

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text into (role, content) turns."""
        turns = re.findall("(.*?)".join(MARKERS), formatted, re.DOTALL)
        return [
            (self.unescape(role), self.unescape(content)) for role, content in turns
        ]

    def text_under(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Decode and unescape the tokens selected by ``mask``."""
        selected_ids = ids[mask | (ids >= self.vocabulary.size)]
        return "".join(self.unescape(text) for _, text in self._segments(selected_ids))

    def _segments(self, ids: np.ndarray) -> Iterator[tuple[int, str]]:
        """Yield each marker's index in ``MARKERS`` and the decoded text up to the next marker."""
        for start, end in pairwise(
            [*np.flatnonzero(ids >= self.vocabulary.size), len(ids)]
        ):
            yield ids[start] - self.vocabulary.size, self.vocabulary.decode(
                ids[start + 1 : end]
            )

    @cached_property
    def _control_strings(self) -> re.Pattern:
        """Regex for a marker or special token, allowing backslashes after its first character."""
        tokens = [*MARKERS, *self.vocabulary.special_tokens]
        return re.compile(
            "|".join(rf"{re.escape(t[0])}\\*{re.escape(t[1:])}" for t in tokens)
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    conv_id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    turns_per_part: int = 256,
) -> DataFrame:
    """Build ``input_ids`` and ``loss_mask`` per ``conv_id`` and zero-based ``part`` of ``n_parts``.

    Conversations longer than ``turns_per_part`` turns are split into parts without truncation, so
    no row or task has to hold an entire one. Each row is a turn, and duplicates are kept. Turns are
    ordered by ``turn_column`` (nulls last), then by role and text. A null role or text is treated
    as empty, and rows with a null id form one conversation. Empty input produces empty output.
    """
    sanitized = turns.select(
        col(conv_id_column).cast("bigint").alias("conv_id"),
        col(turn_column).isNull().alias("unnumbered"),
        col(turn_column).alias("turn"),
        sanitize_text(role_column).alias("role"),
        sanitize_text(text_column).alias("text"),
    )
    numbered = ordered.with_window_measures(
        sanitized,
        ["conv_id"],
        ["unnumbered", "turn", "role", "text"],
        number=ordered.row_number(),
        n_turns=ordered.group_sum(lit(1)),
    )
    parts = numbered.groupBy(
        "conv_id",
        floor((col("number") - 1) / turns_per_part).alias("part"),
        ceil(col("n_turns") / turns_per_part).alias("n_parts"),
    ).agg(sort_array(collect_list(struct("number", "role", "text"))).alias("turns"))

    def encode_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in chunk_by_size(
            rows, _CHARS_PER_BATCH, lambda row: sum(len(t) + 16 for t in row[-1])
        ):
            all_turns = [
                pair for *_, roles, texts in chunk for pair in zip(roles, texts)
            ]
            ids, mask, turn_offsets = template.assemble(all_turns)
            part_offsets = turn_offsets[
                np.cumsum([0, *(len(row[-1]) for row in chunk)])
            ]
            for (*key, _, _), (start, end) in zip(chunk, pairwise(part_offsets)):
                yield *key, ids[start:end], mask[start:end]

    columns = ["conv_id", "part", "n_parts", "turns.role", "turns.text"]
    return map_rows(parts.select(columns), encode_parts, _FORMATTED_SCHEMA)


def audit_conversations(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    r"""Compute counts and checksums from token ids and masks, for validation against the source.

    ``turns_sha256`` hashes role, ``\n``, text, ``\n`` for each of a conversation's ``n_turns``
    turns. ``loss_chars`` and ``loss_sha256`` are the length and hash of the text selected by the
    loss mask, and ``formatted_chars`` is the length of the full formatted text.
    """

    def decode_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, ids, mask in rows:
            rendered = template.render(ids)
            loss_text = template.text_under(ids, mask)
            turns = template.parse(rendered)
            transcript = "".join(f"{role}\n{content}\n" for role, content in turns)
            yield *key, [
                len(turns),
                len(loss_text),
                len(rendered),
            ], transcript.encode(), loss_text.encode()

    def compute_checksums(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, is_hashed), parts in groupby(rows, itemgetter(0, 1)):
            totals, hashers = np.zeros(3, np.int64), (
                hashlib.sha256(),
                hashlib.sha256(),
            )
            for _, _, counts, *payloads in parts:
                totals += counts
                for hasher, payload in zip(hashers, payloads):
                    hasher.update(payload)
            turns_digest, loss_digest = (
                payloads if is_hashed else [hasher.digest() for hasher in hashers]
            )
            yield conv_id, totals[0], turns_digest.hex(), totals[
                1
            ], loss_digest.hex(), totals[2]

    # Hash single-part conversations before the shuffle. Only multi-part conversations shuffle
    # their text, which is then hashed incrementally in part order.
    columns = ["conv_id", "part", "n_parts", "input_ids", "loss_mask"]
    is_single_part = col("n_parts") == 1
    payload_columns = [
        when(is_single_part, unhex(sha2(c, 256))).otherwise(col(c))
        for c in ("turns", "loss")
    ]
    sorted_parts = (
        map_rows(formatted.select(columns), decode_parts, _DECODED_SCHEMA)
        .select("conv_id", "part", is_single_part, "counts", *payload_columns)
        .toDF("conv_id", "part", "digested", "counts", "turns", "loss")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_rows(sorted_parts.drop("part"), compute_checksums, _AUDIT_SCHEMA)

"""Tests for tokenization, sequence packing and chat formatting. All conversations are synthetic."""

import hashlib
import os
import random
import zlib
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given as for_any
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor
from tokenizers import Tokenizer

from tallyreel.llm import queries
from tallyreel.llm.chat import (
    MARKERS,
    ChatTemplate,
    audit_conversations,
    format_conversations,
)
from tallyreel.llm.packing import PackingConfig, bin_pack, pack_documents
from tallyreel.llm.tokens import DEFAULT_FILE, TOKEN_DTYPE, Vocabulary
from tests.comparing import assert_same_rows
from tests.llm.helpers import run_at_all_scales, read_rows, random_text

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    " ",
    "　",
    "'s",
    "word",
    "7",
    "—",
    "\\",
    "<",
]
TEXT_FRAGMENTS += ["/turn>", "<|endoftext|>", *MARKERS]
edge_case_texts = st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map(
    "".join
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def template():
    return ChatTemplate(Vocabulary())


@settings(deadline=None)
@for_any(st.lists(edge_case_texts))
def test_per_word_encoding_matches_full_text_encoding(template, encode, texts):
    ids, offsets = template.vocabulary.encode([text.encode() for text in texts])
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(encode, texts)
    )
    assert template.vocabulary.decode(ids) == "".join(texts)


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@for_any(st.lists(st.integers(1, 40)), st.integers(1, 16))
def test_packs_each_token_once_into_fewest_sequences(lengths, capacity):
    sequences = bin_pack(lengths, PackingConfig(capacity))
    packed = [
        (p.doc, p.start + i)
        for pieces in sequences
        for p in pieces
        for i in range(p.length)
    ]
    assert sorted(packed) == [
        (doc, i) for doc, n in enumerate(lengths) for i in range(n)
    ]
    assert all(
        0 < sum(piece.length for piece in pieces) <= capacity for pieces in sequences
    )
    assert len(sequences) == -(-sum(lengths) // capacity)


def test_bin_pack_prefers_lowest_cost_over_most_free_capacity():
    sequences = bin_pack([7, 4, 4, 2], PackingConfig(capacity=10, crossover=1))
    assert [[piece.length for piece in pieces] for pieces in sequences] == [
        [7],
        [4, 4, 2],
    ]


def test_sample_documents_are_fully_packed_with_minimal_padding(
    spark, sample_dir, encode
):
    ids_by_doc = {
        doc["doc_id"]: encode(doc["text"]) + [0]
        for doc in read_rows(sample_dir, "documents")
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    doc_offsets = {}
    sequence_lengths = {}
    for piece in sorted(pieces):
        token_ids = np.array(ids_by_doc[piece.doc_id], TOKEN_DTYPE)
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets.get(piece.doc_id, 0),
            len(token_ids),
        )
        doc_offsets[piece.doc_id] = piece.start + piece.length
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        max(sequence_lengths.values())
        == 1024
        > sum(1024 - n for n in sequence_lengths.values())
    )


def test_packing_preserves_document_tokens_and_phase_order(spark, encode):
    rng = random.Random(0)
    rows = [(i, random_text(rng, rng.randrange(60))) for i in range(300)]
    rows += [
        (None, "no id"),
        (299, None),
        (298, ""),
        (297, "a" * 30_000 + " " * 30_000),
    ]
    rows += [(296, "again")] * 500
    expected = [
        (doc_id, i, token)
        for doc_id, text in rows
        for i, token in enumerate(encode(text) + [0])
    ]

    def pack(docs):
        phase_kwargs = {
            "phase": floor(col("doc_id") / 100),
            "n_phases": 3,
            "pool_bytes": 9000,
        }
        return pack_documents(
            docs, Vocabulary(), PackingConfig(capacity=64, pad_id=9), **phase_kwargs
        )

    sequences, large_data_result = (
        sorted(actual) for actual in run_at_all_scales(spark, pack, rows)
    )
    assert sequences == large_data_result and len(
        {row.sequence_id for row in sequences}
    ) == len(sequences)
    tokens, last_sequence = [], {}
    for row in sequences:
        ids = np.frombuffer(row.input_ids, TOKEN_DTYPE).tolist()
        n_pads = 0 if row.n_tokens.bit_count() == 1 else 64 - row.n_tokens
        assert ids[row.n_tokens :] == [9] * n_pads
        for p in row.pieces:
            tokens += [
                (p.doc_id, p.start + i, ids[p.offset + i]) for i in range(p.length)
            ]
            last_sequence[p.doc_id] = row.sequence_id
    assert sorted(tokens, key=str) == sorted(expected, key=str)
    assert max(map(last_sequence.get, range(100))) < min(
        map(last_sequence.get, range(200, 300))
    )


@settings(deadline=None)
@for_any(
    st.lists(
        st.tuples(st.just("assistant") | edge_case_texts, edge_case_texts), min_size=1
    )
)
def test_chat_template_round_trips_arbitrary_turns(template, turns):
    ids, mask, _ = template.assemble(turns)
    rendered = template.render(ids)
    assert template.parse(rendered) == turns
    assert [rendered.count(marker) for marker in MARKERS] == [len(turns)] * 3
    assert template.text_under(ids, mask) == "".join(
        t for role, t in turns if role == "assistant"
    )


@pytest.mark.parametrize("train_on_end", [False, True])
def test_token_ids_and_loss_mask_match_known_values(template, encode, train_on_end):
    template = ChatTemplate(template.vocabulary, train_on_end=train_on_end)
    ids, mask, offsets = template.assemble([("user", "a\\b"), ("assistant", "</turn>")])
    question = [50257, *encode("user"), 50258, *encode("a\\b"), 50259]
    prompt = [*question, 50257, *encode("assistant"), 50258]
    answer = encode("<\\/turn>")
    assert ids.tolist() == [*prompt, *answer, 50259]
    assert mask.tolist() == [False] * len(prompt) + [True] * len(answer) + [
        train_on_end
    ]
    assert offsets.tolist() == [0, len(question), len(ids)]


def test_long_and_edge_case_conversations_round_trip(spark, sample_dir, template):
    rows = [tuple(turn.values()) for turn in read_rows(sample_dir, "conversations")]
    rows += [
        (-1, 300 - i, ["user", "assistant"][i % 2], f"</turn> {i} é")
        for i in range(300)
    ]
    rows += [
        (-2, None, "user", "last"),
        (-2, 1, None, None),
        (-2, 0, "b", "x"),
        (-2, 0, "a", "y"),
    ]
    rows += [(None, 0, "assistant", random_text(random.Random(1), 50_000))] * 2
    rows.sort(key=lambda row: (str(row[0]), row[1] is None, row[1] or 0, row[2] or ""))
    expected = []
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        n_chars = (
            len(transcript)
            + transcript.count("</turn>")
            + len(turns) * (len("".join(MARKERS)) - 2)
        )
        expected.append(
            (conv_id, len(turns), digests[0], len(loss_text), digests[1], n_chars)
        )

    def round_trip(turns):
        formatted = format_conversations(turns, template, turns_per_part=7)
        return audit_conversations(formatted, template)

    for actual in run_at_all_scales(spark, round_trip, rows, TURNS_SCHEMA):
        assert_same_rows(actual, expected)

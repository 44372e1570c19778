"""Encode and decode text with a byte-level BPE vocabulary."""

import json
import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

TOKEN_DTYPE = np.dtype("<u4")
DEFAULT_FILE = "byte_bpe_50k.json"

# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Lookup table of the possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Bytes that map to themselves in a vocabulary file; the rest map to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_LONG_WORD_THRESHOLD = 1000


class Vocabulary:
    """A ``tokenizers`` JSON file, read once on the driver and serialized with the tasks.

    ``path`` defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory. Special token
    strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        if not _is_plain_byte_bpe(config):
            raise ValueError(
                f"{path} is not a plain byte-level BPE with its ids in merge order."
            )
        self.special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.size = 1 + max((config["model"]["vocab"] | self.special_tokens).values())

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 texts and the offsets that delimit each text.

        Tokens never cross the boundary at a word's leading space, so the texts are split there,
        each distinct word is encoded once, and the ids are gathered without a Python loop.
        """
        data = np.frombuffer(b"".join([*texts, b"  "]), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data), bool)
        is_boundary[text_offsets] = is_boundary[
            spaces[~_MAY_BE_SPACE[data[spaces + 1]]]
        ] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *buffers
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def decode(self, ids: np.ndarray) -> str:
        return self._merger.decode(ids.tolist())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, batching space-prefixed ones into one call and splitting the result."""
        is_batchable = pc.and_(
            pc.match_substring_regex(words, r"^ [^\pZ\pC]"),
            pc.less(pc.binary_length(words), _LONG_WORD_THRESHOLD),
        )
        batch_words = words.filter(is_batchable)
        other_words = words.filter(pc.invert(is_batchable))
        ids = self._merger.encode_to_numpy(
            "".join(batch_words.to_pylist()), disallowed_special=()
        )
        word_ends = np.append(0, pc.binary_length(batch_words).to_numpy().cumsum())
        offsets = np.searchsorted(
            self._token_lengths[ids].cumsum(), word_ends, side="right"
        )
        batch_ids = pa.LargeListArray.from_arrays(offsets, ids)
        other_ids = pa.array(
            [self._encode_word(word) for word in other_words.to_pylist()],
            batch_ids.type,
        )
        return pa.concat_arrays([other_ids, batch_ids]).take(
            np.argsort(pc.sort_indices(is_batchable).to_numpy())
        )

    def _encode_word(self, word: str) -> list[int]:
        """Encode one word. Both libraries agree; ``tiktoken`` is faster unless it is very long."""
        if len(word) < _LONG_WORD_THRESHOLD:
            return self._merger.encode_ordinary(word)
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _ids_by_bytes(self) -> dict[bytes, int]:
        byte_decoder = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100))
        return {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in json.loads(self._definition)["model"][
                "vocab"
            ].items()
            if token not in self.special_tokens
        }

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "words",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ids_by_bytes,
            special_tokens={},
        )

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        lengths = np.zeros(self.size, np.int64)
        lengths[list(self._ids_by_bytes.values())] = list(map(len, self._ids_by_bytes))
        return lengths


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check that the tokenizer only applies standard byte-level splitting and id-ordered merges."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel"):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    unsupported = [config[name] for name in ("normalizer", "truncation", "padding")]
    unsupported += [
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
        model["dropout"],
    ]
    unsupported += [not token["special"] for token in config["added_tokens"]]
    return not any(unsupported) and merge_ids == sorted(merge_ids)

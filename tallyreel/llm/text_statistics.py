"""Writing-style features that are independent of language and topic."""

import math
import operator
from collections import Counter
from typing import NamedTuple

import numpy as np

# ASCII punctuation classes. Other punctuation is counted as symbols.
_SENTENCE_ENDS = np.frombuffer(b".?", np.uint8)
_PAUSES = np.frombuffer(b",;:", np.uint8)
_BRACKETS = np.frombuffer(b"<>{}[]", np.uint8)
_LINE_ENDS = (".", "?", "!", '"', "。")


class TextStatistics(NamedTuple):
    """Text features. Sizes are log-scaled; the rest are ratios per character, word or line."""

    log_chars: float
    log_words: float
    log_lines: float
    log_word_length: float
    log_longest_word: float
    log_line_length: float
    letters: float
    capitals: float
    digits: float
    symbols: float
    non_ascii: float
    sentence_ends: float
    exclamations: float
    pauses: float
    brackets: float
    separators: float
    short_words: float
    distinct_words: float
    commonest_word: float
    stuttered_words: float
    repeated_line_chars: float
    finished_lines: float


def text_statistics(text: str) -> TextStatistics:
    """Compute features over the full text. All features are 0 for an empty string."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ascii_counts = np.bincount(np.minimum(code_points, 128), minlength=129)[:128]
    # Classify each distinct character once rather than once per occurrence.
    non_ascii_points, non_ascii_counts = np.unique(
        code_points[code_points > 127], return_counts=True
    )
    alphabet = np.append(np.arange(128, dtype=np.uint32), non_ascii_points).view("U1")
    char_counts = np.append(ascii_counts, non_ascii_counts)
    n_letters, n_uppercase, n_digits, n_spaces = (
        char_counts @ predicate(alphabet)
        for predicate in (
            np.strings.isalpha,
            np.strings.isupper,
            np.strings.isdigit,
            np.strings.isspace,
        )
    )
    words = text.split()
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = Counter(words)
    n_chars, n_words, n_lines = (max(len(items), 1) for items in (text, words, lines))
    return TextStatistics(
        log_chars=math.log1p(len(text)),
        log_words=math.log1p(len(words)),
        log_lines=math.log1p(len(lines)),
        log_word_length=math.log1p((len(text) - n_spaces) / n_words),
        log_longest_word=math.log1p(word_lengths.max(initial=0)),
        log_line_length=math.log1p(len(text) / n_lines),
        letters=n_letters / n_chars,
        capitals=n_uppercase / max(n_letters, 1),
        digits=n_digits / n_chars,
        symbols=(len(text) - n_letters - n_digits - n_spaces) / n_chars,
        non_ascii=non_ascii_counts.sum() / n_chars,
        sentence_ends=ascii_counts[_SENTENCE_ENDS].sum() / n_words,
        exclamations=ascii_counts[ord("!")] / n_words,
        pauses=ascii_counts[_PAUSES].sum() / n_words,
        brackets=ascii_counts[_BRACKETS].sum() / n_words,
        separators=ascii_counts[ord("|")] / n_words,
        short_words=np.count_nonzero(word_lengths <= 3) / n_words,
        distinct_words=len(word_counts) / n_words,
        commonest_word=max(word_counts.values(), default=0) / n_words,
        stuttered_words=sum(map(operator.eq, words, words[1:])) / n_words,
        repeated_line_chars=(sum(map(len, lines)) - sum(map(len, set(lines))))
        / n_chars,
        finished_lines=sum(line.endswith(_LINE_ENDS) for line in lines) / n_lines,
    )

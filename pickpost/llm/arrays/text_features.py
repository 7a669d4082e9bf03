"""Language-agnostic document features: length, character distribution and repetition."""

import numpy as np
import pyarrow as pa

from pickpost.llm.arrays.ragged import Ragged
from pickpost.llm.arrays.words import (
    between,
    find_runs,
    hash_runs,
    is_space,
    hash_ngrams,
)

FEATURES = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "upper_share",
    "digit_share",
    "punctuation_share",
    "exclamation_share",
    "symbol_share",
    "non_ascii_share",
    "capitalised_word_share",
    "odd_word_start_share",
    "odd_word_end_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "finished_line_share",
)


def extract_text_features(column: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Empty texts yield all zeros."""
    texts = Ragged.of_texts(column)
    data = texts.values
    space = is_space(data)
    upper = between(data, "A", "Z")
    digit = between(data, "0", "9")
    non_ascii = data > 127
    letter = upper | non_ascii | between(data, "a", "z")
    punctuation = _is_in(data, b".,;:?'\"-()")
    exclamation = data == ord("!")
    starts, ends = find_runs(texts, ~space)
    words = hash_runs(data, starts, ends)
    line_starts, line_ends = find_runs(texts, ~_is_in(data, b"\r\n"))
    lines = hash_runs(data, line_starts, line_ends)
    features = [
        np.log1p(words.lengths),
        np.log1p(_row_means(words, ends - starts.values)),
        np.log1p(words.lengths / np.maximum(lines.lengths, 1)),
        _row_means(texts, upper),
        _row_means(texts, digit),
        _row_means(texts, punctuation),
        _row_means(texts, exclamation),
        _row_means(texts, ~(space | letter | digit | punctuation | exclamation)),
        _row_means(texts, non_ascii),
        _row_means(words, upper[starts.values]),
        _row_means(words, ~letter[starts.values]),
        _row_means(words, ~(letter[ends - 1] | punctuation[ends - 1])),
        *_repetition_ratios(words),
        _repetition_ratios(hash_ngrams(words, 3))[0],
        _repetition_ratios(lines)[0],
        _row_means(lines, _is_in(data[line_ends - 1], b'.?!"')),
    ]
    return np.column_stack(features)


def _is_in(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == character for character in characters])


def _row_means(rows: Ragged, weights: np.ndarray) -> np.ndarray:
    return rows.sums(weights, np.int32) / np.maximum(rows.lengths, 1)


def _repetition_ratios(hashes: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's overall duplicate ratio and the duplicate ratio of its most frequent value."""
    keys = np.sort(hashes.owners << 40 | (hashes.values >> 24).view(np.int64))
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    duplicate_counts = np.diff(run_starts, append=len(keys)) - 1
    row_indices = keys[run_starts] >> 40
    max_duplicates = np.zeros(len(hashes), np.int64)
    np.maximum.at(max_duplicates, row_indices, duplicate_counts)
    sizes = np.maximum(hashes.lengths, 1)
    return (
        np.bincount(row_indices, duplicate_counts, len(hashes)) / sizes,
        max_duplicates / sizes,
    )

"""Vectorized Smith-Waterman local alignment over pairs of word sequences."""

import numpy as np

from pickpost.llm.arrays.ragged import Ragged, ranges

# Per-word match score, mismatch penalty and gap penalty.
MATCH, MISMATCH, GAP = 2, 1, 1

# Cell budget for one row across a batch of scoring matrices, which are computed one row at a time.
ROW_CELLS = 1 << 16

# Cells pack the score in the high bits and the alignment start in the low bits, so one max propagates both.
_SCORE_SCALE = 1 << 32


def align(items: Ragged, passages: Ragged) -> np.ndarray:
    """Return each pair's best alignment score and that alignment's start and end offsets in the passage."""
    result = np.zeros((3, len(items)), np.int64)
    widths = 1 << np.frexp(np.maximum(items.lengths, passages.lengths))[1]
    for width in np.unique(widths):
        bucket_indices = np.flatnonzero(widths == width)
        batch_size = max(ROW_CELLS // width, 1)
        for batch in np.split(
            bucket_indices, range(batch_size, len(bucket_indices), batch_size)
        ):
            result[:, batch] = _align_padded(
                _pad_sequences(items, batch, _SCORE_SCALE),
                _pad_sequences(passages, batch, -_SCORE_SCALE),
            )
    return result


def _pad_sequences(words: Ragged, rows: np.ndarray, pad_value: int) -> np.ndarray:
    lengths = words.lengths[rows]
    padded = np.full((len(rows), lengths.max()), pad_value)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = words.values[
        ranges(words.bounds[rows], lengths)
    ]
    return padded


def _align_padded(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, ...]:
    initial_row = np.arange(passages.shape[1] + 1)
    gap_penalties = initial_row * GAP * _SCORE_SCALE
    best = row = np.tile(initial_row, (len(passages), 1))
    for word in items.T:
        diagonal = row[:, :-1] + np.where(
            passages == word[:, None], MATCH * _SCORE_SCALE, -MISMATCH * _SCORE_SCALE
        )
        row = np.maximum(row - GAP * _SCORE_SCALE, initial_row)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        row = np.maximum.accumulate(row + gap_penalties, axis=1) - gap_penalties
        best = np.maximum(best, row)
    ends = (best // _SCORE_SCALE).argmax(axis=1)
    return *np.divmod(best[np.arange(len(best)), ends], _SCORE_SCALE), ends

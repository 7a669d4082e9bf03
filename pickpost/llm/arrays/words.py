"""Vectorized word tokenization and hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pickpost.llm.arrays.ragged import Ragged, ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_A, MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * MIX_A
    values = (values ^ values >> 27) * MIX_B
    return values ^ values >> 31


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in an inclusive range. Bytes below it wrap around and fail the check."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | between(data, "\t", "\r")


def find_runs(
    texts: Ragged, mask: np.ndarray, breaks: np.ndarray | None = None
) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets (grouped by text) and end offsets (flat) of the maximal runs in ``mask``.

    Runs are also split before each position in ``breaks``.
    """
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[texts.bounds] = False
    if breaks is not None:
        continues_run[breaks] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return (
        Ragged(starts, np.searchsorted(starts, texts.bounds)),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def hash_runs(data: np.ndarray, starts: Ragged, ends: np.ndarray) -> Ragged:
    """Compute a 64-bit hash over all bytes of each run, in eight-byte chunks."""
    chunks = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = end - start
        return (
            mix64(chunks[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN
        )

    hashes = hash_chunk(starts.values, ends)
    long_runs = np.flatnonzero(ends - starts.values > 8)
    extra_chunks = (ends[long_runs] - starts.values[long_runs] - 1) // 8
    run_ids = np.repeat(long_runs, extra_chunks)
    np.add.at(
        hashes,
        run_ids,
        mix64(
            hash_chunk(
                starts.values[run_ids] + 8 * ranges(1, extra_chunks), ends[run_ids]
            )
        ),
    )
    return Ragged(mix64(hashes), starts.bounds)


def hash_ngrams(words: Ragged, size: int) -> Ragged:
    """Hash each n-gram of ``size`` words, in order. A shorter text yields a single n-gram."""
    remaining_words = np.repeat(words.bounds[1:], words.lengths) - np.arange(
        len(words.values)
    )
    padded = np.pad(words.values, (0, size))
    hashes = words.values.copy()
    for offset in range(1, size):
        hashes *= GOLDEN
        hashes += padded[offset : offset + len(hashes)] * (remaining_words > offset)
    is_ngram_start = remaining_words >= size
    is_ngram_start[words.firsts] = True
    return Ragged.of_lengths(mix64(hashes[is_ngram_start]), words.sums(is_ngram_start))


def hash_normalized_words(column: pa.Array) -> Ragged:
    """Hash the words of each text, ignoring case, punctuation and symbols.

    Chinese and Japanese are written without spaces, so each of their characters counts as a word.
    """
    texts = Ragged.of_texts(pc.utf8_lower(column))
    data = texts.values
    word_mask = between(data, "a", "z") | between(data, "0", "9") | (data > 127)
    # In UTF-8, Latin-1 symbols start with C2, general symbols with E2 and CJK punctuation with E3 80.
    latin = np.flatnonzero(data == 0xC2)
    wide = np.flatnonzero(between(data, "\xe2", "\xe9"))
    is_symbol = (data[wide] == 0xE2) | (data[wide] == 0xE3) & (data[wide + 1] == 0x80)
    word_mask[latin[:, None] + np.arange(2)] = word_mask[
        wide[is_symbol, None] + np.arange(3)
    ] = False
    return hash_runs(
        data, *find_runs(texts, word_mask, breaks=np.concatenate([wide, wide + 3]))
    )

"""Ragged arrays: variable-length rows stored as flat values plus offsets, like Arrow strings and lists."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task processes at once. Temporary arrays take about 20 times as much memory.
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Ragged:
    """Ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Iterable[int]) -> "Ragged":
        return cls(
            values, np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)
        )

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """Build from the UTF-8 bytes of each text. Nulls become empty rows."""
        _, offsets, data = pa.concat_arrays(
            [texts.cast(pa.large_binary()).fill_null(b"")]
        ).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        return cls(np.frombuffer(data, np.uint8, offsets[-1]), offsets)

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build from an Arrow list array. Nulls become empty rows."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def firsts(self) -> np.ndarray:
        """Start offsets of the non-empty rows."""
        return self.bounds[:-1][self.lengths > 0]

    @property
    def owners(self) -> np.ndarray:
        """Row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows(self, start: int, end: int) -> "Ragged":
        offsets = self.bounds[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def sums(self, weights: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Sum ``weights`` (one per value) within each row."""
        totals = np.zeros(len(self), dtype)
        totals[self.lengths > 0] = np.add.reduceat(weights, self.firsts, dtype=dtype)
        return totals

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (lengths.cumsum() - lengths), lengths
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding the last row, is under ``target_size``."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Replace invalid UTF-8 and split batches by ``text`` size. Individual texts are never split."""
    for batch in map(_replace_invalid_utf8, batches):
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in slice_by_size(sizes, target_bytes)
        )


def _replace_invalid_utf8(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace invalid UTF-8 in ``text`` with U+FFFD, since Spark passes it through without validation."""
    try:
        batch["text"].validate(full=True)
    except pa.ArrowInvalid:
        raw = batch["text"].cast(pa.large_binary()).to_pylist()
        texts = pa.array(
            [text and text.decode(errors="replace") for text in raw], batch["text"].type
        )
        return batch.set_column(batch.schema.get_field_index("text"), "text", texts)
    return batch


def split_distinct_chunks(
    texts: Ragged, is_boundary: np.ndarray
) -> tuple[pa.BinaryArray, Ragged]:
    """Split texts before each boundary byte. Return the distinct chunks and each text's indices into them."""
    is_start = is_boundary.copy()
    is_start[texts.firsts] = True
    starts = np.flatnonzero(is_start)
    chunks = (
        Ragged(texts.values, np.append(starts, len(is_start)))
        .to_binary()
        .dictionary_encode()
    )
    return chunks.dictionary, Ragged(
        chunks.indices.to_numpy(), np.searchsorted(starts, texts.bounds)
    )


def concat_parts(
    indices: Ragged, parts: pa.BinaryArray, dtype: type = np.uint8
) -> Ragged:
    """Concatenate the parts selected by each row's indices and reinterpret the bytes as ``dtype``."""
    joined = Ragged.of_texts(parts.take(indices.values))
    return Ragged(
        joined.values.view(dtype),
        joined.bounds[indices.bounds] // np.dtype(dtype).itemsize,
    )

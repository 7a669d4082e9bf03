"""Executor-side conversions between Arrow batches of sparse vectors and dense numpy blocks."""

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pickpost.functions.expressions import SCORE_DECIMALS

# Target number of cells per dense block: 2 MiB of doubles, small enough to fit in the CPU cache.
BLOCK_CELLS = 1 << 18

# Minimum rows per block needed to amortize the overhead of a matrix multiplication.
MIN_BLOCK_ROWS = 64


def split_row_blocks(
    batches: Iterable[pa.RecordBatch], num_cols: int, cells: int = BLOCK_CELLS
) -> Iterator[pa.RecordBatch]:
    """Split batches so that a dense block with ``num_cols`` columns has about ``cells`` cells."""
    rows_per_block = max(MIN_BLOCK_ROWS, cells // max(1, num_cols))
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_block):
            yield batch.slice(start, rows_per_block)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group batches that are sorted by an integer column into one iterator per key."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts, lengths = np.unique(
                batch[column].to_numpy(), return_index=True, return_counts=True
            )
            yield from map(batch.slice, starts, lengths)

    return groupby(split_by_key(), key=lambda batch: batch[column][0].as_py())


def to_coo(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a column of sparse vectors to COO format: row indices, column indices and values."""
    entries = pc.list_flatten(vectors)
    return (
        pc.list_parent_indices(vectors).to_numpy(),
        pc.struct_field(entries, 0).to_numpy(),
        pc.struct_field(entries, 1).to_numpy(),
    )


def densify(vectors: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors' sorted active indices and a dense matrix with one column per active index."""
    rows, indices, values = to_coo(vectors)
    active_indices, columns = _factorize_positions(indices)
    dense = np.zeros((len(vectors), len(active_indices)))
    dense[rows, columns] = values
    return active_indices, dense


def sparse_dense_matmul(vectors: pa.Array, matrix: np.ndarray) -> np.ndarray:
    """Multiply a column of sparse vectors by a dense matrix."""
    active_indices, values = densify(vectors)
    return values @ matrix[active_indices]


def rated_indicator(ratings: np.ndarray) -> np.ndarray:
    """Return an indicator array with 1 for non-zero ratings and 0 elsewhere."""
    return (ratings != 0).astype(np.float64)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows so that their dot products are cosine similarities."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def pack(keep_mask: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """Build one list of structs per matrix row from the cells of ``fields`` selected by ``keep_mask``."""
    entries = pa.StructArray.from_arrays(
        [field[keep_mask] for field in fields.values()], list(fields)
    )
    return to_list_array(entries, keep_mask.sum(axis=1))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, num_cols: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), num_cols)


def score_keys(scores: np.ndarray, decimals: int = SCORE_DECIMALS) -> np.ndarray:
    """Compute the numpy equivalent of :func:`pickpost.functions.expressions.score_key`."""
    return np.trunc(scores * 10.0**decimals + np.copysign(0.5, scores))


def pack_sort_keys(
    keys: np.ndarray, tiebreakers: np.ndarray, tiebreaker_bits: int
) -> np.ndarray:
    """Pack integer-valued keys into int64s that sort by key descending, with ``tiebreakers`` in the low bits.

    Sorting the packed values is several times faster than a stable argsort. Keys may be ``-inf``.
    """
    limit = 2.0 ** (62 - tiebreaker_bits)
    clipped = np.clip(keys, -limit, limit)
    if np.count_nonzero(np.abs(clipped) == limit) > np.count_nonzero(np.isinf(keys)):
        clipped = np.unique(keys, return_inverse=True)[1].reshape(keys.shape)
    packed = clipped.astype(np.int64, order="C")
    packed *= -(1 << tiebreaker_bits)
    packed += tiebreakers
    return packed


def top_k_columns(keys: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's top ``count`` integer keys, breaking ties by lowest index."""
    num_cols = keys.shape[1]
    packed = pack_sort_keys(keys, np.arange(num_cols), num_cols.bit_length())
    if num_cols > 8 * count:
        packed.partition(count, axis=1)
        packed = packed[:, :count]
    packed.sort(axis=1)
    return packed[:, :count] & ((1 << num_cols.bit_length()) - 1)


def top_items_by_votes(
    num_rows: int, rows: np.ndarray, items: np.ndarray, votes: np.ndarray, count: int
) -> dict[str, pa.ListArray]:
    """Sum votes by row and item, and return each row's top ``items`` with their ``scores``.

    Items with no votes, or with a vote of ``-inf``, are excluded.
    """
    unique_items, columns = _factorize_positions(items)
    flat_indices = rows * len(unique_items) + columns
    shape = (num_rows, len(unique_items))
    sums = np.bincount(flat_indices, votes, num_rows * len(unique_items))
    keys = np.full(len(sums), -np.inf)
    keys[flat_indices] = score_keys(sums[flat_indices])
    top_columns = top_k_columns(keys.reshape(shape), count)
    top_indices = top_columns + np.arange(num_rows)[:, None] * len(unique_items)
    is_valid = keys[top_indices] > -np.inf
    lengths = is_valid.sum(axis=1)
    return {
        "items": to_list_array(
            unique_items[top_columns[is_valid]].astype(np.int32), lengths
        ),
        "scores": to_list_array(
            sums[top_indices[is_valid]].astype(np.float64), lengths
        ),
    }


def _factorize_positions(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique positions and the inverse indices, as ``np.unique`` does."""
    if positions.max(initial=0) > 64 * len(positions):
        return np.unique(positions, return_inverse=True)
    is_present = np.bincount(positions) > 0
    return np.flatnonzero(is_present), (np.cumsum(is_present) - 1)[positions]

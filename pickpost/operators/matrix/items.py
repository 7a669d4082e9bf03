"""A matrix with one row per catalogue item, such as the correlation model."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pickpost import limits
from pickpost.functions.blocks import (
    BLOCK_CELLS,
    lists_to_matrix,
    sparse_dense_matmul,
    split_row_blocks,
    to_lists,
    to_coo,
)
from pickpost.functions.frames import aggregate
from pickpost.operators.matrix.panels import PartitionedModel, BroadcastModel
from pickpost.storage.scratch import materialize


class Block(NamedTuple):
    """A batch of ``rows`` within a task, and a ``panel`` with one column per item starting at index ``first``."""

    rows: pa.RecordBatch
    first: int
    panel: np.ndarray

    @property
    def items(self) -> np.ndarray:
        return np.arange(self.first, self.first + self.panel.shape[1], dtype=np.int32)

    def scores(self) -> np.ndarray:
        """Multiply the rows' sparse ``entries`` by the panel."""
        return sparse_dense_matmul(self.rows["entries"], self.panel)

    def holds(self, column: str = "entries") -> np.ndarray:
        """Return a boolean mask of the panel items for which each row has an entry."""
        row_indices, item_indices, _ = to_coo(self.rows[column])
        mask = np.zeros((len(self.rows), self.panel.shape[1]), bool)
        in_panel = (item_indices >= self.first) & (
            item_indices < self.first + mask.shape[1]
        )
        mask[row_indices[in_panel], item_indices[in_panel] - self.first] = True
        return mask


# Called with blocks that share the same panel.
BlockKernel = Callable[[Iterator[Block]], Iterator[pa.RecordBatch]]


class ItemMatrix:
    """A matrix in COO format: ``cells`` has item index ``i``, column ``j`` and ``value``. Missing cells are 0."""

    def __init__(self, cells: DataFrame, size: int, width: int | None = None):
        self.cells = cells.select("i", "j", "value")
        self.size = size
        self.width = size if width is None else width
        self._height = max(
            1, limits.PANEL_CELLS.of(cells.sparkSession) // max(1, self.width)
        )

    @classmethod
    def symmetric(cls, upper_triangle: DataFrame, size: int) -> "ItemMatrix":
        """Build a symmetric matrix from its upper triangle (``i <= j``)."""
        mirrored_indices = "if(i = j, array(struct(i, j)), array(struct(i, j), struct(j AS i, i AS j)))"
        return cls(
            upper_triangle.selectExpr(f"inline({mirrored_indices})", "value"), size
        )

    @property
    def is_split(self) -> bool:
        """Whether the matrix is too large for one task, so kernels process one panel at a time."""
        return self.size > self._height

    def prepare(self) -> None:
        """Materialize the matrix eagerly so that it outlives the scratch scope of its first use."""
        _ = self._shipment

    def apply(
        self,
        rows: DataFrame,
        kernel: BlockKernel,
        schema: str,
        order: Sequence[str] = (),
        block_cells: int = BLOCK_CELLS,
        tasks: int | None = None,
    ) -> DataFrame:
        """Run the kernel on all rows against every panel. ``tasks`` optionally sets the partition count."""
        size = self.size
        width = self.width
        height = self._height

        def process_panel(
            batches: Iterable[pa.RecordBatch], panel_index: int, cells: pa.Table
        ) -> Iterator:
            first_item = panel_index * height
            panel = _build_transposed_panel(
                cells, first_item, min(height, size - first_item), width
            )
            blocks = split_row_blocks(batches, max(panel.shape), block_cells)
            return kernel(Block(block, first_item, panel) for block in blocks)

        return self._shipment.apply(rows, process_panel, schema, order, tasks)

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a few dense column vectors, for use in iterative solvers."""
        if not self.is_split:
            return self._dense @ vectors
        width = self.width
        broadcast_vectors = self.cells.sparkSession.sparkContext.broadcast(vectors)

        def multiply_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in split_row_blocks(batches, width):
                sums = to_lists(
                    sparse_dense_matmul(block["entries"], broadcast_vectors.value)
                )
                yield pa.record_batch({"i": block["i"], "sums": sums})

        rows = self._rows.mapInArrow(
            multiply_partition, "i int, sums array<double>"
        ).toArrow()
        broadcast_vectors.destroy()
        product = np.zeros((self.size, vectors.shape[1]))
        product[rows["i"].to_numpy()] = lists_to_matrix(rows["sums"], vectors.shape[1])
        return product

    @cached_property
    def _shipment(self) -> BroadcastModel | PartitionedModel:
        if self.is_split:
            return PartitionedModel(
                self.cells, f"int(i DIV {self._height})", -(-self.size // self._height)
            )
        return BroadcastModel(self.cells.sparkSession, self.cells.toArrow())

    @cached_property
    def _dense(self) -> np.ndarray:
        return _build_transposed_panel(self._shipment.table, 0, self.size, self.width).T

    @cached_property
    def _rows(self) -> DataFrame:
        return materialize(
            aggregate(self.cells, ["i"], "collect_list(struct(j, value)) AS entries")
        )


def _build_transposed_panel(
    cells: pa.Table, first_item: int, height: int, width: int
) -> np.ndarray:
    panel = np.zeros((width, height))
    panel[cells["j"].to_numpy(), cells["i"].to_numpy() - first_item] = cells[
        "value"
    ].to_numpy()
    return panel

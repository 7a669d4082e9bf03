"""Two strategies for applying a model to a large table: broadcast it, or partition it into panels.

Both run a kernel on every combination of row and model panel exactly once. If ``order`` is given,
the rows in each kernel call are sorted by those columns in ascending order.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pickpost.functions.blocks import group_sorted_batches
from pickpost.functions.expressions import hash_bucket, explode_buckets, struct
from pickpost.functions.frames import aggregate, union_all
from pickpost.operators.sizing import min_tasks, max_tasks
from pickpost.storage.scratch import materialize

# Called with row batches, a panel index and that panel's slice of the model.
Kernel = Callable[[Iterable[pa.RecordBatch], int, pa.Table], Iterator[pa.RecordBatch]]

# Target number of rows per shard. Each shard gets one shuffled copy of each panel.
SHARD_ROWS = 1 << 20

# Number of array-valued rows into which a panel is packed for the shuffle.
PANEL_CHUNKS = 64


class BroadcastModel:
    """A model already known to fit in one task. It is broadcast to avoid shuffling the rows."""

    def __init__(self, spark: SparkSession, table: pa.Table):
        self.table = table
        self._context = spark.sparkContext

    def apply(
        self,
        rows: DataFrame,
        kernel: Kernel,
        schema: str,
        order: Sequence = (),
        tasks: int | None = None,
    ) -> DataFrame:
        broadcast_table = self._shared
        rows = rows.repartition(tasks, F.xxhash64(rows.columns[0])) if tasks else rows
        sorted_rows = rows.sortWithinPartitions(*order) if order else rows
        return sorted_rows.mapInArrow(
            lambda batches: kernel(batches, 0, broadcast_table.value), schema
        )

    @cached_property
    def _shared(self) -> Broadcast:
        return self._context.broadcast(self.table)


class PartitionedModel:
    """A model partitioned by ``panel_expr`` into ``count`` panels, each of which fits in one task.

    A shuffle co-locates each shard of rows with each panel. A task keeps the panel in memory and
    streams the shard.
    """

    def __init__(self, model: DataFrame, panel_expr: str, count: int):
        self._count = count
        self._empty = to_arrow_schema(model.schema).empty_table()
        cells = model.selectExpr(
            f"{panel_expr} AS panel",
            f"{hash_bucket(PANEL_CHUNKS, '*')} AS chunk",
            "struct(*) AS cell",
        )
        chunks = aggregate(cells, ["panel", "chunk"], "collect_list(cell) AS cells")
        columnar_expr = struct(*(f"cells.{name} AS {name}" for name in model.columns))
        self._chunks = materialize(
            chunks.selectExpr("panel", f"{columnar_expr} AS cells")
        )

    def apply(
        self,
        rows: DataFrame,
        kernel: Kernel,
        schema: str,
        order: Sequence = (),
        tasks: int | None = None,
    ) -> DataFrame:
        spark = rows.sparkSession
        num_panels = self._count
        empty_panel = self._empty
        columns = rows.columns

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            panel_cache = {}
            for part, part_batches in group_sorted_batches(batches, "part"):
                tile_id, is_shard = divmod(part, 2)
                if is_shard:
                    shard = (batch.select(columns) for batch in part_batches)
                    yield from kernel(
                        shard,
                        tile_id % num_panels,
                        panel_cache.get(tile_id, empty_panel),
                    )
                else:
                    list_columns = pa.chunked_array(
                        [batch["cells"] for batch in part_batches]
                    ).flatten()
                    panel_cache = {
                        tile_id: pa.table(
                            [pc.list_flatten(column) for column in list_columns],
                            empty_panel.column_names,
                        )
                    }

        num_shards = (
            max(
                rows.count() // SHARD_ROWS,
                ((tasks or min_tasks(spark)) - 1) // num_panels,
            )
            + 1
        )
        combined = union_all(
            rows.selectExpr(
                "*",
                f"{hash_bucket(num_shards, columns[0])} AS shard",
                f"{explode_buckets(num_panels)} AS panel",
            ),
            self._chunks.selectExpr(
                "panel", "cells", f"{explode_buckets(num_shards)} AS shard"
            ),
        )
        # A tile is a (panel, shard) pair. Its panel chunks sort immediately before its rows.
        parts = combined.selectExpr(
            "*", f"2 * (shard * {num_panels}L + panel) + int(cells IS NULL) AS part"
        )
        tasks = tasks or min(num_panels * num_shards, max_tasks(spark))
        tiles = parts.repartitionById(tasks, F.expr(f"int(part DIV 2 % {tasks})"))
        return tiles.sortWithinPartitions("part", *order).mapInArrow(
            process_partition, schema
        )

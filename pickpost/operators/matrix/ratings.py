"""The user-item rating matrix, stored as one sparse row per user.

Missing ratings are implicit zeros. Rows are shuffled once, by user, so popular items do not
become hot keys. Row size is bounded by the catalogue size, which also limits skew from crawlers.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpost import limits
from pickpost.functions.blocks import (
    BLOCK_CELLS,
    densify,
    rated_indicator,
    split_row_blocks,
    group_sorted_batches,
)
from pickpost.functions.expressions import hash_bucket
from pickpost.functions.frames import aggregate
from pickpost.operators.matrix.moments import Moments, moment_aggregates
from pickpost.operators.sizing import shuffle_partitions
from pickpost.sources.catalogue import Catalogue, require_vectors_fit_in_memory
from pickpost.storage.scratch import materialize

ENTRIES_TYPE = "array<struct<item: int, value: double>>"

SMALL_CATALOGUE_ITEMS = 1_000

# Runs in a task on a block of users, given the block's item indices and its dense ratings for them.
type PerBlock[Result] = Callable[[np.ndarray, np.ndarray], Result]

# Returns the two matrices whose columns are multiplied. Both must be 0 wherever the rating is 0.
type Factors = PerBlock[tuple[np.ndarray, np.ndarray]]


class RatingMatrix:
    """A sparse user-item rating matrix.

    Each row of ``vectors`` has a ``user_id`` and non-zero ``entries`` (item, value) sorted by item.
    The matrix is evaluated lazily. Call :meth:`stored` if it will be read more than once.
    """

    def __init__(
        self, vectors: DataFrame, catalogue: Catalogue, width: int | None = None
    ):
        self.vectors = vectors
        self.catalogue = catalogue
        self.width = catalogue.size if width is None else width
        self.spark = vectors.sparkSession

    @classmethod
    def of(cls, ratings: DataFrame, catalogue: Catalogue) -> "RatingMatrix":
        """Build from rows of ``user_id``, ``item_id`` and ``rating``, unique per user-item pair.

        Every user is included, even if all their ratings are 0, null or for items outside the catalogue.
        """
        return cls.pack(catalogue.locate(ratings), catalogue)

    @classmethod
    def of_positive(cls, ratings: DataFrame, catalogue: Catalogue) -> "RatingMatrix":
        """Like :meth:`of`, but keep only positive ratings and drop users who have none."""
        return cls.pack(
            catalogue.locate(ratings).where("item IS NOT NULL AND rating > 0"),
            catalogue,
        )

    @classmethod
    def pack(
        cls, cells: DataFrame, catalogue: Catalogue, value: str = "rating"
    ) -> "RatingMatrix":
        """Build from rows with a ``user_id`` and an ``item`` index, using the SQL expression ``value``."""
        return cls(aggregate(cells, ["user_id"], collect_entries(value)), catalogue)

    @property
    def user_type(self) -> str:
        """The SQL type of the user ids."""
        return dict(self.vectors.dtypes)["user_id"]

    def stored(self) -> "RatingMatrix":
        """Return this matrix materialized to a scratch table."""
        return RatingMatrix(materialize(self.vectors), self.catalogue, self.width)

    def cells(self) -> DataFrame:
        """Explode the entries into rows of ``user_id``, ``item`` and ``value``."""
        return self.vectors.selectExpr("user_id", "inline(entries)")

    def with_constant_item(self) -> "RatingMatrix":
        """Append an item that every user rates 1. Its cross products give the item totals and user count."""
        entries = f"array_append(entries, struct({self.width} AS item, 1D AS value)) AS entries"
        return RatingMatrix(
            self.vectors.selectExpr("user_id", entries), self.catalogue, self.width + 1
        )

    @cached_property
    def moments(self) -> Moments:
        require_vectors_fit_in_memory(self.spark, self.width)
        cells = self.with_constant_item().vectors.selectExpr("inline(entries)")
        stats = (
            aggregate(cells, ["item"], *moment_aggregates("value"))
            .toArrow()
            .to_pandas()
            .set_index("item")
        )
        item_stats = stats.reindex(range(self.width), fill_value=0)
        num_users = int(stats["raters"].get(self.width, 0))
        return Moments(
            num_users,
            **{name: column.to_numpy() for name, column in item_stats.items()},
        )

    def map_users(self, block_fn: PerBlock[dict], extra_schema: str) -> DataFrame:
        """Return ``vectors`` with the ``extra_schema`` columns that ``block_fn`` computes for each block."""
        width = self.width

        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in split_row_blocks(batches, width):
                extra_columns = block_fn(*densify(block["entries"]))
                yield pa.record_batch(
                    {
                        "user_id": block["user_id"],
                        "entries": block["entries"],
                        **extra_columns,
                    }
                )

        return self.vectors.mapInArrow(
            map_partition,
            f"user_id {self.user_type}, entries {ENTRIES_TYPE}, {extra_schema}",
        )

    def sum_by_item(
        self, block_fn: PerBlock[np.ndarray], num_values: int
    ) -> np.ndarray:
        """Sum the output of ``block_fn`` over all blocks. It must return ``num_values`` values per block item."""
        require_vectors_fit_in_memory(self.spark, self.width)
        width = self.width

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((width, num_values))
            for block in split_row_blocks(batches, max(width, num_values)):
                items, ratings = densify(block["entries"])
                sums[items] += block_fn(items, ratings)
            nonzero_indices = np.flatnonzero(sums)
            yield pa.record_batch(
                {"cell": nonzero_indices, "value": sums.ravel()[nonzero_indices]}
            )

        partial_sums = self.vectors.select("entries").mapInArrow(
            sum_partition, "cell bigint, value double"
        )
        cells = aggregate(partial_sums, ["cell"], "sum(value) AS value").toArrow()
        totals = np.zeros(width * num_values)
        totals[cells["cell"].to_numpy()] = cells["value"].to_numpy()
        return totals.reshape(width, num_values)

    def cross_products(self, **measures: Factors) -> DataFrame:
        """Sum each measure's products over all users, for item pairs ``i <= j`` with a common rater."""
        sums = [f"sum({name}) AS {name}" for name in measures]
        return aggregate(self.partial_cross_products(**measures), ["i", "j"], *sums)

    def partial_cross_products(self, **measures: Factors) -> DataFrame:
        """Return the per-task partial sums that :meth:`cross_products` aggregates.

        Block matrix multiplication avoids exploding each user's item pairs into rows. If the
        sums for all items do not fit in a task, ``i`` is split into stripes and each user is
        replicated to every stripe that contains one of their items.
        """
        width = self.width
        height = max(1, min(width, limits.PANEL_CELLS.of(self.spark) // max(1, width)))
        is_dense = self.catalogue.bounded

        def multiply_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for stripe, stripe_batches in group_sorted_batches(batches, "stripe"):
                blocks = _block_products(
                    stripe_batches, measures, stripe * height, height, width
                )
                # Few pairs recur in a large catalogue, so a dense accumulator would be nearly all zeros.
                for block in (
                    [_sum_block_products(blocks, stripe * height, height, width)]
                    if is_dense
                    else blocks
                ):
                    yield _upper_triangle_batch(*block, list(measures))

        schema = ", ".join(["i int", "j int", *(f"{name} double" for name in measures)])
        return self._striped(height).mapInArrow(multiply_partition, schema)

    def _striped(self, height: int) -> DataFrame:
        """Replicate ``entries`` to each ``stripe`` they overlap, sorted by stripe within each partition."""
        if self.width <= height:
            return self.vectors.selectExpr("0 AS stripe", "entries")
        stripe_expr = f"explode(array_distinct(transform(entries.item, item -> item DIV {height}))) AS stripe"
        # Each salt bucket emits sums for its whole stripe, so use only enough to fill the partitions.
        num_partitions = shuffle_partitions(self.spark)
        salt = F.expr(
            hash_bucket(2 * num_partitions * height // self.width + 1, "user_id")
        )
        partitioned = self.vectors.selectExpr("*", stripe_expr).repartition(
            num_partitions, "stripe", salt
        )
        return partitioned.sortWithinPartitions("stripe").select("stripe", "entries")


def collect_entries(value: str) -> str:
    """Return a SQL aggregate that collects ``item`` and each non-zero ``value`` into sorted ``entries``."""
    entry = (
        f"if(item IS NOT NULL AND {value} != 0, struct(item, {value} AS value), NULL)"
    )
    return f"sort_array(collect_list({entry})) AS entries"


def gram_measure(transform: PerBlock[np.ndarray]) -> Factors:
    """Return a measure that produces the Gram matrix of the transformed block."""

    def get_factors(
        items: np.ndarray, ratings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        block = transform(items, ratings)
        return block, block

    return get_factors


DOT = gram_measure(lambda items, ratings: ratings)
CO_RATERS = gram_measure(lambda items, ratings: rated_indicator(ratings))


def _block_products(
    batches: Iterable[pa.RecordBatch],
    measures: dict[str, Callable],
    stripe_start: int,
    height: int,
    width: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each block of users, yield its items in the stripe, all its items, and their products per measure."""
    # In a large catalogue each user adds new item columns, so small blocks minimize zero padding.
    for block in split_row_blocks(
        batches, width, cells=4 * BLOCK_CELLS if width <= SMALL_CATALOGUE_ITEMS else 0
    ):
        items, ratings = densify(block["entries"])
        stripe_slice = slice(
            *np.searchsorted(items, [stripe_start, stripe_start + height])
        )
        operands = (measure(items, ratings) for measure in measures.values())
        yield items[stripe_slice], items, np.stack(
            [left[:, stripe_slice].T @ right for left, right in operands]
        )


def _sum_block_products(
    blocks: Iterator[tuple], stripe_start: int, height: int, width: int
) -> tuple[np.ndarray, ...]:
    totals = None
    for rows, columns, sums in blocks:
        totals = np.zeros((len(sums), height, width)) if totals is None else totals
        totals[:, rows[:, None] - stripe_start, columns] += sums
    return np.arange(stripe_start, stripe_start + height), np.arange(width), totals


def _upper_triangle_batch(
    rows: np.ndarray, columns: np.ndarray, sums: np.ndarray, names: list[str]
) -> pa.RecordBatch:
    row_idx, col_idx = np.nonzero(sums.any(axis=0) & (rows[:, None] <= columns))
    pairs = {
        "i": rows[row_idx].astype(np.int32),
        "j": columns[col_idx].astype(np.int32),
    }
    return pa.record_batch(
        pairs | {name: total[row_idx, col_idx] for name, total in zip(names, sums)}
    )

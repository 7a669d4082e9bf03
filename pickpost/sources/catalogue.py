"""The item catalogue, which maps item ids to vector and matrix indices."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickpost import limits
from pickpost.functions.expressions import collect_sorted_list
from pickpost.functions.frames import aggregate, constant_array
from pickpost.operators.joins import lookup
from pickpost.operators.ranking import add_global_index
from pickpost.sources.tables import read_lines
from pickpost.storage.scratch import materialize


@dataclass(frozen=True)
class Catalogue:
    """Distinct ``item_id`` values with a zero-based ``item`` index assigned in UTF-8 byte order.

    Indices sort in the same order as ids, so breaking ties by either is equivalent, and the order
    of the master file has no effect. ``ids`` holds the item ids if the catalogue is small enough
    to broadcast, and is None otherwise.
    """

    items: DataFrame
    size: int
    ids: list[str] | None

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Catalogue":
        """Read an item master file. Each non-empty line is used as an id without splitting or trimming."""
        return cls.of(read_lines(spark, path).selectExpr("line AS item_id"))

    @classmethod
    def of(cls, item_ids: DataFrame) -> "Catalogue":
        spark = item_ids.sparkSession
        broadcast_limit = limits.CATALOGUE_ITEMS.of(spark)
        valid_ids = item_ids.select("item_id").filter("item_id != ''")
        head = valid_ids.limit(broadcast_limit + 1).toArrow()
        if head.num_rows > broadcast_limit:
            head = valid_ids.distinct().limit(broadcast_limit + 1).toArrow()
        if head.num_rows > broadcast_limit:
            items, size = add_global_index(valid_ids.distinct(), ["item_id"], "item")
            return cls(
                materialize(items.selectExpr("item_id", "int(item) AS item")),
                size,
                ids=None,
            )
        ids = head["item_id"].unique().sort()
        items = pa.table(
            {"item_id": ids, "item": pa.array(range(len(ids)), pa.int32())}
        )
        return cls(spark.createDataFrame(items), len(ids), ids.to_pylist())

    @property
    def bounded(self) -> bool:
        return self.ids is not None

    def locate(
        self, rows: DataFrame, id_column: str = "item_id", name: str = "item"
    ) -> DataFrame:
        """Add each row's item index, or null if the item is not in the catalogue."""
        index_df = self.items.toDF(id_column, name)
        if self.bounded:
            return rows.join(F.broadcast(index_df), id_column, "left")
        return lookup(rows, index_df, [id_column], "left")

    def join_by_item(
        self, rows: DataFrame, lookup_df: DataFrame, item: str = "item"
    ) -> DataFrame:
        """Join a lookup table that has one small row per item index."""
        return (
            rows.join(F.broadcast(lookup_df), item)
            if self.bounded
            else lookup(rows, lookup_df, [item])
        )

    def label(self, rows: DataFrame, **renames: str) -> DataFrame:
        """Replace item index columns with id columns. The default mapping is ``item="item_id"``."""
        renames = renames or {"item": "item_id"}
        output_columns = [renames.get(column, column) for column in rows.columns]
        if self.bounded:
            id_exprs = {
                index_column: F.get(self._id_array, index_column)
                for index_column in renames
            }
            return rows.withColumns(id_exprs).toDF(*output_columns)
        for index_column, id_column in renames.items():
            rows = lookup(
                rows, self.items.toDF(id_column, index_column), [index_column]
            )
        return rows.select(*output_columns)

    def label_pairs(self, pairs: DataFrame) -> DataFrame:
        """Replace the item indices ``i`` and ``j`` with the ids ``item_i`` and ``item_j``."""
        return self.label(pairs, i="item_i", j="item_j")

    def label_lists(
        self, rows: DataFrame, column: str, keys: Sequence[str]
    ) -> DataFrame:
        """Replace the item indices in an array column with item ids, using :meth:`map_lists`."""
        return self.map_lists(rows, column, keys, self.items.select("item", "item_id"))

    def map_lists(
        self, rows: DataFrame, column: str, keys: Sequence[str], mapping: DataFrame
    ) -> DataFrame:
        """Replace the item indices in an array column, given a mapping of every index to a small value.

        ``keys`` must uniquely identify each row.
        """
        mapping = mapping.toDF("_item", "_value")
        if self.bounded:
            values_by_index = mapping.toArrow().sort_by("_item")["_value"].to_pylist()
            lookup_array = constant_array(
                values_by_index, dict(mapping.dtypes)["_value"]
            )
            return rows.withColumn(
                column, F.transform(column, lambda item: F.get(lookup_array, item))
            )
        rows = materialize(rows)
        exploded = lookup(
            rows.selectExpr(*keys, f"posexplode({column}) AS (_place, _item)"),
            mapping,
            ["_item"],
        )
        lists = aggregate(
            exploded, keys, f"{collect_sorted_list('_value', by='_place')} AS _values"
        )
        mapped = rows.join(lists, list(keys), "left").withColumn(
            column, F.expr("coalesce(_values, array())")
        )
        return mapped.select(*rows.columns)

    def table_of(self, **columns: np.ndarray | pa.Array) -> DataFrame:
        """Build a DataFrame keyed by item id from arrays in item index order."""
        spark = self.items.sparkSession
        if self.bounded:
            table = pa.table({"item_id": pa.array(self.ids, pa.string()), **columns})
            return spark.createDataFrame(table).coalesce(1)
        return self.label(
            spark.createDataFrame(pa.table({"item": np.arange(self.size), **columns}))
        )

    def listing(self) -> DataFrame:
        """Return the id-to-index mapping to save with a model."""
        return self.items.coalesce(1) if self.bounded else self.items

    @cached_property
    def _id_array(self) -> Column:
        return constant_array(self.ids, "string")


def require_vectors_fit_in_memory(spark: SparkSession, num_items: int) -> None:
    """Raise ValueError if the item count exceeds the limit for in-memory vectors."""
    if num_items > limits.VECTOR_ITEMS.of(spark):
        raise ValueError(
            f"this model holds a vector over all {num_items} items in memory; raise {limits.VECTOR_ITEMS.key},"
            " or take lists and neighbours from pickpost.operators.recommend.routes"
        )


def with_item_values(rows: DataFrame, item: str, **arrays: np.ndarray) -> DataFrame:
    """Add columns from arrays in item index order, using literals for small arrays and a join otherwise."""
    spark, (size,) = rows.sparkSession, set(map(len, arrays.values()))
    if size > limits.CATALOGUE_ITEMS.of(spark):
        table = pa.table({item: np.arange(size, dtype=np.int32), **arrays})
        return lookup(rows, spark.createDataFrame(table), [item])
    types = {
        name: "bigint" if values.dtype.kind == "i" else "double"
        for name, values in arrays.items()
    }
    literals = {
        name: constant_array(values.tolist(), types[name])
        for name, values in arrays.items()
    }
    return rows.withColumns(
        {name: F.get(values, item) for name, values in literals.items()}
    )

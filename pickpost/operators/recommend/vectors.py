"""Convert the rating matrix to plain arrays for export, or to MLlib vectors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from pickpost.functions.blocks import (
    densify,
    split_row_blocks,
    to_list_array,
    normalize_rows,
)
from pickpost.operators.matrix.ratings import RatingMatrix


def sparse_vectors(matrix: RatingMatrix) -> DataFrame:
    """Return each user's non-zero ``ratings`` and their ``indices`` in a catalogue of ``size`` items."""
    return matrix.vectors.selectExpr(
        "user_id",
        f"{matrix.width} AS size",
        "entries.item AS indices",
        "entries.value AS ratings",
    )


def ml_vectors(matrix: RatingMatrix, unit_length: bool = False) -> DataFrame:
    """Return each user's ratings as a sparse MLlib ``features`` vector, optionally L2-normalized.

    Spark has no function that builds a sparse vector, so tasks populate the ``VectorUDT`` struct directly.
    """
    width = matrix.width

    def build_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_row_blocks(batches, width):
            items, ratings = densify(block["entries"])
            nonzero = np.nonzero(ratings)
            lengths = np.count_nonzero(ratings, axis=1)
            udt_fields = {
                "type": np.zeros(len(block), np.int8),
                "size": np.full(len(block), width, np.int32),
                "indices": to_list_array(items[nonzero[1]].astype(np.int32), lengths),
                "values": to_list_array(
                    (normalize_rows(ratings) if unit_length else ratings)[nonzero],
                    lengths,
                ),
            }
            features = pa.record_batch(udt_fields).to_struct_array()
            yield pa.record_batch({"user_id": block["user_id"], "features": features})

    schema = StructType(
        [matrix.vectors.schema["user_id"], StructField("features", VectorUDT())]
    )
    return matrix.vectors.mapInArrow(build_vectors, schema)

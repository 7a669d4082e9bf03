"""Helpers for building DataFrames from SQL expressions."""

import json
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def aggregate(rows: DataFrame, keys: Sequence[str], *expressions: str) -> DataFrame:
    """Group by ``keys`` and apply the SQL aggregate expressions."""
    return rows.groupBy(*keys).agg(*map(F.expr, expressions))


def with_columns_evaluated_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Predicate pushdown inlines a projected expression into every filter that references it, but
    the optimizer does not inline generator output.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def constant_array(values: list, element_type: str) -> Column:
    """Embed a list in the plan as an array literal to avoid a lookup join. The caller must bound its size."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame(pa.table(dict.fromkeys(schema.names, [])), schema)

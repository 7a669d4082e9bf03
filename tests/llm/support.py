"""Helpers for building small synthetic corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "_key",
    "_slice",
    "key",
    "kept",
    "matches",
    "row",
    "row_key",
    "score",
    "shard",
    "size",
    "a.b c",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "x",
    "Ünï çödé ß İ ﬁ 😀 𐍈 日本語のテキスト。",
    "a\x00b \ufeff\u00a0c\u2003 \u2003d\u0085 e  \n\n  f  ",
    "it's we'll don't 'S 3.14, x.y,z\n",
]


def table(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, adding columns with conflicting names."""
    return with_conflicting_columns(
        table(spark, list(rows), doc_id=pa.int64(), text=pa.string())
    )


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words that are very unlikely to collide across seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghijklmnopqrstuvwxyz", k=rng.randint(4, 11)))
        for _ in range(count)
    ]


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def assert_filtered_rows(result_df: DataFrame, expected_rows: list[tuple]) -> None:
    """Assert that the result has exactly the expected IDs and texts, with the extra columns unchanged."""
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sort_rows(result_df) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in expected_rows
    )

"""Explicit schemas and batch and streaming readers for the raw inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from pickpost.storage import files

CELLS_SCHEMA = "user_id string, family string, qualifier string, value string, written_at timestamp"
PUTS_SCHEMA = (
    "put_id bigint, user_id string, item_id string, value string,"
    " written_at timestamp, arrived_at timestamp"
)
WIDE_ROWS_SCHEMA = (
    "row_key binary,"
    " cells array<struct<family: string, qualifier: binary, value: binary, written_at: timestamp>>"
)
LINES_SCHEMA = "line_id bigint, line string"
SEARCH_LINES_SCHEMA = f"{LINES_SCHEMA}, saved_at timestamp"
POSTING_LINES_SCHEMA = f"{LINES_SCHEMA}, posted_at timestamp"

# Text has no timestamps: searches are treated as pre-existing, postings use the file modification time.
_TEXT_TIMESTAMP_EXPRS = {
    LINES_SCHEMA: [],
    SEARCH_LINES_SCHEMA: ["timestamp(NULL) AS saved_at"],
    POSTING_LINES_SCHEMA: ["_metadata.file_modification_time AS posted_at"],
}

# Input size limit per micro-batch, which bounds how much data a hot key can send to one task.
BYTES_PER_BATCH = 8 << 30


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_lines(spark: SparkSession, path: str, schema: str = LINES_SCHEMA) -> DataFrame:
    """Read lines from a UTF-8 text file or directory, or from a table if the path ends in .parquet.

    Text lines get ids that are unique within this read.
    """
    if is_table(path):
        return read_table(spark, path, schema)
    return _as_lines(
        spark.read.text(path), schema, line_id="monotonically_increasing_id()"
    )


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, or replay a single file."""
    return (
        _stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(_folder_or_glob(spark, path))
    )


def stream_lines(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    """Streaming version of :func:`read_lines`.

    A text line's id is a hash of its file path and content, so duplicate lines in a file share an id.
    """
    if is_table(path):
        return stream_table(spark, path, schema, files_per_batch)
    text_df = _stream_reader(spark, files_per_batch).text(_folder_or_glob(spark, path))
    return _as_lines(text_df, schema, line_id="xxhash64(_metadata.file_path, value)")


def is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _as_lines(text_df: DataFrame, schema: str, line_id: str) -> DataFrame:
    return text_df.selectExpr(
        f"{line_id} AS line_id", "value AS line", *_TEXT_TIMESTAMP_EXPRS[schema]
    )


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a rate-limited stream reader that processes files regardless of their modification time."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def _folder_or_glob(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob, since the file source only accepts directories and globs."""
    return f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path

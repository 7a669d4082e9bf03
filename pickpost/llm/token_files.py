"""Binary token files that store token ids as variable-byte encoded frequency ranks.

Directory layout:

- ``vocabulary``: a Parquet table of each observed ``id`` and its ``count``. Ranks are zero-based,
  ordered by descending count with ties broken by ascending id.
- ``tokens/*.bin``: sequences of blocks. Each block has a header (magic bytes ``PPT1``, document count,
  null document id count, token count), 64-bit document ids, document lengths, and the control and
  data bytes of the ranks. Integers are little-endian and 32-bit unless stated otherwise.
- ``index``: a Parquet table of each block's ``file``, ``offset``, ``size``, ``checksum``,
  ``first_doc_id``, ``last_doc_id``, ``n_tokens`` and global token offset (``start``).

Each task attempt writes its own file, and the index references only files from successful attempts.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pickpost.functions.frames import aggregate
from pickpost.llm.arrays import varbyte
from pickpost.llm.arrays.ragged import Ragged, slice_by_size
from pickpost.llm.tokenizing import Tokens
from pickpost.operators.ranking import with_running_total
from pickpost.operators.sizing import shuffle_partitions
from pickpost.storage.files import full_uri, publishing, write_table
from pickpost.storage.scratch import materialize, scratch_scope

MAGIC = b"PPT1"
HEADER_FORMAT = "<4sIII"
ID_TYPE = np.dtype("<u4")

# Target tokens per block. A block ends with the document that pushes it over this threshold.
BLOCK_TOKENS = 1 << 18

# Exclusive upper bound on token ids. Limits the size of the rank lookup table sent to every task.
ID_LIMIT = 1 << 22

BLOCK_INDEX_SCHEMA = pa.schema(
    {"part": pa.int32(), "file": pa.string()}
    | dict.fromkeys(
        ["offset", "size", "checksum", "first_doc_id", "last_doc_id", "n_tokens"],
        pa.int64(),
    )
)


def write_token_files(tokens: Tokens, path: str) -> None:
    """Publish the tokens to a new directory.

    Documents are sorted by ascending id, nulls first. Rows with duplicate ids are all written,
    ordered by a hash of their tokens. Tasks access the directory through ``pyarrow.fs``.
    """
    spark = tokens.rows.sparkSession
    with publishing(spark, path) as output_dir, scratch_scope():
        df = tokens.rows.selectExpr(
            "doc_id", "ids", "monotonically_increasing_id() AS copy"
        )
        df = materialize(df, compression="zstd")
        vocab_df = write_table(
            _count_ids(tokens._replace(rows=df)), f"{output_dir}/vocabulary"
        )
        sort_keys = ["doc_id", F.xxhash64("ids"), "copy"]
        sorted_tokens = tokens._replace(
            rows=df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        )
        blocks_df = _write_blocks(
            sorted_tokens,
            _ids_by_rank(vocab_df),
            full_uri(spark, f"{output_dir}/tokens"),
        )
        blocks_df = materialize(blocks_df).selectExpr("*", "0 AS whole")
        index_df = with_running_total(
            blocks_df, ["whole"], ["part", "offset"], "n_tokens", "end", is_hot="true"
        )
        index_df.selectExpr(
            *BLOCK_INDEX_SCHEMA.names[1:], "end - n_tokens AS start"
        ).write.parquet(f"{output_dir}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of packed little-endian 32-bit integers.
    """
    rank_to_id = _ids_by_rank(spark.read.parquet(f"{path}/vocabulary"))
    uri = full_uri(spark, f"{path}/tokens")

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, tokens_dir = _resolve_filesystem(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{tokens_dir}/{entry['file']}") as file:
                block = file.read_at(entry["size"], entry["offset"])
            if zlib.crc32(block) != entry["checksum"]:
                raise ValueError(
                    f"{entry['file']} is damaged after byte {entry['offset']}"
                )
            doc_ids, ranks = _unpack_block(block)
            ids = Ragged(rank_to_id.take(ranks.values), ranks.bounds).to_binary()
            starts = entry["start"] + ranks.bounds[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": ranks.lengths,
                    "ids": ids,
                }
            )

    index_df = spark.read.parquet(f"{path}/index").repartitionByRange(
        shuffle_partitions(spark), "start"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return index_df.sortWithinPartitions("start").mapInArrow(read_blocks, schema)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _iter_token_blocks(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    for batch in batches:
        lengths = (
            pc.binary_length(batch["ids"]).fill_null(0).to_numpy() // id_type.itemsize
        )
        for row_slice in slice_by_size(lengths, BLOCK_TOKENS):
            ids = Ragged.of_texts(batch["ids"][row_slice]).values.view(id_type)
            yield batch[row_slice], Ragged.of_lengths(ids, lengths[row_slice])


def _count_ids(tokens: Tokens) -> DataFrame:
    df, id_type = tokens

    def count_partition_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for _, ids in _iter_token_blocks(batches, id_type):
            if ids.values.max(initial=0) >= ID_LIMIT:
                raise ValueError(f"token ids must be below {ID_LIMIT}")
            new_counts = np.bincount(ids.values, minlength=len(counts))
            new_counts[: len(counts)] += counts
            counts = new_counts
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = df.select("ids").mapInArrow(
        count_partition_ids, "id bigint, count bigint"
    )
    return aggregate(partial_counts_df, ["id"], "sum(count) AS count")


def _ids_by_rank(vocab_df: DataFrame) -> np.ndarray:
    sorted_vocab = vocab_df.toArrow().sort_by(
        [("count", "descending"), ("id", "ascending")]
    )
    return sorted_vocab["id"].to_numpy().astype(ID_TYPE)


def _write_blocks(tokens: Tokens, rank_to_id: np.ndarray, uri: str) -> DataFrame:
    """Write one file per partition and return an index entry for each block."""
    df, id_type = tokens
    id_to_rank = np.zeros(rank_to_id.max(initial=0) + 1, ID_TYPE)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, (fs, tokens_dir) = TaskContext.get(), _resolve_filesystem(uri)
        filename = f"part-{task.partitionId():06}-{task.taskAttemptId()}.bin"
        entries = []
        fs.create_dir(tokens_dir)
        with fs.open_output_stream(f"{tokens_dir}/{filename}") as file:
            for batch, ids in _iter_token_blocks(batches, id_type):
                block = _pack_block(
                    batch["doc_id"], Ragged(id_to_rank.take(ids.values), ids.bounds)
                )
                metadata = [
                    task.partitionId(),
                    filename,
                    file.tell(),
                    len(block),
                    zlib.crc32(block),
                ]
                stats = [
                    batch["doc_id"][0].as_py(),
                    batch["doc_id"][-1].as_py(),
                    len(ids.values),
                ]
                entries.append(dict(zip(BLOCK_INDEX_SCHEMA.names, metadata + stats)))
                file.write(block)
        yield pa.RecordBatch.from_pylist(entries, BLOCK_INDEX_SCHEMA)

    return df.mapInArrow(write_partition, from_arrow_schema(BLOCK_INDEX_SCHEMA))


def _pack_block(doc_ids: pa.Array, ranks: Ragged) -> bytes:
    header = struct.pack(
        HEADER_FORMAT, MAGIC, len(ranks), doc_ids.null_count, len(ranks.values)
    )
    doc_arrays = doc_ids.fill_null(0).to_numpy().astype("<i8"), ranks.lengths.astype(
        "<u4"
    )
    return b"".join([header, *doc_arrays, *varbyte.pack(ranks.values)])


def _unpack_block(block: bytes) -> tuple[pa.Array, Ragged]:
    magic, n_docs, n_null_ids, n_tokens = struct.unpack_from(HEADER_FORMAT, block)
    if magic != MAGIC:
        raise ValueError(f"unknown block format {magic!r}")
    section_ends = np.cumsum([8 * n_docs, 4 * n_docs, varbyte.control_size(n_tokens)])
    body = np.frombuffer(block, np.uint8, offset=struct.calcsize(HEADER_FORMAT))
    doc_id_bytes, lengths, control, data = np.split(body, section_ends)
    doc_ids = pa.array(doc_id_bytes.view("<i8"), mask=np.arange(n_docs) < n_null_ids)
    return doc_ids, Ragged.of_lengths(
        varbyte.unpack(control, data, n_tokens), lengths.view("<u4")
    )

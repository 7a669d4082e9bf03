"""Corpus pipeline: quality filtering, deduplication, decontamination, secret redaction and tokenization.

    python corpus_pipeline.py TABLES OUTPUT

Each stage reads the previous stage's output. All stages except the last preserve the input columns.
Null texts are treated as empty, ids may be null or duplicated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickpost.llm.corpus import read_corpus_table
from pickpost.llm.credentials import MASK, redact_secrets
from pickpost.llm.decontamination import drop_leaks
from pickpost.llm.duplicates import drop_near_duplicates
from pickpost.llm.pieces import PieceModel
from pickpost.llm.quality import QualityClassifier
from pickpost.llm.queries import PIECE_MODEL, tokenizer_file
from pickpost.session import build_session
from pickpost.storage.files import exists, publishing
from pickpost.storage.scratch import scratch_path, scratch_scope

# Arrow batch size for text sent to Python workers. Spark's default uses several times 64 MiB per task.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``. Keep all if there are no labels."""
    _set_default_batch_size(spark)
    return QualityClassifier.fit(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster (80% overlap of 5-word shingles).

    Exact duplicate rows also form a cluster. Texts with no words are never clustered and are always kept.
    """
    _set_default_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing an exact or fuzzy match of a ``benchmark`` item. Empty texts are kept."""
    _set_default_batch_size(spark)
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` for the affected rows. No rows are dropped."""
    masked_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    updated_n_chars = F.when(F.col("text").contains(MASK), text_length).otherwise(
        F.col("n_chars")
    )
    return masked_df.withColumn("n_chars", updated_n_chars)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into its n-best segmentations, verified by decoding. Empty texts yield no ids."""
    _set_default_batch_size(spark)
    return PieceModel.load(tokenizer_file(PIECE_MODEL)).encode(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", mask_credentials),
    ("pieces", encode_pieces),
]


def run_and_write_stages(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Write each stage as Parquet to ``output/<stage>``. A rerun skips stages that are already written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output}/{name}"
        if not exists(spark, path):
            with scratch_scope(), publishing(spark, path) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir)
        docs = spark.read.parquet(path)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in the shared scratch directory and return the final output."""
    return run_and_write_stages(spark, sf_dir, scratch_path(spark, "corpus"))


def _set_default_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run_and_write_stages(
        build_session("pickpost corpus"), arguments.tables, arguments.output
    )

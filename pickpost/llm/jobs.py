"""Jobs that run corpus operators on Parquet tables and publish a new output directory once it is complete."""

from pyspark.sql import DataFrame, SparkSession

from pickpost.llm.credentials import MASK, MAX_PART_DISTANCE, redact_secrets
from pickpost.llm.decontamination import LeakRule, drop_leaks
from pickpost.llm.duplicates import Similarity, drop_near_duplicates
from pickpost.llm.language import TextModel, identify_languages
from pickpost.llm.licenses import scan_licenses
from pickpost.llm.neighbours import VantageIndex
from pickpost.llm.pieces import PieceModel
from pickpost.llm.quality import QUALITY_THRESHOLD, QualityClassifier
from pickpost.llm.sharding import write_shards
from pickpost.llm.token_files import write_token_files
from pickpost.llm.tokenizing import tokenize
from pickpost.storage.files import publishing, write_tables

INDEX_TABLES = ("rows", "copies", "atlas")


def filter_quality(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    threshold: float = QUALITY_THRESHOLD,
) -> None:
    """Train a quality classifier on the labels and keep documents scoring at or above the threshold."""
    docs, quality_labels = _read_parquet_inputs(spark, documents, labels)
    with publishing(spark, output) as staging_dir:
        QualityClassifier.fit(docs, quality_labels).keep_good(
            docs, threshold
        ).write.parquet(staging_dir)


def deduplicate(
    spark: SparkSession, documents: str, output: str, percent: int = Similarity.percent
) -> None:
    """Keep one document from each cluster of near-duplicates."""
    with publishing(spark, output) as staging_dir:
        drop_near_duplicates(
            spark.read.parquet(documents), Similarity(percent)
        ).write.parquet(staging_dir)


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    similarity: float = LeakRule.similarity,
) -> None:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    with publishing(spark, output) as staging_dir:
        drop_leaks(
            *_read_parquet_inputs(spark, documents, benchmark),
            LeakRule(similarity=similarity),
        ).write.parquet(staging_dir)


def mask_credentials(
    spark: SparkSession,
    documents: str,
    output: str,
    mask: str = MASK,
    reach: int = MAX_PART_DISTANCE,
) -> None:
    """Copy the documents with their credentials masked."""
    with publishing(spark, output) as staging_dir:
        redact_secrets(spark.read.parquet(documents), mask, reach).write.parquet(
            staging_dir
        )


def list_licenses(spark: SparkSession, documents: str, output: str) -> None:
    """Report the licences declared in each document."""
    with publishing(spark, output) as staging_dir:
        scan_licenses(spark.read.parquet(documents)).write.parquet(staging_dir)


def label_languages(
    spark: SparkSession, pages: str, documents: str, output: str
) -> None:
    """Identify each web page's language using a text model trained on documents labelled with ``lang``."""
    unlabelled_pages, training_docs = _read_parquet_inputs(spark, pages, documents)
    with publishing(spark, output) as staging_dir:
        identify_languages(
            unlabelled_pages, TextModel.fit(training_docs)
        ).write.parquet(staging_dir)


def shard(spark: SparkSession, documents: str, output: str, shards: int) -> None:
    """Write the documents to the given number of shard directories, balanced by size in bytes."""
    write_shards(spark.read.parquet(documents), output, shards)


def encode_pieces(spark: SparkSession, documents: str, model: str, output: str) -> None:
    """Encode each document with a SentencePiece model file and write its best segmentations."""
    with publishing(spark, output) as staging_dir:
        PieceModel.load(model).encode(spark.read.parquet(documents)).write.parquet(
            staging_dir
        )


def write_tokens(
    spark: SparkSession, documents: str, tokenizer: str, end_id: int, output: str
) -> None:
    """Tokenize the documents into binary token files, appending ``end_id`` to each document."""
    write_token_files(
        tokenize(spark.read.parquet(documents), tokenizer, end_id), output
    )


def index_vectors(spark: SparkSession, embeddings: str, index: str) -> None:
    """Build and save a reusable nearest-neighbour index of all vectors."""
    with publishing(spark, index) as staging_dir:
        vector_index = VantageIndex.of(spark.read.parquet(embeddings))
        write_tables(
            spark,
            staging_dir,
            **{name: getattr(vector_index, name) for name in INDEX_TABLES},
        )


def search_vectors(
    spark: SparkSession,
    index: str,
    queries: str,
    output: str,
    count: int = 5,
    factor: float = 2.0,
) -> None:
    """Write each query vector's nearest neighbours from a saved index. A factor of 1 makes the search exact."""
    vector_index = VantageIndex(
        **{name: spark.read.parquet(f"{index}/{name}") for name in INDEX_TABLES}
    )
    with publishing(spark, output) as staging_dir:
        vector_index.search(spark.read.parquet(queries), count, factor).write.parquet(
            staging_dir
        )


JOBS = (
    filter_quality,
    deduplicate,
    decontaminate,
    mask_credentials,
    list_licenses,
    label_languages,
    shard,
    encode_pieces,
    write_tokens,
    index_vectors,
    search_vectors,
)


def _read_parquet_inputs(spark: SparkSession, *paths: str) -> list[DataFrame]:
    return [spark.read.parquet(path) for path in paths]

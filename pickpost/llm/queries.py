"""Queries that run each corpus operator with its production parameters on a directory of tables.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``. The tokenizer
directory defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from pickpost.llm.corpus import read_corpus_table
from pickpost.llm.credentials import find_secrets
from pickpost.llm.decontamination import find_leaks
from pickpost.llm.duplicates import Similarity, near_duplicate_groups
from pickpost.llm.language import TextModel, identify_languages
from pickpost.llm.licenses import scan_licenses
from pickpost.llm.neighbours import VantageIndex
from pickpost.llm.pieces import PieceModel
from pickpost.llm.quality import IS_HOLDOUT, QUALITY_THRESHOLD, QualityClassifier
from pickpost.llm.sharding import assign_shards
from pickpost.llm.token_files import read_token_files, write_token_files
from pickpost.llm.tokenizing import tokenize
from pickpost.storage.scratch import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    classifier = QualityClassifier.fit(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.select("doc_id", classifier.score("text").alias("score")).selectExpr(
        "doc_id",
        f"{IS_HOLDOUT} AS held_out",
        "score",
        f"int(score >= {QUALITY_THRESHOLD}D) AS predicted",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity and flag which ones to keep."""
    return near_duplicate_groups(
        read_corpus_table(spark, sf_dir, "documents"), Similarity(percent=85)
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, keeping identical texts in the same shard.

    Adding a shard moves every boundary, so ``grown_shard`` is always null.
    """
    payload_expr = "struct(doc_id, crc32(binary(coalesce(text, ''))) AS text_crc32)"
    return assign_shards(
        read_corpus_table(spark, sf_dir, "documents"), 40, carried=payload_expr
    ).selectExpr(
        "carried.doc_id",
        "size",
        "carried.text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of each web page using a text model fitted on all documents."""
    model = TextModel.fit(read_corpus_table(spark, sf_dir, "documents"))
    return identify_languages(read_corpus_table(spark, sf_dir, "pages"), model)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's credential spans (``kind:start:end``), counts by kind and a hash of strong spans."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    kinds = ("assign", "access", "hex")
    return find_secrets(
        read_corpus_table(spark, sf_dir, "documents"), whole_matches=True
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans('filter(spans, span -> NOT span.weak)')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair each document with the benchmark items it contains, including the supporting alignment."""
    return find_leaks(
        *(read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    )


def piece_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether the best is lossless."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL))
    encoded_df = model.encode(read_corpus_table(spark, sf_dir, "documents"))
    return encoded_df.selectExpr("*", "bigint(size(ids)) AS n_pieces")


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files with EOS id 2, then read them back and summarise each document."""
    path = scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, sf_dir, "documents")
    write_token_files(tokenize(docs, tokenizer_file(BYTE_TOKENIZER), end_id=2), path)
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive category."""
    return scan_licenses(read_corpus_table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all vectors for each vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    return VantageIndex.of(vectors).search(vectors.filter("vec_id % 50 = 0"), count=5)

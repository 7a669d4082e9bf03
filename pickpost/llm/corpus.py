"""Row keys for documents, so results can be shuffled without the text and joined back later."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickpost.functions.expressions import collect_sorted_list
from pickpost.functions.frames import aggregate, union_all
from pickpost.operators.joins import lookup
from pickpost.storage.scratch import materialize

# doc_id alone may be null or duplicated. Rows that share this composite key always get the same result.
ROW_KEY = (
    "named_struct('doc_id', bigint(doc_id), 'text_hash', xxhash64(text)) AS row_key"
)
ROW_KEY_FIELD = "row_key struct<doc_id: bigint, text_hash: bigint>"

# Bloom filter sizing: row keys per 64-bit word, and bits set per key.
KEYS_PER_WORD, BITS_PER_KEY = 4, 4

# Maximum filter size in words (64 MiB). Extra keys add false positives but never false negatives.
BLOOM_FILTER_WORDS = 1 << 23

# Words per page. Each page is collected into an array before the pages are concatenated.
BLOOM_PAGE_WORDS = 1 << 12


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(ROW_KEY, "text")


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``row_key`` and a ``row`` struct of all input columns, which avoids name collisions."""
    return docs.selectExpr(ROW_KEY, "struct(*) AS row")


def join_results_by_row_key(
    rows: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join text rows to materialized results on ``row_key``. Supports inner, left and left_anti joins.

    Most rows have no result. A Bloom filter detects this at scan time to avoid shuffling their text.
    """
    may_match = _build_bloom_filter(results)
    joined = lookup(rows.filter(may_match), results, ["row_key"], how)
    return joined if how == "inner" else union_all(joined, rows.filter(~may_match))


def exclude_by_row_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in the materialized ``excluded_keys`` table."""
    return join_results_by_row_key(
        pack_keyed_rows(docs), excluded_keys.select("row_key"), "left_anti"
    ).select("row.*")


def _build_bloom_filter(keys: DataFrame) -> Column:
    """Build a predicate that is true for every ``row_key`` in ``keys``, with few false positives."""
    num_words = min(keys.count() // KEYS_PER_WORD + 1, BLOOM_FILTER_WORDS)
    word_index = F.pmod(F.xxhash64("row_key"), F.lit(num_words)).cast("int")
    probes = [
        f"shiftleft(1L, hash(row_key, {seed}) & 63)" for seed in range(BITS_PER_KEY)
    ]
    bitmask = F.expr(" | ".join(probes))
    zero_words = keys.sparkSession.range(num_words).selectExpr(
        "int(id) AS place", "0L AS bits"
    )
    words = aggregate(
        zero_words.union(keys.select(word_index, bitmask)),
        ["place"],
        "bit_or(bits) AS bits",
    )
    paged = words.selectExpr("*", f"place DIV {BLOOM_PAGE_WORDS} AS page")
    pages = aggregate(
        paged, ["page"], f"{collect_sorted_list('bits', by='place')} AS words"
    )
    bitset = materialize(
        pages.selectExpr(f"flatten({collect_sorted_list('words', by='page')}) AS words")
    )
    return F.get(bitset.scalar(), word_index).bitwiseAND(bitmask) == bitmask

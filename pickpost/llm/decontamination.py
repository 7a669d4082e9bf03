"""Detection of benchmark items in training text, including edited or paraphrased copies.

Rare word n-grams from the items serve as seeds. Tasks extract the passages around candidate seeds,
a join on the seeds pairs passages with items, and Smith-Waterman alignment scores each pair. Rarity
is based on the corpus frequencies of a seed's words rather than of the n-gram itself, so an item
keeps its seeds even if it has leaked into a third of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pickpost.functions.frames import aggregate
from pickpost.llm.arrays.alignment import MATCH, align
from pickpost.llm.arrays.ragged import Ragged, ranges, split_text_batches
from pickpost.llm.arrays.words import hash_ngrams, hash_normalized_words
from pickpost.llm.corpus import ROW_KEY_FIELD, select_keyed_texts, exclude_by_row_key
from pickpost.operators.joins import balanced_join, lookup
from pickpost.operators.ranking import top_n
from pickpost.storage.scratch import materialize

# Number of hash buckets for word counts. Collisions can only overestimate a word's frequency.
WORD_HASH_BUCKETS = 1 << 15

# Size of the seed Bloom filter in bytes: per seed, and the overall cap. A saturated filter
# passes more passages to the join but has no false negatives.
FILTER_BYTES_PER_SEED = 1024
FILTER_BYTES = 1 << 26

_SEEDED_FIELDS = "words array<int>, seeds array<bigint>, places array<bigint>"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for leak detection.

    A seed is an n-gram of ``seed_words`` words that is in the rarer half of its item's n-grams, or
    that occurs by chance with a probability under 2 ** -``rare_bits``. An alignment must reach
    ``similarity`` times the score of an exact copy, or the score of ``excerpt_words`` matching words.
    Items shorter than ``item_words`` words are skipped, since they could match by chance.
    """

    seed_words: int = 3
    rare_bits: float = 30.0
    similarity: float = 0.5
    excerpt_words: int = 13
    item_words: int = 5


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id, text``) found in it.

    Each row has ``doc_id``, ``item_id`` and the best alignment's ``score``, ``similarity`` (0 to 1),
    ``start_word`` and ``end_word`` (zero-based, end-exclusive offsets in the document). Ties go to
    the earliest alignment. Matching ignores case, punctuation and whitespace. Null and empty texts
    match nothing, and duplicate documents or items are reported once.
    """
    return _find_leak_alignments(docs, items, rule).selectExpr(
        "row_key.doc_id AS doc_id",
        "item_id",
        "score",
        "similarity",
        "start_word",
        "end_word",
    )


def drop_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks` and return the rest unchanged."""
    return exclude_by_row_key(
        docs,
        materialize(
            _find_leak_alignments(docs, items, rule).select("row_key").distinct()
        ),
    )


def _find_leak_alignments(
    docs: DataFrame, items: DataFrame, rule: LeakRule
) -> DataFrame:
    items = materialize(_build_item_seeds(items, _compute_word_surprisal(docs), rule))
    seeds = items.selectExpr(
        "item", "size(words) AS length", "inline(arrays_zip(seeds, places))"
    )
    seeds = seeds.toDF("item", "length", "seed", "item_place")
    passages = materialize(
        _extract_candidate_passages(
            docs, _build_seed_bloom_filter(seeds), rule.seed_words
        )
    )
    hits = passages.selectExpr(
        "passage", "inline(arrays_zip(seeds, places)) AS (seed, place)"
    )

    # Each hit implies a start offset for the item. Hits with similar offsets share one alignment.
    origins = balanced_join(hits, seeds, ["seed"]).selectExpr(
        "passage",
        "item",
        "place - item_place AS origin",
        "floor(origin / length) AS stretch",
    )
    pairs = aggregate(
        origins,
        ["passage", "item", "stretch"],
        "min(origin) AS low",
        "max(origin) AS high",
    )
    item_words = items.selectExpr(
        "item", "item_id", "words AS item_words", "size(words) AS length"
    )
    pairs = lookup(pairs, item_words, ["item"])
    windows = lookup(pairs, passages.drop("seeds", "places"), ["passage"]).selectExpr(
        "row_key",
        "item",
        "item_id",
        "item_words",
        "int(greatest(low - length DIV 2, 0)) AS skipped",
        "first_word + skipped AS first_word",
        "slice(words, skipped + 1, int(high + length + length DIV 2 - skipped)) AS words",
    )
    alignment_schema = (
        "score bigint, similarity double, start_word bigint, end_word bigint"
    )
    scored = windows.mapInArrow(
        _score_alignments,
        f"{ROW_KEY_FIELD}, item bigint, item_id bigint, {alignment_schema}",
    )
    is_similar = (
        f"similarity >= {rule.similarity} AND score >= {MATCH * rule.item_words}"
    )
    leaks = scored.filter(f"{is_similar} OR score >= {MATCH * rule.excerpt_words}")
    return top_n(
        leaks, ["row_key", "item"], ["score DESC", "end_word", "start_word"], 1
    )


def _compute_word_surprisal(docs: DataFrame) -> np.ndarray:
    """Return the surprisal, in bits, of each word hash bucket across all documents."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(WORD_HASH_BUCKETS, np.int64)
        for batch in split_text_batches(batches):
            counts += np.bincount(
                _word_bucket_indices(hash_normalized_words(batch["text"]).values),
                minlength=WORD_HASH_BUCKETS,
            )
        yield pa.record_batch(
            {"counter": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_words, "counter bigint, count bigint"
    )
    totals = aggregate(partial_counts, ["counter"], "sum(count) AS count").toArrow()
    counts = np.ones(WORD_HASH_BUCKETS)
    counts[totals["counter"].to_numpy()] += totals["count"].to_numpy()
    return -np.log2(counts / counts.sum())


def _word_bucket_indices(words: np.ndarray) -> np.ndarray:
    return words.view(np.int64) & WORD_HASH_BUCKETS - 1


def _build_item_seeds(
    items: DataFrame, word_surprisal: np.ndarray, rule: LeakRule
) -> DataFrame:
    """Return each distinct ``item`` with its ``words``, ``seeds`` and seed offsets (``places``)."""

    def select_seed_offsets(words: np.ndarray) -> np.ndarray:
        if len(words) < max(rule.item_words, rule.seed_words):
            return np.empty(0, np.int64)
        surprisal = np.convolve(
            word_surprisal[_word_bucket_indices(words)],
            np.ones(rule.seed_words),
            "valid",
        )
        return np.flatnonzero(surprisal >= min(rule.rare_bits, np.median(surprisal)))

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = hash_normalized_words(batch["text"])
            ngrams = hash_ngrams(words, rule.seed_words)
            seed_offsets = list(map(select_seed_offsets, words))
            places = Ragged.of_lengths(
                np.concatenate(seed_offsets), list(map(len, seed_offsets))
            )
            seeds = ngrams.values[ngrams.bounds[places.owners] + places.values]
            yield pa.record_batch(
                {"item_id": batch["item_id"]} | _to_seed_columns(words, seeds, places)
            )

    distinct_items = items.selectExpr("bigint(item_id) AS item_id", "text").distinct()
    item_seeds = distinct_items.mapInArrow(
        extract_seeds, f"item_id bigint, {_SEEDED_FIELDS}"
    )
    return item_seeds.selectExpr("*", "monotonically_increasing_id() AS item")


def _to_seed_columns(
    words: Ragged, seeds: np.ndarray, places: Ragged
) -> dict[str, pa.Array]:
    return {
        "words": Ragged(words.values.astype(np.int32), words.bounds).to_lists(),
        "seeds": Ragged(seeds.view(np.int64), places.bounds).to_lists(),
        "places": places.to_lists(),
    }


def _build_seed_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a two-probe Bloom filter. Each slot stores log2 of the context radius its seeds' items need."""
    size = min(1 << (seeds.count() * FILTER_BYTES_PER_SEED).bit_length(), FILTER_BYTES)
    probes = (
        f"explode(array(seed & {size - 1}, shiftright(seed, 32) & {size - 1})) AS slot"
    )
    log_radius_expr = "tinyint(ceil(log2(1.5 * max(length)))) AS reach"
    used_slots = aggregate(
        seeds.selectExpr("length", probes), ["slot"], log_radius_expr
    ).toArrow()
    slots = np.zeros(size, np.int8)
    slots[used_slots["slot"].to_numpy()] = used_slots["reach"].to_numpy()
    return slots


def _extract_candidate_passages(
    docs: DataFrame, bloom_filter: np.ndarray, seed_words: int
) -> DataFrame:
    """Return each ``passage`` of ``words`` around Bloom filter hits, with the hit offsets as ``places``."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = hash_normalized_words(batch["text"])
            ngrams = hash_ngrams(words, seed_words)
            hashes = ngrams.values.view(np.int64)
            mask = len(bloom_filter) - 1
            log_radii = np.minimum(
                bloom_filter[hashes & mask], bloom_filter[hashes >> 32 & mask]
            )
            hits = np.flatnonzero(log_radii)
            hit_rows = np.searchsorted(ngrams.bounds, hits, "right") - 1
            offsets = hits - ngrams.bounds[hit_rows] + words.bounds[hit_rows]
            radii = 1 << log_radii[hits].astype(np.int64)
            starts, ends = _merge_intervals(
                np.maximum(offsets - radii, words.bounds[hit_rows]),
                np.minimum(offsets + radii, words.bounds[hit_rows + 1]),
            )
            places = Ragged(
                offsets, np.append(np.searchsorted(offsets, starts), len(offsets))
            )
            rows = hit_rows[places.firsts]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"].take(rows),
                    "first_word": starts - words.bounds[rows],
                }
                | _to_seed_columns(
                    Ragged.of_lengths(
                        words.values[ranges(starts, ends - starts)], ends - starts
                    ),
                    hashes[hits],
                    Ragged(offsets - starts[places.owners], places.bounds),
                )
            )

    passages = select_keyed_texts(docs).mapInArrow(
        extract_passages, f"{ROW_KEY_FIELD}, first_word bigint, {_SEEDED_FIELDS}"
    )
    return passages.selectExpr("*", "monotonically_increasing_id() AS passage")


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] >= ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


def _score_alignments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = Ragged.of_lists(batch["item_words"])
        window_offsets = batch["first_word"].to_numpy()
        scores, starts, ends = align(items, Ragged.of_lists(batch["words"]))
        yield pa.record_batch(
            {name: batch[name] for name in ("row_key", "item", "item_id")}
            | {"score": scores, "similarity": scores / (MATCH * items.lengths)}
            | {"start_word": window_offsets + starts, "end_word": window_offsets + ends}
        )

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pickpost.llm import decontamination, queries
from pickpost.llm.arrays.alignment import GAP, MATCH, MISMATCH, align
from pickpost.llm.arrays.ragged import Ragged
from pickpost.llm.arrays.words import hash_normalized_words
from pickpost.llm.decontamination import drop_leaks, find_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_filtered_rows,
    create_documents_df,
    sort_rows,
    random_words,
    table,
    with_conflicting_columns,
)

ITEM = random_words(1, 30)
LONG_ITEM = random_words(2, 400)


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, item_id=pa.int64(), text=pa.string())
    )


def smith_waterman(item: list, passage: list) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            diagonal_score = prev_row[i] + (
                MATCH if item_word == passage_word else -MISMATCH
            )
            row.append(max(0, diagonal_score, prev_row[i + 1] - GAP, row[-1] - GAP))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def test_alignment_matches_reference_smith_waterman():
    rng = np.random.default_rng(0)
    items, passages = (
        [rng.integers(0, 4, rng.integers(1, 40)) for _ in range(200)] for _ in range(2)
    )
    alignments = align(*(Ragged.of_lists(pa.array(rows)) for rows in (items, passages)))
    for item, passage, (score, start, end) in zip(items, passages, alignments.T):
        assert (
            score
            == smith_waterman(item, passage)
            == smith_waterman(item, passage[start:end])
        )


def test_word_hashing_ignores_case_and_punctuation_and_splits_ideographs():
    word_hashes = list(
        hash_normalized_words(
            pa.array(
                ["“Über”—die\u00a0WELT, 日本語。x", "über die welt 日 本 語 x", "", "…"]
            )
        )
    )
    assert word_hashes[0].tolist() == word_hashes[1].tolist()
    assert list(map(len, word_hashes)) == [7, 7, 0, 0]


def test_benchmark_leaks_query_finds_exactly_the_copied_items(spark, larger_tables):
    def read_normalized_texts(table_name: str, id_column: str) -> dict:
        rows = pq.read_table(f"{larger_tables}/{table_name}.parquet").to_pylist()
        return {
            row[id_column]: " ".join(re.findall(r"\w+", row["text"].lower()))
            for row in rows
        }

    docs = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, item_id, 1.0)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    ]
    leaks_df = queries.benchmark_leaks(spark, larger_tables).select(
        "doc_id", "item_id", "similarity"
    )
    assert expected and sort_rows(leaks_df) == sort_rows(expected)


@pytest.mark.parametrize("filter_bytes", [decontamination.FILTER_BYTES, 2])
def test_edited_copy_scores_match_full_alignment(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(decontamination, "FILTER_BYTES", filter_bytes)
    rng, texts = random.Random(0), []
    for i in range(80):
        edits = [
            rng.choices([[word], ["new"], [], [word, "more"]], [9, 1, 1, 1])[0]
            for word in ITEM
        ]
        texts.append(
            random_words(100 + i, 3 * i) + sum(edits, []) + random_words(300 + i, i % 9)
        )
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    leaks_df = find_leaks(
        docs_df, create_benchmark_df(spark, [(5, " ".join(ITEM))])
    ).select("doc_id", "score")
    reference_scores = [
        (doc_id, smith_waterman(ITEM, text)) for doc_id, text in enumerate(texts)
    ]
    assert sort_rows(leaks_df) == sort_rows(
        row for row in reference_scores if row[1] >= 13 * MATCH
    )


def test_locates_excerpts_and_copies_in_long_texts(spark):
    texts = [
        random_words(3, 200_000) + ITEM + ITEM,
        ["lead", *LONG_ITEM[100:120]],
        ITEM[:8],
        LONG_ITEM[::-1],
    ]
    benchmark_df = create_benchmark_df(
        spark, [(None, "! ".join(ITEM).upper()), *[(2, " ".join(LONG_ITEM))] * 2]
    )
    leaks_df = find_leaks(
        create_documents_df(spark, enumerate(map(" ".join, texts))), benchmark_df
    )
    assert sort_rows(leaks_df) == [
        (0, None, 60, 1.0, 200_000, 200_030),
        (1, 2, 40, 0.05, 1, 21),
    ]


def test_drops_widespread_leak_and_keeps_clean_edge_case_rows(spark):
    contaminated_rows = [
        (doc_id, " ".join(random_words(doc_id, 9) + ITEM)) for doc_id in range(100, 400)
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "yes or no"),
        (100, "same id"),
        (100, "same id"),
    ]
    benchmark_df = create_benchmark_df(
        spark, [(1, " ".join(ITEM)), (2, None), (3, ""), (4, "yes or no")]
    )
    docs_df = create_documents_df(
        spark,
        [
            *contaminated_rows,
            *contaminated_rows[:3],
            (None, contaminated_rows[0][1]),
            *clean_rows,
        ],
    )
    assert_filtered_rows(drop_leaks(docs_df, benchmark_df), clean_rows)


@pytest.mark.parametrize(
    "rows, items", [([], [(1, " ".join(ITEM))]), ([(1, " ".join(ITEM))], [])]
)
def test_empty_tables(spark, rows, items):
    assert_filtered_rows(
        drop_leaks(create_documents_df(spark, rows), create_benchmark_df(spark, items)),
        rows,
    )

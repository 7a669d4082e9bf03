import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pickpost import limits
from pickpost.llm import queries, queries_sql
from pickpost.llm.duplicates import (
    Similarity,
    crowds,
    drop_near_duplicates,
    near_duplicate_groups,
)
from pickpost.llm.duplicates.groups import BUCKET_BLOCKS, EDGES_PER_TASK
from pickpost.llm.duplicates.signatures import PLACES, CirculantHasher
from pickpost.llm.duplicates.tiles import BLOCK_TEXTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_filtered_rows,
    create_documents_df,
    sort_rows,
    random_words,
)
from tests.support import assert_matches_sql


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicates(rows: list[tuple], threshold_percent: int) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    groups = [{i} for i in range(len(rows))]
    for a, b in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        if groups[a] is not groups[b] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_percent * len(shingle_sets[a] | shingle_sets[b]):
            merged = groups[a] | groups[b]
            for i in merged:
                groups[i] = merged
    min_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return sort_rows(
        (row[0], len(shingle_set), min_id, row[0] == min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    )


def generate_near_duplicates(count: int, words: int, most_edits: int) -> list[str]:
    rng = random.Random(1)
    base_words = random_words(0, words)
    texts = []
    for _ in range(count):
        edit_positions = rng.sample(range(words), rng.randint(1, most_edits))
        edited_words = (
            f"edit{rng.randrange(4)}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )
        texts.append(" ".join(edited_words))
    return texts


def test_near_duplicates_query_matches_brute_force(spark, larger_tables):
    docs = pq.read_table(f"{larger_tables}/documents.parquet")
    rows = list(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
    assert sort_rows(
        queries.near_duplicates(spark, larger_tables)
    ) == brute_force_duplicates(rows, 85)


def test_near_duplicates_query_matches_sql(spark, larger_tables):
    groups_df = queries.near_duplicates(spark, larger_tables)
    assert_matches_sql(groups_df, queries_sql.NEAR_DUPLICATE_GROUPS, larger_tables)


def test_edge_case_rows_match_brute_force(spark):
    base_words = random_words(1, 24)
    long_doc_words = random_words(2, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b\tC",
        "a B  c",
        "a b c d",
        "É b",
        "é b",
        "a b\u00a0c",
    ]
    texts += [
        "w " * 900,
        "w " * 5,
        *(" ".join(base_words[:count]) for count in (24, 21, 17)),
    ]
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[9000:]),
        " ".join(long_doc_words[:70_000] + random_words(3, 80_000)),
    ]
    rows = [
        *enumerate(texts),
        (None, "a b c"),
        (None, "alone"),
        (3, "x"),
        (3, "other"),
        (-(2**63), "É b"),
    ]
    groups_df = near_duplicate_groups(
        create_documents_df(spark, rows), Similarity(percent=85)
    )
    assert sort_rows(groups_df) == brute_force_duplicates(rows, 85)


@pytest.mark.parametrize("bucket_blocks", [1, 100])
def test_group_spanning_many_blocks_loses_no_edges(spark, configure, bucket_blocks):
    configure(
        {
            BLOCK_TEXTS: 6,
            BUCKET_BLOCKS: bucket_blocks,
            EDGES_PER_TASK: 50,
            limits.ROWS_PER_TASK: 150,
        }
    )
    rows = list(enumerate(generate_near_duplicates(220, words=90, most_edits=3)))
    expected = brute_force_duplicates(rows, 85)
    assert 20 < len({row[2] for row in expected}) < 200
    assert (
        sort_rows(
            near_duplicate_groups(
                create_documents_df(spark, rows), Similarity(percent=85)
            )
        )
        == expected
    )


def test_bucket_skewed_by_boilerplate_needs_no_further_verification(
    spark, configure, monkeypatch
):
    configure({BLOCK_TEXTS: 4, BUCKET_BLOCKS: 2})
    member_counts = []
    original_verified_links = crowds.verified_links

    def verified_links_spy(members_df, *args):
        member_counts.append(members_df.count())
        return original_verified_links(members_df, *args)

    monkeypatch.setattr(crowds, "verified_links", verified_links_spy)
    rows = [
        (doc_id, " ".join(random_words(0, 70) + random_words(doc_id, 12)))
        for doc_id in range(1, 200)
    ]
    assert near_duplicate_groups(create_documents_df(spark, rows)).filter(
        "kept"
    ).count() == len(rows)
    assert member_counts == [0]


def test_keeps_exactly_one_row_per_group(spark):
    text = " ".join(random_words(1, 200))
    other_text = " ".join(random_words(2, 50))
    expected = [
        (4, text),
        (4, other_text),
        (None, "only nulls"),
        (8, None),
        (8, None),
        (9, ""),
    ]
    duplicates = [
        *[(4, text)] * 30,
        (5, f"{text} more"),
        (None, text),
        (None, "only nulls"),
        (7, other_text.upper()),
    ]
    assert_filtered_rows(
        drop_near_duplicates(create_documents_df(spark, duplicates + expected)),
        expected,
    )


def test_empty_table_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_signatures_are_shifts_of_one_permutation_and_estimate_jaccard_similarity():
    similarity = Similarity()
    words = random_words(1, 2004)
    hasher = CirculantHasher(similarity)
    shingle_sets = similarity.shingle_sets(
        pa.array([" ".join(words), " ".join(words[:1404])])
    )
    signatures = hasher.signatures(shingle_sets)
    positions = hasher.scatter[next(iter(shingle_sets)) % PLACES]
    for shift in (0, 1, 200):
        assert signatures[0, shift] == np.roll(hasher.circle, -shift)[positions].min()
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(0.7, abs=0.08)


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_lsh_band_count_satisfies_miss_rate(percent):
    similarity = Similarity(percent)
    assert (
        1 - (percent / 100) ** similarity.band_rows
    ) ** similarity.bands <= similarity.miss_rate

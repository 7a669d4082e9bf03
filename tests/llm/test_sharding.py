import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pickpost.llm import queries
from pickpost.llm.sharding import FAN_OUT, assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, sort_rows, table


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    prefix_sums = list(accumulate(sizes, initial=0))

    @cache
    def minimize_max_size(end: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return prefix_sums[end]
        return min(
            max(
                minimize_max_size(split, remaining_shards - 1),
                prefix_sums[end] - prefix_sums[split],
            )
            for split in range(end + 1)
        )

    return minimize_max_size(len(sizes), num_shards)


def shard_sizes(rows) -> Counter:
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        sizes[row.shard] += row["size"]
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.mark.parametrize("seed, fan_out, shards", [(0, 4, 5), (1, 16, 9), (2, 1024, 7)])
def test_minimizes_max_shard_size(spark, configure, seed, fan_out, shards):
    configure({FAN_OUT: fan_out})
    rng, size_by_key = random.Random(seed), Counter()
    keys = [
        -(2**63),
        2**63 - 1,
        0,
        1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(120)),
    ]
    rows = [
        (key, int(rng.paretovariate(1.3) * 10))
        for key in keys + rng.choices(keys, k=150)
    ]
    for key, size in rows:
        size_by_key[key] += size
    input_df = table(spark, rows, id=pa.int64(), weight=pa.int64())
    assignments = assign_shards(
        input_df, shards, key="id", size="weight", carried="id"
    ).collect()
    optimal_size = optimal_max_shard_size(
        [size_by_key[key] for key in sorted(size_by_key)], shards
    )
    assert max(shard_sizes(assignments).values()) == optimal_size
    sorted_assignments = sorted(assignments, key=lambda row: (row.shard, row.slot))
    assert [row.carried for row in sorted_assignments] == sorted(key for key, _ in rows)
    assert len({(row.carried, row.shard) for row in assignments}) == len(size_by_key)


def test_balanced_shards_query_balances_bytes_and_colocates_duplicates(
    spark, larger_tables
):
    docs = pq.read_table(f"{larger_tables}/documents.parquet")
    texts = {
        doc_id: text.encode()
        for doc_id, text in zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist())
    }
    rows = queries.balanced_shards(spark, larger_tables).collect()
    actual = [
        (row.doc_id, row["size"], row.text_crc32, row.law, row.grown_shard)
        for row in rows
    ]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    sizes = shard_sizes(rows)
    max_group_size = max(
        (len(text) + 16) * count for text, count in Counter(texts.values()).items()
    )
    assert sorted(sizes) == list(range(40))
    assert max(sizes.values()) - min(sizes.values()) <= max_group_size


def test_hot_key_gets_own_shard_and_other_shards_stay_balanced(spark):
    rows = [(7, "copy")] * 300 + [(doc_id, f"{doc_id:04}") for doc_id in range(600)]
    sizes = sorted(
        shard_sizes(
            assign_shards(create_documents_df(spark, rows), 11).collect()
        ).values()
    )
    assert (len(sizes), sizes[-1]) == (11, 300 * 20)
    assert sizes[-2] <= 67 * 20


def test_spare_capacity_leaves_no_shard_empty(spark):
    assignments = assign_shards(
        create_documents_df(spark, [(doc_id, f"{doc_id:04}") for doc_id in range(41)]),
        40,
    ).collect()
    assert sorted(shard_sizes(assignments).values()) == [20] * 39 + [40]


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (3, "x"), (3, "y" * 3_000_000)]
    assignments = assign_shards(create_documents_df(spark, rows), 40).collect()
    expected = [(doc_id, len((text or "").encode()) + 16) for doc_id, text in rows]
    assert sort_rows((row.carried, row["size"]) for row in assignments) == sort_rows(
        expected
    )
    assert sorted(shard_sizes(assignments)) == list(
        range(len({text or "" for _, text in rows}))
    )


def test_empty_table_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), 3).collect() == []


def test_written_partitions_match_shard_assignments(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [(doc_id, "word " * (doc_id % 17)) for doc_id in range(100)]
    )
    write_shards(docs_df, f"{tmp_path}/shards", 4)
    written_df = spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "shard")
    assert sort_rows(written_df) == sort_rows(
        assign_shards(docs_df, 4).select("carried", "shard")
    )

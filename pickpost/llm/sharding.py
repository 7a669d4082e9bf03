"""Range-partition ordered rows into a fixed number of shards, minimising the largest shard size.

The minimum capacity is found by binary search with a greedy feasibility check. The check needs exact
key group boundaries only at split points, so the search runs on key range aggregates, and Spark refines
only the ranges containing a split point until none remain. Each pass collects at most a small multiple of
``FAN_OUT`` aggregates per shard, regardless of row count. Executors run only built-in functions.
"""

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickpost.functions.frames import aggregate, constant_array
from pickpost.limits import Limit
from pickpost.operators.ranking import with_running_total
from pickpost.storage.files import publishing
from pickpost.storage.scratch import materialize

# Maximum number of subranges a key range is split into per pass.
FAN_OUT = Limit("spark.pickpost.shardFanOut", 1024)

# Hashing co-locates identical texts and gives the corpus a reproducible pseudo-random order.
TEXT_KEY = "xxhash64(coalesce(text, ''))"

# Document size in UTF-8 bytes, plus 16 bytes of record framing.
RECORD_SIZE = "coalesce(octet_length(text), 0) + 16L"

RANGE_AGGREGATES = (
    "min(key) AS first",
    "max(key) AS last",
    "count(*) AS rows",
    "sum(size) AS size",
)


class KeyRange(NamedTuple):
    first: int
    last: int
    rows: int
    size: int


@dataclass(frozen=True)
class ShardPlan:
    """The start key of each shard after the first, and the maximum shard size.

    Only a single key group can exceed ``capacity``, in which case it gets a dedicated shard.
    """

    starts: list[int]
    capacity: int

    @classmethod
    def of(cls, df: DataFrame, n_shards: int) -> "ShardPlan":
        """Build a plan from rows with an integer ``key`` and a positive ``size``. Scans ``df`` several times."""
        if n_shards < 1:
            raise ValueError("there must be at least one shard")
        ranges = [
            KeyRange(*row)
            for row in aggregate(df, [], *RANGE_AGGREGATES).filter("rows > 0").collect()
        ]
        while True:
            index = _RangeOffsetIndex(ranges)
            capacity, boundaries = index.divide(n_shards)
            if not index.guessed:
                start_offsets = [
                    offset for offset in boundaries if offset < index.total
                ]
                return cls(
                    [
                        ranges[bisect_left(index.marks, offset)].first
                        for offset in start_offsets
                    ],
                    capacity,
                )
            ranges = sorted(
                [*(set(ranges) - index.guessed), *_split(df, sorted(index.guessed))]
            )

    def shard(self, key: Column) -> Column:
        return _bisect_right(self.starts, key)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: str = TEXT_KEY,
    size: str = RECORD_SIZE,
    carried: str = "doc_id",
) -> DataFrame:
    """Return each row's ``size``, ``shard``, zero-based ``slot`` in that shard and ``carried`` payload.

    ``key``, ``size`` and ``carried`` are SQL expressions over the documents. Rows are ordered by
    the integer key, then by the payload, and rows with the same key share a shard. Null keys become
    0, and sizes that are null or below 1 become 1. Duplicate rows get distinct slots. With fewer
    key groups than shards, the trailing shards are empty.
    """
    keyed_df = _select_key_and_size(
        docs,
        key,
        size,
        f"{carried} AS carried",
        "monotonically_increasing_id() AS copy",
    )
    keyed_df = materialize(keyed_df)
    sharded_df = keyed_df.withColumn(
        "shard", ShardPlan.of(keyed_df, n_shards).shard(F.col("key"))
    )
    ranked_df = with_running_total(
        sharded_df, ["shard"], ["key", "carried", "copy"], "1L", "place", is_hot="true"
    )
    return ranked_df.selectExpr("carried", "size", "shard", "place - 1 AS slot")


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    key: str = TEXT_KEY,
    size: str = RECORD_SIZE,
) -> None:
    """Publish the documents as Parquet partitioned by zero-based ``shard``, as in :func:`assign_shards`.

    An existing ``shard`` column is overwritten.
    """
    plan = ShardPlan.of(materialize(_select_key_and_size(docs, key, size)), n_shards)
    sharded_df = docs.withColumn("shard", plan.shard(F.expr(_whole(key))))
    with publishing(docs.sparkSession, path) as output_dir:
        sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
            output_dir
        )


class _RangeOffsetIndex:
    """Cumulative size offsets (prefix sums) of the sorted key ranges.

    A multi-key range is assumed to be splittable at any offset, and is added to ``guessed`` when split.
    """

    def __init__(self, ranges: list[KeyRange]):
        self._ranges = ranges
        self.marks = list(
            accumulate((key_range.size for key_range in ranges), initial=0)
        )
        self.total = self.marks[-1]
        self.guessed: set[KeyRange] = set()

    def divide(self, n_shards: int) -> tuple[int, list[int]]:
        """Return the minimum capacity and its shard boundaries. Both are exact if ``guessed`` is empty."""
        capacity = bisect_left(
            range(self.total),
            True,
            key=lambda candidate: self._fits(candidate, n_shards),
        )
        # Only the infeasibility of capacity - 1 is needed to prove that the capacity is minimal.
        self.guessed.clear()
        self._fits(max(capacity - 1, 0), n_shards)
        return capacity, self._even_cuts(capacity, n_shards)

    def _fits(self, capacity: int, n_shards: int) -> bool:
        offset = 0
        for _ in range(n_shards):
            offset = self._forward(offset, capacity)
        return offset == self.total

    def _even_cuts(self, capacity: int, n_shards: int) -> list[int]:
        """Choose the most evenly spaced boundaries within capacity, to avoid an undersized last shard."""
        min_offsets = [self.total]
        for _ in range(n_shards - 1):
            min_offsets.append(self._backward(min_offsets[-1], capacity))
        boundaries, offset = [], 0
        for remaining in range(n_shards - 1, 0, -1):
            target = offset + max((self.total - offset) // (remaining + 1), 1)
            lower, upper = self._around(target)
            nearest = (
                lower if lower > offset and target - lower < upper - target else upper
            )
            offset = min(
                max(nearest, min_offsets[remaining]), self._forward(offset, capacity)
            )
            boundaries.append(offset)
        return boundaries

    def _forward(self, offset: int, capacity: int) -> int:
        """Return the end offset of a greedily filled shard, which takes at least one key group."""
        end = self._around(offset + capacity)[0]
        return end if end > offset else self._around(offset + 1)[1]

    def _backward(self, offset: int, capacity: int) -> int:
        start = self._around(offset - capacity)[1]
        return start if start < offset else self._around(offset - 1)[0]

    def _around(self, offset: int) -> tuple[int, int]:
        """Return the nearest split points at or below and at or above ``offset``."""
        offset = min(max(offset, 0), self.total)
        idx = bisect_right(self.marks, offset) - 1
        if self.marks[idx] < offset:
            if self._ranges[idx].first == self._ranges[idx].last:
                return self.marks[idx], self.marks[idx + 1]
            self.guessed.add(self._ranges[idx])
        return offset, offset


def _whole(key: str) -> str:
    return f"coalesce(bigint({key}), 0)"


def _select_key_and_size(
    docs: DataFrame, key: str, size: str, *extra_exprs: str
) -> DataFrame:
    return docs.selectExpr(
        f"{_whole(key)} AS key", f"greatest(bigint({size}), 1) AS size", *extra_exprs
    )


def _split(df: DataFrame, ranges: list[KeyRange]) -> list[KeyRange]:
    """Aggregate into subranges: by key for ranges with few rows, otherwise by the key's high bits."""
    fan_out = FAN_OUT.of(df.sparkSession)

    def compute_shift(key_range: KeyRange) -> int:
        n_buckets = min(fan_out, 2 * key_range.rows // fan_out)
        return (
            ((key_range.last - key_range.first) // n_buckets).bit_length()
            if key_range.rows > fan_out
            else 0
        )

    def lookup_by_range(values: list[int]) -> Column:
        return F.get(constant_array(values, "bigint"), F.col("range") - 1)

    indexed_df = df.withColumn(
        "range", _bisect_right([key_range.first for key_range in ranges], F.col("key"))
    )
    in_range_df = indexed_df.filter(
        F.col("key") <= lookup_by_range([key_range.last for key_range in ranges])
    )
    shift_df = in_range_df.withColumn(
        "low_bits", lookup_by_range([compute_shift(key_range) for key_range in ranges])
    )
    bucketed_df = shift_df.selectExpr(
        "key", "size", "range", "shiftright(key, int(low_bits)) AS piece"
    )
    totals_df = aggregate(bucketed_df, ["range", "piece"], *RANGE_AGGREGATES)
    return [KeyRange(*row) for row in totals_df.select(*KeyRange._fields).collect()]


def _bisect_right(values: list[int], key: Column) -> Column:
    """Count the sorted values less than or equal to ``key`` using binary search."""
    steps = constant_array(
        [1 << bit for bit in reversed(range(len(values).bit_length()))], "int"
    )
    values_array = constant_array(values, "bigint")

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(values_array, count + step - 1) <= key, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)

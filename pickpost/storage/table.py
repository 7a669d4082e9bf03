"""Versioned Parquet tables that support upserts without a full rewrite."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pickpost import limits
from pickpost.functions.expressions import hash_bucket
from pickpost.functions.frames import create_empty_df
from pickpost.operators.sizing import source_bytes
from pickpost.storage import files

SNAPSHOT = "snapshot"
APPEND = "append"
UPSERT = "upsert"
SWAP = "swap"
MERGE = "merge"
VERSION, BUCKET = "_version", "bucket"

# Compact after this many writes to keep reads cheap. An older version is included only while the
# data being merged is at least this fraction of its size, so small writes do not rewrite a large table.
COMPACT_AFTER = 32
COMPACT_RATIO = 0.1

MAX_BUCKETS = 1 << 14

# Approximate worst-case expansion factor from compressed keys to a broadcast hash table.
BROADCAST_GROWTH = 32

# A row filter that depends only on key columns.
type KeyFilter = Callable[[DataFrame], DataFrame]

_VERSION_FOLDER_PATTERN = re.compile(
    r"v(\d+)-(snapshot|append|upsert|swap|merge)(?:-(.+))?"
)


@dataclass(frozen=True)
class Version:
    """One version folder. A merge supersedes earlier versions, starting at the number in its tag."""

    number: int
    kind: str
    tag: str | None = None

    @property
    def folder(self) -> str:
        return f"v{self.number:08d}-{self.kind}" + (f"-{self.tag}" if self.tag else "")


class VersionedTable:
    """A single-writer table stored as numbered Parquet folders, one per write.

    Write cost is proportional to the incoming rows. Commits are atomic, so an interrupted write
    leaves the previous version readable. Writes with a ``tag`` are idempotent.
    Every write returns its rows as stored: columns outside the schema are dropped, and missing
    columns are null. Keys must not be null. Old versions are never removed.

    Large initial and compacted versions are bucketed by the first key, or range-partitioned by
    ``order`` if there are no keys, so key lookups and short range scans skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        compact_after: int = COMPACT_AFTER,
        order: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self.order = order

    def versions(self) -> list[Version]:
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        return [
            Version(int(match[1]), match[2], match[3]) for match in matches if match
        ]

    def latest(self) -> int:
        """Return the latest version number, or 0 if the table has never been written."""
        return max((version.number for version in self.versions()), default=0)

    def read(
        self,
        as_of: int | None = None,
        only: KeyFilter | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, or the rows at version ``as_of``.

        ``only`` is applied before versions are reconciled, so only the selected keys are shuffled.
        ``near`` enables bucket pruning and must contain every value of the first key that ``only`` keeps.
        """
        return self.read_with_versions(as_of, only, near).drop(VERSION)

    def read_where(self, condition: str) -> DataFrame:
        """Read current rows matching a predicate on the leading keys, with a plain scan if none was replaced."""

        def key_filter(rows: DataFrame) -> DataFrame:
            return rows.filter(condition)

        live = _live_versions(self.versions())
        if (
            self._replacing(live)
            and not self._scan(self._replacing(live), key_filter).isEmpty()
        ):
            return self.read(only=key_filter)
        return self._scan(live, key_filter).drop(VERSION)

    def read_before(self, tag: str) -> DataFrame:
        """Read the table as it was before the tagged write, whether or not that write has committed."""
        tagged_version = _find_version_by_tag(self.versions(), tag)
        return self.read(tagged_version.number - 1 if tagged_version else None)

    def read_with_versions(
        self,
        as_of: int | None = None,
        only: KeyFilter | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but include the version that wrote each row in ``_version``."""
        live = _live_versions(
            [v for v in self.versions() if as_of is None or v.number <= as_of]
        )
        replacing_versions = self._replacing(live)
        if not replacing_versions:
            return self._scan(live, only, near)
        split_index = live.index(replacing_versions[-1])
        retained_df = self._scan(live[:split_index], only, near)
        if upserts := [
            version for version in replacing_versions if version.kind != SWAP
        ]:
            upserts_df = self._scan(upserts, only, near)
            if BROADCAST_GROWTH * sum(
                map(self._size, upserts)
            ) > limits.BROADCAST_BYTES.of(self.spark):
                upserts_df = upserts_df.hint("merge")
            retained_df = _drop_replaced_rows(retained_df, upserts_df, self.keys)
        if swaps := [version for version in replacing_versions if version.kind == SWAP]:
            group_keys_df = (
                self._scan(swaps).select(*self.keys[:-1], VERSION).distinct()
            )
            retained_df = _drop_replaced_rows(
                retained_df, group_keys_df, self.keys[:-1]
            )
        return retained_df.union(self._scan(live[split_index:], only, near))

    def written_after(self, version_number: int) -> DataFrame:
        """Return all rows written after the given version, including those since replaced."""
        later_versions = [
            version
            for version in self.versions()
            if version.number > version_number and version.kind != MERGE
        ]
        return (
            self._scan(later_versions)
            .filter(f"{VERSION} > {version_number}")
            .drop(VERSION)
        )

    def replace(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with the given rows."""
        return self._write(rows, SNAPSHOT, tag)

    def initialize(self, rows: DataFrame) -> None:
        """Write the initial snapshot if the table has no versions yet."""
        if not self.versions():
            size_bytes = source_bytes(rows) if rows.inputFiles() else 0
            self._publish(self._conform(rows, 1), Version(1, SNAPSHOT), size_bytes)

    def append(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Append rows. Their keys must not already exist in the table."""
        return self._write(rows, APPEND, tag)

    def upsert(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Insert rows, replacing all existing rows with matching keys."""
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to upsert by")
        return self._write(rows, UPSERT, tag)

    def swap(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Insert rows, replacing all existing rows that match on every key column except the last."""
        if len(self.keys) < 2:
            raise ValueError(f"{self.path} has no groups of keys to swap")
        return self._write(rows, SWAP, tag)

    def compact(self) -> None:
        """Write the current rows as a snapshot, so reads can skip all earlier versions."""
        size_bytes = sum(map(self._size, _live_versions(self.versions())))
        self._publish(
            self.read_with_versions(), Version(self.latest() + 1, SNAPSHOT), size_bytes
        )

    def _write(self, rows: DataFrame, kind: str, tag: str | None) -> DataFrame:
        history = self.versions()
        version = _find_version_by_tag(history, tag)
        if version is None:
            version = Version(history[-1].number + 1 if history else 1, kind, tag)
            self._publish(self._conform(rows, version.number), version)
            self._merge_if_due(_live_versions([*history, version]))
        return self._scan([version]).drop(VERSION)

    def _merge_if_due(self, live: list[Version]) -> None:
        num_writes = sum(version.kind not in (SNAPSHOT, MERGE) for version in live)
        if num_writes < self.compact_after:
            return
        sizes, start = list(map(self._size, live)), len(live) - num_writes
        while start and sum(sizes[start:]) >= COMPACT_RATIO * sizes[start - 1]:
            start -= 1
        if not start:
            self.compact()
        elif all(version.kind != SWAP for version in live[start:]):
            min_version = live[start - 1].number + 1
            changes_df = self.read_with_versions().filter(f"{VERSION} >= {min_version}")
            self._publish(
                changes_df,
                Version(live[-1].number + 1, MERGE, str(min_version)),
                sum(sizes[start:]),
            )

    def _size(self, version: Version) -> int:
        return files.folder_size_bytes(self.spark, f"{self.path}/{version.folder}")

    def _replacing(self, live: list[Version]) -> list[Version]:
        """Return the versions that may have replaced earlier rows."""
        return [version for version in live[1:] if self.keys and version.kind != APPEND]

    def _conform(self, rows: DataFrame, version_number: int) -> DataFrame:
        present_fields = [field for field in self.schema if field.name in rows.columns]
        cast_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in present_fields
        ]
        return rows.selectExpr(*cast_exprs, f"{version_number}L AS {VERSION}")

    def _publish(self, rows: DataFrame, version: Version, size_bytes: int = 0) -> None:
        """Write a version. Bucket folders are named by bucket ID plus the bucket count, a power of two."""
        num_buckets = min(
            1 << (size_bytes // limits.BUCKET_BYTES.of(self.spark)).bit_length(),
            MAX_BUCKETS,
        )
        writer = rows.write
        if num_buckets > 1 and self.keys:
            bucketed_df = rows.selectExpr(
                "*",
                f"{num_buckets} + {hash_bucket(num_buckets, self.keys[0])} AS {BUCKET}",
            )
            writer = bucketed_df.hint("rebalance", BUCKET).write.partitionBy(BUCKET)
        elif num_buckets > 1 and self.order:
            writer = rows.repartitionByRange(
                num_buckets, self.order, F.xxhash64(*rows.columns)
            ).write
        with files.publishing(self.spark, f"{self.path}/{version.folder}") as folder:
            writer.parquet(folder)

    def _scan(
        self,
        versions: Sequence[Version],
        only: KeyFilter | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        schema = StructType([*self.schema, StructField(VERSION, LongType())])
        folders = [
            folder for version in versions for folder in self._folders(version, near)
        ]
        if not folders:
            return create_empty_df(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)
        return only(df) if only else df

    def _folders(self, version: Version, near: DataFrame | None) -> list[str]:
        """Return a version's folder, or only the bucket folders for the first-key values in ``near``."""
        folder = f"{self.path}/{version.folder}"
        names = [] if near is None else files.list_names(self.spark, folder)
        stored_buckets = {
            int(name.removeprefix(f"{BUCKET}="))
            for name in names
            if name.startswith(BUCKET)
        }
        if not stored_buckets:
            return [folder]
        num_buckets = 1 << max(stored_buckets).bit_length() - 1
        key_field = self.schema[self.keys[0]]
        bucket_expr = hash_bucket(
            num_buckets,
            f"CAST({key_field.name} AS {key_field.dataType.simpleString()})",
        )
        required_buckets = {
            num_buckets + bucket
            for (bucket,) in near.selectExpr(bucket_expr).distinct().collect()
        }
        return [
            f"{folder}/{BUCKET}={bucket}"
            for bucket in sorted(stored_buckets & required_buckets)
        ]


def _drop_replaced_rows(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    join_conditions = [f"old.{key} = new.{key}" for key in keys] + [
        f"old.{VERSION} < new.{VERSION}"
    ]
    return old_df.alias("old").join(
        new_df.alias("new"), F.expr(" AND ".join(join_conditions)), "left_anti"
    )


def _find_version_by_tag(versions: list[Version], tag: str | None) -> Version | None:
    return next((v for v in versions if tag and v.tag == tag and v.kind != MERGE), None)


def _live_versions(versions: list[Version]) -> list[Version]:
    """Return the versions not superseded by a later snapshot or merge."""
    live: list[Version] = []
    for version in versions:
        superseded_from = {SNAPSHOT: 0, MERGE: version.tag}.get(
            version.kind, version.number
        )
        while live and live[-1].number >= int(superseded_from):
            live.pop()
        live.append(version)
    return live

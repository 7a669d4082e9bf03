from pathlib import Path
from types import SimpleNamespace

import pytest

from pickpost import limits
from pickpost.operators.joins import make_semi_join_filter
from pickpost.storage.files import publishing
from pickpost.storage.quarantine import quarantine, read_quarantine
from pickpost.storage.scratch import materialize, scratch_scope, shared_folder
from pickpost.storage.table import VersionedTable
from tests.support import Stopped, collect_sorted_rows

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["key"], compact_after=3
    )


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


def test_upsert_replaces_all_rows_with_matching_keys(table, frame):
    assert collect_sorted_rows(table.read()) == []
    table.replace(frame(("a", 1), ("a", 2), ("b", 3)))
    table.upsert(frame(("a", 4), ("c", 5), ("c", 6)))
    table.append(frame(("d", 7)))
    table.upsert(frame(("c", 8), ("d", 9)))
    assert collect_sorted_rows(table.read()) == [("a", 4), ("b", 3), ("c", 8), ("d", 9)]
    assert collect_sorted_rows(table.read(as_of=2)) == [
        ("a", 4),
        ("b", 3),
        ("c", 5),
        ("c", 6),
    ]


def test_reads_can_be_filtered_by_key_or_version(spark, table, frame):
    table.replace(frame(("a", 1), ("b", 2)))
    table.upsert(frame(("a", 3), ("c", 4)), tag="second")
    table.append(spark.createDataFrame([("d", "ignored")], "key string, extra string"))
    assert collect_sorted_rows(
        table.read(only=make_semi_join_filter(frame(("a", 0), ("a", 0)), ["key"]))
    ) == [("a", 3)]
    assert collect_sorted_rows(table.read_before("second")) == [("a", 1), ("b", 2)]
    assert collect_sorted_rows(
        table.read_before("not written yet")
    ) == collect_sorted_rows(table.read())
    assert collect_sorted_rows(table.written_after(1)) == [
        ("a", 3),
        ("c", 4),
        ("d", None),
    ]


def test_compaction_preserves_rows_versions_and_tags(table, frame):
    for batch_id, key in enumerate("aba", start=1):
        table.upsert(frame((key, batch_id)), tag=f"batch{batch_id}")
    assert table.versions()[-1].kind == "snapshot"
    assert collect_sorted_rows(table.upsert(frame(("a", 99)), tag="batch1")) == [
        ("a", 1)
    ]
    assert collect_sorted_rows(table.read_with_versions()) == [("a", 3, 3), ("b", 2, 2)]


def test_small_upserts_do_not_rewrite_large_table(spark, table, frame):
    table.replace(
        spark.range(50_000).selectExpr("md5(string(id)) AS key", "id AS value")
    )
    for i in range(table.compact_after):
        table.upsert(frame(("a", i)))
    assert [version.kind for version in table.versions()] == [
        "snapshot",
        *["upsert"] * 3,
        "merge",
    ]
    assert (
        spark.read.parquet(f"{table.path}/{table.versions()[-1].folder}").count() == 1
    )
    assert collect_sorted_rows(table.read().filter("key = 'a'")) == [("a", 2)]


def test_appends_are_compacted_to_limit_directories_scanned(
    spark, tmp_path, frame, configure
):
    configure({limits.BUCKET_BYTES: 1_000})
    table = VersionedTable(spark, str(tmp_path), SCHEMA, compact_after=3, order="value")
    table.replace(
        spark.range(50_000).selectExpr("md5(string(id)) AS key", "-1 AS value")
    )
    for i in range(7):
        table.append(frame(("a", i), ("a", i)), tag=str(i))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert collect_sorted_rows(table.read().filter("key = 'a'")) == [
        ("a", i // 2) for i in range(14)
    ]
    assert table.read_before("5").filter("key = 'a'").count() == 10


def test_bucket_pruning_returns_same_rows_from_fewer_files(
    spark, table, frame, configure
):
    configure({limits.BUCKET_BYTES: 1_000})
    table.replace(spark.range(500).selectExpr("string(id) AS key", "id AS value"))
    table.compact()
    table.upsert(frame(("7", -1)))
    keys_df = frame(("7", 0), ("8", 0), ("absent", 0))
    pruned_df = table.read(only=make_semi_join_filter(keys_df, ["key"]), near=keys_df)
    assert (
        collect_sorted_rows(pruned_df) == [("7", -1), ("8", 8)]
        and table.read().count() == 500
    )
    assert (
        sum("bucket=" in file for file in pruned_df.inputFiles())
        <= 3
        < len(table.read(as_of=2).inputFiles())
    )


def test_swap_replaces_entire_group_and_upsert_replaces_single_key(
    spark, tmp_path, frame
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key", "value"])
    table.replace(frame(("a", 1), ("a", 2), ("b", 1)))
    table.swap(frame(("a", 3)))
    table.upsert(frame(("a", 4), ("b", 1)))
    assert collect_sorted_rows(table.read()) == [("a", 3), ("a", 4), ("b", 1)]
    assert (
        collect_sorted_rows(
            table.read(only=make_semi_join_filter(frame(("a", 2)), table.keys))
        )
        == []
    )


def test_interrupted_write_leaves_table_unchanged(table, frame, stop_before):
    table.replace(frame(("a", 1)))
    stop_before("upsert")
    with pytest.raises(Stopped):
        table.upsert(frame(("a", 2)))
    # Simulate the orphaned staging directory left by a process killed before it could clean up.
    frame(("a", 3)).write.parquet(f"{table.path}/_staging-0123/output")
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.upsert(frame(("a", 2)))
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_publishing_is_atomic_and_never_overwrites(spark, tmp_path, frame):
    target_dir = tmp_path / "out"
    with pytest.raises(Stopped), publishing(spark, str(target_dir)) as staging_dir:
        frame(("a", 1)).write.parquet(staging_dir)
        raise Stopped
    assert list(tmp_path.iterdir()) == []

    target_dir.mkdir()
    (target_dir / "kept").write_text("mine")
    with pytest.raises(FileExistsError), publishing(spark, str(target_dir)):
        pytest.fail("the block must not run")
    assert (target_dir / "kept").read_text() == "mine"


def test_quarantine_deduplicates_rejected_rows(spark, tmp_path, frame):
    quarantine(frame(("a", None), (None, 1), ("a", None)), str(tmp_path))
    quarantine(frame(("a", None), ("b", 2)), str(tmp_path))
    assert collect_sorted_rows(read_quarantine(spark, str(tmp_path))) == [
        (None, 1),
        ("a", None),
        ("b", 2),
    ]


def test_scratch_scope_cleans_up_only_its_own_tables(spark, frame):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(frame(("a", 1)))
    paths_before = set(checkpoint_dir.glob("*/*"))
    with scratch_scope():
        assert str(checkpoint_dir) in materialize(outer_df).inputFiles()[0]
    assert set(checkpoint_dir.glob("*/*")) == paths_before
    assert collect_sorted_rows(outer_df) == [("a", 1)]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    stub_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=stub_context))

"""Test that loads quarantine invalid input and that merges are idempotent and order-independent."""

import re

import pytest

from pickpost import limits
from pickpost.plans import loading, recommender
from pickpost.queries import mail_sql, store_sql
from pickpost.queries.inputs import Inputs
from pickpost.storage.quarantine import read_quarantine
from tests.support import assert_matches_sql, collect_sorted_rows
from tests.tables import (
    JULY,
    JUNE,
    MAY,
    lines,
    generate_edge_case_tables,
    write_table,
    write_tables,
)

# Synthetic lines: one valid, one with too few fields and one with a non-numeric member ID.
LINES_BY_LOADER = {
    loading.load_recipients: ["07,a@x.test,1", "7,,", "x,a@x.test,1"],
    loading.load_saved_searches: [" 7 ,k1,1,13,null,,s1", "7,k1", "x,k1,1,13,01,01,s1"],
}


@pytest.mark.parametrize("load", LINES_BY_LOADER)
def test_text_loaders_write_valid_rows_and_quarantine_invalid_lines(
    spark, tmp_path, load
):
    (tmp_path / "lines.csv").write_text("\n".join(LINES_BY_LOADER[load]))
    load(spark, f"{tmp_path}/lines.csv", f"{tmp_path}/out")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/rows").select("usr_mgr_no")
    ) == [(7,)]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "line", "reason"
    )
    assert collect_sorted_rows(rejected_df) == list(
        zip(LINES_BY_LOADER[load][1:], ["short", "bad_integer"])
    )


def test_every_rating_cell_is_loaded_or_quarantined(spark, odd_tables, tmp_path):
    inputs = Inputs(spark, odd_tables)
    checked_df = loading.load_ratings(
        spark, inputs.cells_path, inputs.master_path, f"{tmp_path}/out"
    )
    valid_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name in ("ratings", "quarantine")
    )
    assert collect_sorted_rows(valid_df) == collect_sorted_rows(
        checked_df.filter("status = 'ok'").select(valid_df.columns)
    )
    expected_df = checked_df.filter("status != 'ok'").withColumnRenamed(
        "status", "reason"
    )
    assert "value" in rejected_df.columns and collect_sorted_rows(
        rejected_df
    ) == collect_sorted_rows(expected_df.select(rejected_df.columns))


def test_apply_rating_puts_handles_out_of_order_and_replayed_batches(
    spark, odd_tables, tmp_path
):
    inputs = Inputs(spark, odd_tables)
    puts = generate_edge_case_tables()["rating_puts"]
    for batch_id, batch in enumerate([puts[100:], puts[:130], puts]):
        batch_path = write_table(tmp_path / f"{batch_id}.parquet", "rating_puts", batch)
        ratings_df = loading.apply_rating_puts(
            spark, batch_path, inputs.master_path, str(tmp_path), inputs.cells_path
        )
    assert_matches_sql(ratings_df, store_sql.MERGED_RATINGS, odd_tables)
    assert spark.read.parquet(f"{tmp_path}/ratings/v00000004-upsert").isEmpty()
    rejected_rows = read_quarantine(spark, f"{tmp_path}/quarantine").collect()
    assert {row.reason for row in rejected_rows} == {
        "no_user",
        "no_time",
        "unknown_item",
        "bad_value",
    }
    assert len({row.put_id for row in rejected_rows}) == len(rejected_rows)


def test_merge_postings_handles_late_and_replayed_batches(spark, odd_tables, tmp_path):
    postings = generate_edge_case_tables()["posting_lines"]
    for batch_id, batch in enumerate([postings[60:], postings[:70], postings[60:]]):
        batch_path = write_table(
            tmp_path / f"{batch_id}.parquet", "posting_lines", batch
        )
        jobs_df = loading.merge_postings(spark, batch_path, str(tmp_path))
    assert_matches_sql(jobs_df, mail_sql.CURRENT_JOBS, odd_tables)
    assert spark.read.parquet(f"{tmp_path}/jobs/v00000003-upsert").isEmpty()
    assert read_quarantine(spark, f"{tmp_path}/quarantine").count() == 2


def test_import_overwrites_zero_filled_cells_and_is_idempotent(spark, tmp_path):
    def make_cell(qualifier: bytes, value: bytes, written_at) -> dict:
        return {
            "family": "evaluation",
            "qualifier": qualifier,
            "value": value,
            "written_at": written_at,
        }

    # The last value is deliberately invalid UTF-8.
    wide_rows = [
        (
            b"u",
            [
                make_cell(b"a", b"9", JUNE),
                make_cell(b"b", b"2", MAY),
                make_cell(b"a", b"\xff", JULY),
            ],
        )
    ]
    tables = {
        "item_master": lines("a", "b"),
        "rating_cells": [("u", "evaluation", "a", "1", JUNE)],
    }
    inputs = Inputs(spark, write_tables(tmp_path, rating_rows=wide_rows, **tables))
    store_path = f"{tmp_path}/store"
    loading.create_store(spark, inputs.cells_path, store_path)
    recommender.fill_store(spark, store_path, inputs.master_path)
    for expected_source in ("import", "store"):
        merged_df = loading.import_wide_rows(
            spark, inputs.path("rating_rows"), store_path
        )
        actual = collect_sorted_rows(merged_df.select("qualifier", "value", "source"))
        assert actual == [("a", "1", "store"), ("b", "2", expected_source)]
    rejected_df = read_quarantine(spark, f"{store_path}/quarantine/imports")
    assert collect_sorted_rows(
        rejected_df.select("row_key", "raw_value", "reason")
    ) == [(b"u", b"\xff", "bad_utf8")]


def test_large_import_does_not_broadcast_join_keys(
    spark, tmp_path, configure, written_plans
):
    configure({limits.BROADCAST_BYTES: 1_000})
    base_cell = {"family": "evaluation", "value": b"2", "written_at": JUNE}
    cells = [base_cell | {"qualifier": b"%d" % item} for item in range(50)]
    wide_rows = [(b"u%d" % user, cells) for user in range(20)]
    existing_cells = [
        ("u0", "evaluation", "0", "1", JULY),
        ("u0", "evaluation", "1", "1", MAY),
    ]
    inputs = Inputs(
        spark,
        write_tables(tmp_path, rating_rows=wide_rows, rating_cells=existing_cells),
    )
    loading.create_store(spark, inputs.cells_path, f"{tmp_path}/store")
    merged_df = loading.import_wide_rows(
        spark, inputs.path("rating_rows"), f"{tmp_path}/store"
    )
    merged_df.write.parquet(f"{tmp_path}/merged")
    key_joins = set(
        re.findall(r"(\w+Join) .*(LeftSemi|LeftAnti)", "".join(written_plans))
    )
    assert key_joins == {("SortMergeJoin", "LeftSemi"), ("SortMergeJoin", "LeftAnti")}
    assert collect_sorted_rows(merged_df.groupBy("source", "value").count()) == [
        ("import", "2", 999),
        ("store", "1", 1),
    ]

"""Test the mail jobs on inputs small enough to verify by hand. All addresses are synthetic."""

from datetime import timedelta
from pathlib import Path

import pytest

from pickpost import limits
from pickpost.operators.mail import digests
from pickpost.operators.mail.digests import build_full_digests
from pickpost.plans import mailer
from pickpost.queries import mail_sql
from pickpost.queries.inputs import Inputs
from tests.support import Stopped, assert_matches_sql, collect_sorted_rows, run_sql
from tests.tables import JULY, write_tables

RECIPIENTS = [
    "usr_mgr_no,mail,mail_management_id",
    "1,a@x.test,10",
    "2,b@x.test,11",
    "3,c@x.test,12",
    "4,d@x.test,13",
    "five,e@x.test,14",
]
SEARCHES = [
    "1,k1,1,13,01,null,null",
    "1,k2,0,13,null,02,null",
    "02,k3,1,27,01,01,s1",
    "3,k4,1,null,null,null,null",
    "9,k5,1,13,null,null,null",
    "4,k6,1,13,null,null,",
]
POSTINGS = [
    "J1\t9\t13\t01\t02\ts9\tcafé",
    "J2\t10\t13\t01\t03\ts8\thall",
    "J3\t9\t13\t05\t02\ts7\tbar",
    "J4\t7\t27\t01\t01\ts1\tshop",
    "J5\t8\t27\t01\t01\ts2\tdesk",
    "J6\t8\t27\tnull\tnull\tnull\tanywhere",
]
EXPECTED_DIGESTS = [(1, 4, "1,J1 café\nJ1 café\nJ3 bar\nJ2 hall"), (2, 1, "2,J4 shop")]


def write_text_inputs(input_dir: Path) -> list[str]:
    lines_by_file = {
        "recipients.csv": RECIPIENTS,
        "searches.csv": SEARCHES,
        "postings.tsv": POSTINGS,
    }
    for filename, lines in lines_by_file.items():
        (input_dir / filename).write_bytes("\r\n".join(lines).encode())
    return [str(input_dir / filename) for filename in lines_by_file]


def assert_files_contain_exactly(output_dir: Path, records: list[str]) -> None:
    """Assert that each record is contiguous within one part file and the files contain nothing else."""
    file_contents = [
        part_file.read_text("utf-8") for part_file in output_dir.glob("part-*")
    ]
    assert sum(map(len, file_contents)) == sum(len(record) + 1 for record in records)
    for record in records:
        assert any(
            f"\n{record}\n" in f"\n{content}" for content in file_contents
        ), record


def test_write_digests_from_text_files_recovers_after_interruption(
    spark, tmp_path, stop_before
):
    input_paths = write_text_inputs(tmp_path)
    output_dir = tmp_path / "out"
    stop_before("/out")
    with pytest.raises(Stopped):
        mailer.write_digests(spark, *input_paths, str(output_dir))
    assert not output_dir.exists()

    assert (
        collect_sorted_rows(mailer.write_digests(spark, *input_paths, str(output_dir)))
        == EXPECTED_DIGESTS
    )
    assert_files_contain_exactly(
        output_dir, [digest for _, _, digest in EXPECTED_DIGESTS]
    )
    assert spark.read.text(str(output_dir)).count() == 5
    rejected_df = spark.read.parquet(f"{output_dir}/_quarantine/lines").select(
        "file", "line", "reason"
    )
    assert collect_sorted_rows(rejected_df) == [
        ("recipients", RECIPIENTS[-1], "bad_integer"),
        ("searches", SEARCHES[-1], "short"),
    ]
    with pytest.raises(FileExistsError):
        mailer.write_digests(spark, *input_paths, str(output_dir))


def test_large_digests_with_duplicate_entries_stay_contiguous(
    spark, odd_tables, tmp_path, tiny_limits, monkeypatch
):
    monkeypatch.setattr(digests, "COPIES_PER_ROW", 2)
    mailer.write_digests(
        spark, *Inputs(spark, odd_tables).mail_paths, f"{tmp_path}/out"
    )
    assert_files_contain_exactly(
        tmp_path / "out", run_sql(mail_sql.DIGESTS, odd_tables)["digest"].to_pylist()
    )


def test_large_digest_is_range_partitioned_and_writer_sorts_only_chunks(
    spark, tmp_path, configure, written_plans
):
    configure(
        {
            limits.DIGEST_BYTES: 0,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    field_exprs = [
        "string(id % 7) AS kyubo_sort",
        "'J' || id AS job_mgr_no",
        "'café' AS gyo_name",
    ]
    entries_df = spark.range(50_000).selectExpr(
        "1L AS usr_mgr_no", *field_exprs, "id % 3 + 1 AS copies"
    )
    text_df = digests.Digests.compose(
        entries_df, spark.sql("SELECT 1L AS usr_mgr_no, 1 AS bytes")
    ).text()
    text_df.write.text(f"{tmp_path}/out")
    job_ids = sorted(range(50_000), key=lambda job_id: (-(job_id % 7), str(job_id)))
    expected_lines = [
        f"J{job_id} café" for job_id in job_ids for _ in range(job_id % 3 + 1)
    ]
    assert_files_contain_exactly(tmp_path / "out", ["1," + "\n".join(expected_lines)])
    assert any("rangepartitioning" in plan for plan in written_plans)
    write_stage = written_plans[-1].partition("Exchange")[0]
    (sort_node,) = (node for node in write_stage.splitlines() if "Sort [" in node)
    assert "piece" in sort_node and write_stage.index(
        "Generate inline"
    ) < write_stage.index(sort_node)


def test_large_digest_from_small_input_is_streamed_with_default_limits(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        recipient_lines=[(line_id, RECIPIENTS[1]) for line_id in range(200)],
        search_lines=[(line_id, SEARCHES[0], None) for line_id in range(200)],
        posting_lines=[(line_id, POSTINGS[0], None) for line_id in range(100)],
    )
    full_digests = build_full_digests(*Inputs(spark, tables_dir).mail.read())
    total_bytes, max_length = (
        full_digests.text()
        .selectExpr("sum(octet_length(text) + 1)", "max(length(text))")
        .first()
    )
    assert full_digests.ordinary.isEmpty() and max_length < 10_000
    assert total_bytes == len("1,") + 200 * 200 * 100 * len("J1 café\n".encode())


def test_rerun_queues_only_new_mails(spark, tmp_path):
    input_paths = write_text_inputs(tmp_path)
    outbox_dir = f"{tmp_path}/outbox"
    initial_mails = [
        (1, "a@x.test", 3, "J1 café\nJ3 bar"),
        (2, "b@x.test", 1, "J4 shop"),
    ]
    assert (
        collect_sorted_rows(
            mailer.queue_mails(spark, *input_paths, outbox_dir, max_jobs=2)
        )
        == initial_mails
    )
    Path(input_paths[0]).write_text(
        "\n".join([*RECIPIENTS, "2,new@x.test,15", "2,no address,16"])
    )
    mails_after_rerun = collect_sorted_rows(
        mailer.queue_mails(spark, *input_paths, outbox_dir, max_jobs=2)
    )
    assert mails_after_rerun == [*initial_mails, (2, "new@x.test", 1, "J4 shop")]


def test_resumed_backfill_writes_only_missing_partitions(
    spark, odd_tables, tmp_path, stop_before, configure
):
    configure({limits.DIGEST_BYTES: 2_000})
    input_paths = Inputs(spark, odd_tables).mail_paths
    stop_before("days/mail_date=2024-07-03")
    with pytest.raises(Stopped):
        mailer.backfill_digests(spark, *input_paths, str(tmp_path))
    committed_mtimes = {
        part_file: part_file.stat().st_mtime_ns
        for part_file in tmp_path.glob("days/*/part-*")
    }
    assert committed_mtimes and not (tmp_path / "days/mail_date=2024-07-03").exists()

    digests_df = mailer.backfill_digests(spark, *input_paths, str(tmp_path))
    assert_matches_sql(digests_df, mail_sql.DAILY_DIGESTS, odd_tables)
    assert committed_mtimes == {
        part_file: part_file.stat().st_mtime_ns for part_file in committed_mtimes
    }
    rows = digests_df.collect()
    for mail_date in {row.mail_date for row in rows}:
        daily_digests = [row.digest for row in rows if row.mail_date == mail_date]
        assert_files_contain_exactly(
            tmp_path / f"days/mail_date={mail_date}", daily_digests
        )


def test_incremental_backfill_skips_already_sent_dates_and_jobs(spark, tmp_path):
    def run_backfill(run_name: str, postings: list[tuple]) -> list[str]:
        tables_dir = write_tables(
            tmp_path / run_name,
            recipient_lines=[(1, RECIPIENTS[1])],
            search_lines=[(1, SEARCHES[0], None)],
            posting_lines=postings,
        )
        digests_df = mailer.backfill_digests(
            spark, *Inputs(spark, tables_dir).mail_paths, f"{tmp_path}/mail"
        )
        return [digest for *_, digest in collect_sorted_rows(digests_df)]

    next_day = JULY + timedelta(days=1)
    assert run_backfill("first", [(1, POSTINGS[0], JULY)]) == ["1,J1 café"]
    second_batch = [
        (2, POSTINGS[0], next_day),
        (3, POSTINGS[1], JULY),
        (4, POSTINGS[1], next_day),
    ]
    assert run_backfill("second", second_batch) == ["1,J1 café", "1,J2 hall"]

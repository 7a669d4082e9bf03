import pytest

from pickpost import cli
from pickpost.queries import mail_sql, streams_sql
from pickpost.queries.inputs import Inputs
from pickpost.storage.layouts import cell_store, rating_table
from tests.support import assert_matches_sql, collect_sorted_rows
from tests.tables import JUNE


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_naive_timestamps_are_parsed_as_utc():
    args = cli.build_parser().parse_args(
        ["save-model", "c", "m", "out", "--before", "2024-06-01"]
    )
    assert args.before == JUNE


def test_batch_job_applies_cli_options(spark, odd_tables, tmp_path):
    inputs = Inputs(spark, odd_tables)
    store_path = str(tmp_path)
    cli.main(["create-store", inputs.cells_path, store_path])
    cli.main(
        [
            "run-recommender",
            store_path,
            inputs.master_path,
            "--list-length",
            "2",
            "--no-fill-zeros",
        ]
    )
    cells_df = cell_store(spark, store_path).read()
    qualifiers_df = cells_df.filter("family = 'score'").select("qualifier").distinct()
    assert collect_sorted_rows(qualifiers_df) == [("score0",), ("score1",)]
    assert cells_df.filter("family != 'score'").count() == inputs.cells().count()


def test_streaming_job_processes_all_available_input(spark, odd_tables, tmp_path):
    inputs = Inputs(spark, odd_tables)
    cli.main(["follow-ratings", inputs.puts_path, inputs.master_path, str(tmp_path)])
    ratings_df = rating_table(spark, str(tmp_path)).read().drop("replaced")
    assert_matches_sql(ratings_df, streams_sql.LATEST_PUTS, odd_tables)


def test_named_query_writes_parquet(spark, odd_tables, tmp_path):
    cli.main(["query", "match_funnel", odd_tables, f"{tmp_path}/out"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), mail_sql.MATCH_FUNNEL, odd_tables
    )

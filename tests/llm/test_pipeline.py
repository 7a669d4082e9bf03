import pyarrow as pa
import pytest

import corpus_pipeline
from pickpost.llm import queries
from pickpost.llm.pieces import PieceModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    random_words,
    table,
)
from tests.llm.test_quality import LABELS, ROWS, good
from tests.support import Stopped

BENCHMARK_ITEM = " ".join(random_words(9000, 20))

# The token is a dummy value for testing.
SECRET = "0123456789abcdef" * 2


def write_inputs(spark, input_dir, docs_df, labels) -> str:
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    table(spark, labels, doc_id=pa.int64(), quality=pa.int32()).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    benchmark_df = table(
        spark, [(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
    )
    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_pipeline_applies_every_stage_and_resumes_after_interruption(
    spark, tmp_path, stop_before
):
    injected_rows = [
        (200, good(49)),
        (201, f"{good(49)} More."),
        (202, f"{good(202)} {BENCHMARK_ITEM}."),
    ]
    docs_df = create_documents_df(
        spark, [*ROWS, *injected_rows, (203, f"{good(248)} {SECRET}.")]
    )
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    input_dir = write_inputs(spark, tmp_path, docs_df, LABELS)
    output_dir = f"{tmp_path}/out"
    stop_before("out/secrets")
    with pytest.raises(Stopped):
        corpus_pipeline.run_and_write_stages(spark, input_dir, output_dir)
    files_before_resume = set(tmp_path.glob("out/*/*.parquet"))
    encoded_df = corpus_pipeline.run_and_write_stages(spark, input_dir, output_dir)
    assert files_before_resume < set(tmp_path.glob("out/*/*.parquet"))

    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    assert [stage_df.count() for stage_df in stage_dfs] == [104, 102, 101, 101]
    assert stage_dfs[-1].where("n_chars != length(text)").collect() == []
    model = PieceModel.load(queries.tokenizer_file(queries.PIECE_MODEL))
    expected = [*(row for row in ROWS if row[0] % 3), (203, f"{good(248)} [REDACTED].")]
    assert sort_rows(encoded_df.select("doc_id", model.decode("ids"))) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "rows", [[], [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "ab " * 400_000)]]
)
def test_pipeline_handles_edge_case_rows_and_empty_tables(spark, tmp_path, rows):
    input_dir = write_inputs(
        spark, tmp_path, create_documents_df(spark, rows + rows[3:]), [(None, None)]
    )
    result_df = corpus_pipeline.run(spark, input_dir).select("doc_id", "lossless")
    assert sort_rows(result_df) == sort_rows((doc_id, True) for doc_id, _ in rows)


@pytest.mark.parametrize(
    "query", [queries.balanced_shards, queries.secret_spans, queries.document_licenses]
)
def test_built_in_operators_run_no_python_on_executors(
    spark, sample_tables, written_plans, query
):
    query(spark, sample_tables).write.format("noop").mode("append").save()
    for node in ("Python", "Pandas", "Arrow", "ExistingRDD", "Cartesian", "NestedLoop"):
        assert not any(node in plan for plan in written_plans)

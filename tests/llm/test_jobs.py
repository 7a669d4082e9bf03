import pytest

from pickpost import cli
from pickpost.llm import queries
from pickpost.llm.jobs import JOBS
from pickpost.llm.token_files import read_token_files
from tests.llm.support import (
    assert_filtered_rows,
    create_documents_df,
    sort_rows,
    random_words,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main(list(map(str, args)), JOBS)


def test_filter_jobs_chain_through_output_directories(spark, run, tmp_path):
    clean_text, benchmark_text = (" ".join(random_words(seed, 60)) for seed in (1, 2))
    # The password is a dummy value for this test.
    texts = [
        clean_text,
        f"{clean_text} again",
        f"asked: {benchmark_text}",
        "password = notreal123",
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(f"{tmp_path}/raw")
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/items")
    run("deduplicate", tmp_path / "raw", tmp_path / "unique", "--percent", 90)
    run("decontaminate", tmp_path / "unique", tmp_path / "items", tmp_path / "unseen")
    run("mask-credentials", tmp_path / "unseen", tmp_path / "masked", "--mask", "***")
    assert_filtered_rows(
        spark.read.parquet(f"{tmp_path}/masked"),
        [(0, clean_text), (3, "password = ***")],
    )
    with pytest.raises(FileExistsError):
        run("deduplicate", tmp_path / "raw", tmp_path / "unique")


def test_row_preserving_jobs_write_one_row_per_input_row(
    spark, run, sample_tables, tmp_path
):
    docs_path, labels_path, pages_path = (
        f"{sample_tables}/{name}.parquet" for name in ("documents", "labels", "pages")
    )
    run("filter-quality", docs_path, labels_path, tmp_path / "good", "--threshold", 0)
    run("list-licenses", docs_path, tmp_path / "licenses")
    run("shard", docs_path, tmp_path / "shards", 3)
    run(
        "encode-pieces",
        docs_path,
        queries.tokenizer_file(queries.PIECE_MODEL),
        tmp_path / "pieces",
    )
    run(
        "write-tokens",
        docs_path,
        queries.tokenizer_file(queries.BYTE_TOKENIZER),
        50256,
        tmp_path / "tokens",
    )
    run("label-languages", pages_path, docs_path, tmp_path / "languages")
    result_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("good", "licenses", "shards", "pieces")
    ]
    for result_df in (*result_dfs, read_token_files(spark, f"{tmp_path}/tokens")):
        assert sort_rows(result_df.select("doc_id")) == sort_rows(
            spark.read.parquet(docs_path).select("doc_id")
        )
    assert (
        spark.read.parquet(f"{tmp_path}/languages").count()
        == spark.read.parquet(pages_path).count()
    )


def test_saved_index_returns_same_neighbours_as_fresh_index(
    spark, run, sample_tables, tmp_path
):
    embeddings_path = f"{sample_tables}/embeddings.parquet"
    spark.read.parquet(embeddings_path).filter("vec_id % 50 = 0").write.parquet(
        f"{tmp_path}/asked"
    )
    run("index-vectors", embeddings_path, tmp_path / "index")
    run("search-vectors", tmp_path / "index", tmp_path / "asked", tmp_path / "found")
    actual = sort_rows(spark.read.parquet(f"{tmp_path}/found"))
    assert actual and actual == sort_rows(
        queries.nearest_embeddings(spark, sample_tables)
    )

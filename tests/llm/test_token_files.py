import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from pickpost.llm import queries, token_files, tokenizing
from pickpost.llm.arrays import varbyte
from pickpost.llm.token_files import read_token_files, write_token_files
from pickpost.llm.tokenizing import Tokens, tokenize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    random_words,
    table,
)


def encode_with_reference_tokenizer(
    tokenizer_name: str, texts: list[str | None]
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


def create_tokens(spark, rows):
    packed_rows = [(doc_id, np.array(ids, "<u4").tobytes()) for doc_id, ids in rows]
    return Tokens(
        table(spark, packed_rows, doc_id=pa.int64(), ids=pa.binary()), np.dtype("<u4")
    )


def test_varbyte_control_byte_encodes_lengths_of_four_integers():
    control, data = varbyte.pack(np.array([1, 0x0302, 0x060504, 0x0A090807, 255]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [*range(1, 11), 255, 0, 0, 0]


@pytest.mark.parametrize("count", [0, 1, 4, 1003])
def test_varbyte_round_trips_integers_of_all_widths(count):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)
    np.testing.assert_array_equal(varbyte.unpack(*varbyte.pack(values), count), values)


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_on_full_texts(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "SLICE_BYTES", 3000)
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 500)
    rng = random.Random(0)
    fragments = [
        *"   \n\n\t\r.,.'!1aZéß×÷日😀\x00\x01\x1c\x7f\x85\xa0\u1680\u2003\u3000"
    ]
    fragments += ["'s", "'ll", "the", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)),
    ]
    texts += [" ".join(random_words(1, 60_000)), " " * 5000, "a" * 5000]
    tokens = tokenize(
        create_documents_df(spark, enumerate(texts)),
        queries.tokenizer_file(name),
        end_id=2,
    )
    uint32_ids_by_doc = {
        doc_id: np.frombuffer(ids, tokens.id_type).astype("<u4").tobytes()
        for doc_id, ids in tokens.rows.collect()
    }
    assert uint32_ids_by_doc == dict(
        enumerate(encode_with_reference_tokenizer(name, texts))
    )


def test_stored_tokens_query_matches_reference_tokenizer(spark, sample_tables):
    docs = pq.read_table(f"{sample_tables}/documents.parquet").sort_by("doc_id")
    packed_ids = encode_with_reference_tokenizer(
        queries.BYTE_TOKENIZER, docs["text"].to_pylist()
    )
    token_counts = [len(row) // 4 for row in packed_ids]
    expected = zip(
        docs["doc_id"].to_pylist(),
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, packed_ids),
    )
    assert sort_rows(queries.stored_tokens(spark, sample_tables)) == sort_rows(expected)


def test_edge_case_rows_round_trip_in_order_across_files_and_blocks(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 50)
    rows = [(i * 7919 % 101 - 50, range(i % 30)) for i in range(101)]
    rows += [
        (None, [5]),
        (None, [6, 7]),
        *[(3, [9, 9])] * 60,
        (2**63 - 1, range(70_000)),
    ]
    tokens = create_tokens(spark, rows)
    path = f"{tmp_path}/my tokens"
    write_token_files(tokens, path)
    actual = sorted(
        read_token_files(spark, path).collect(),
        key=lambda row: (row.start, row.n_tokens),
    )
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(tokens.rows)
    assert [row.start for row in actual[1:]] == list(
        accumulate(row.n_tokens for row in actual[:-1])
    )
    doc_ids = [row.doc_id for row in actual if row.n_tokens]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert len(list(tmp_path.glob("*/tokens/*.bin"))) > 3


def test_frequent_ids_use_one_byte_and_corruption_is_detected(spark, tmp_path):
    write_token_files(
        create_tokens(spark, [(1, [50_000, 40_000] * 2000)]), f"{tmp_path}/out"
    )
    (token_file,) = (
        file for file in tmp_path.glob("out/tokens/*.bin") if file.stat().st_size
    )
    assert token_file.stat().st_size == 16 + 12 + 1000 + 4000
    # A partial file left by a lost executor is not in the index, so the reader ignores it.
    token_file.with_name("part-000000-999999.bin").write_bytes(
        token_file.read_bytes()[:99]
    )
    assert read_token_files(spark, f"{tmp_path}/out").count() == 1
    token_file.write_bytes(token_file.read_bytes()[:-1] + b"\x07")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, f"{tmp_path}/out").collect()


def test_empty_table_writes_empty_output_that_cannot_be_overwritten(spark, tmp_path):
    empty_tokens = tokenize(
        create_documents_df(spark, []),
        queries.tokenizer_file(queries.BYTE_TOKENIZER),
        end_id=2,
    )
    write_token_files(empty_tokens, f"{tmp_path}/out")
    assert read_token_files(spark, f"{tmp_path}/out").collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(empty_tokens, f"{tmp_path}/out")

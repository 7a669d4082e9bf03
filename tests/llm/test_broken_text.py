"""Tests for invalid UTF-8, which Spark does not reject. The malformed texts and the token are synthetic."""

import pyarrow as pa
import pytest

from pickpost.llm import queries
from pickpost.llm.credentials import redact_secrets
from pickpost.llm.decontamination import find_leaks
from pickpost.llm.language import TextModel
from pickpost.llm.pieces import PieceModel
from pickpost.llm.tokenizing import tokenize
from tests.llm.support import sort_rows, random_words, table

BENCHMARK_ITEM = " ".join(random_words(1, 20))
TEXTS = [
    b"\xff\xfe caf\xe9 token=madeup00 " + BENCHMARK_ITEM.encode() + b" \xe2\x82",
    b"whole",
    b"",
    None,
]


def leaks(docs):
    return find_leaks(
        docs,
        table(
            docs.sparkSession,
            [(1, BENCHMARK_ITEM)],
            item_id=pa.int64(),
            text=pa.string(),
        ),
    )


def likelihoods(docs):
    model = TextModel.fit(docs.selectExpr("*", "string(doc_id) AS lang"))
    return docs.select("doc_id", model.likelihoods("text"))


def pieces(docs):
    return PieceModel.load(queries.tokenizer_file(queries.PIECE_MODEL)).encode(docs)


def tokens(docs):
    return tokenize(docs, queries.tokenizer_file(queries.BYTE_TOKENIZER), end_id=2).rows


@pytest.mark.parametrize(
    "operator", [redact_secrets, leaks, likelihoods, pieces, tokens]
)
def test_invalid_utf8_is_treated_as_replacement_characters(spark, operator):
    def run_operator(texts: list[bytes | None]) -> list[tuple]:
        df = table(spark, list(enumerate(texts)), doc_id=pa.int64(), text=pa.binary())
        return sort_rows(
            operator(df.selectExpr("doc_id", "string(text) AS text").coalesce(1))
        )

    actual = run_operator(TEXTS)
    assert actual and actual == run_operator(
        [text and text.decode(errors="replace").encode() for text in TEXTS]
    )

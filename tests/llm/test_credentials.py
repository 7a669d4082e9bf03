import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from pickpost.llm import queries
from pickpost.llm.credentials import MAX_PART_DISTANCE, find_secrets, redact_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_filtered_rows,
    create_documents_df,
    sort_rows,
)

# All credentials in this file are fake test values.
ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2
RANDOM = "MadeUp0/" * 5

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
HIGH_CONFIDENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def find_high_confidence_spans(text: str | None, group: int = 1) -> list[tuple]:
    spans = [
        (kind, *match.span(group))
        for kind, pattern, min_length in HIGH_CONFIDENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_secret_spans_query_matches_reference(spark, larger_tables):
    expected = []
    for doc in pq.read_table(f"{larger_tables}/documents.parquet").to_pylist():
        spans = find_high_confidence_spans(doc["text"], group=0)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in HIGH_CONFIDENCE_RULES
        ]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(row[-1] for row in expected)
    assert sort_rows(queries.secret_spans(spark, larger_tables)) == sort_rows(expected)


def test_secret_spans_query_includes_key_name_in_assignment_span(spark, tmp_path):
    expected_spans = {
        f'😀 Token = "{HEX}"': "assign:2:43,hex:11:43",
        f"api_key:{ACCESS} secret=short": "assign:0:28,access:8:28",
        None: "",
    }
    create_documents_df(spark, enumerate(expected_spans)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = (
        queries.secret_spans(spark, tmp_path)
        .orderBy("doc_id")
        .select("spans", "base_sha256")
        .collect()
    )
    assert actual == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in expected_spans.values()
    ]


def test_high_confidence_spans_and_redaction_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "ToKen",
        "to\u212aen",
        "api_key",
        "ſecret",
        "=",
        " = ",
        ":",
        '"',
        "'",
        "abc",
    ]
    fragments += [
        "😀",
        "é",
        "\n\n",
        " ",
        "AKIA",
        ACCESS,
        ACCESS[:-1],
        HEX,
        HEX[:23],
        "password=",
        "user=",
        RANDOM,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=25)) for _ in range(400)),
    ]
    rows = [
        *enumerate(texts),
        (None, HEX),
        (9, HEX),
        (9, HEX),
        (900, f"é token={HEX} user=a " * 8000),
    ]
    detections = find_secrets(create_documents_df(spark, rows)).collect()
    high_confidence = [
        (row.doc_id, [span[:3] for span in row.spans if not span.weak])
        for row in detections
    ]
    assert sort_rows(high_confidence) == sort_rows(
        (doc_id, find_high_confidence_spans(text)) for doc_id, text in rows
    )

    spans_by_doc = {row.doc_id: row.spans for row in detections}
    redacted = dict(
        redact_secrets(create_documents_df(spark, rows), mask="§")
        .select("doc_id", "text")
        .collect()
    )
    for doc_id, text in rows[10:-4] + rows[-1:]:
        secret_offsets = {
            offset
            for span in spans_by_doc[doc_id]
            for offset in range(span.start, span.end)
        }
        masked_text = "".join(
            "§" if offset in secret_offsets else character
            for offset, character in enumerate(text)
        )
        assert redacted[doc_id] == re.sub("§+", "§", masked_text)


LINK_CASES = {
    f"key {RANDOM}": [],
    "user=made.up host=db.example": [],
    f"{RANDOM} pwd=s3!x": [],
    f"see https://example.org/watch and {RANDOM}": [],
    f"{ACCESS} {RANDOM}": ["access", "random"],
    f"{RANDOM}\npostgres://db.example/shop": ["random", "url"],
    "login: made.up\npwd: s3!x\nserver: db.example": ["account", "phrase", "host"],
    "username=made.up password=hunter22": ["account", "assign"],
    f"{ACCESS}{' ' * MAX_PART_DISTANCE}{RANDOM}": ["access", "random"],
    f"{ACCESS}{' ' * (MAX_PART_DISTANCE + 1)}{RANDOM}": ["access"],
    f"{'é' * 333} {RANDOM}{' ' * MAX_PART_DISTANCE}{ACCESS}": ["random", "access"],
    f"{ACCESS}\r\n \r\n{RANDOM}": ["access"],
    f"[one]\n{ACCESS}\n[two]\n{RANDOM}": ["access"],
    "postgres://made.up:s3!x@db.example:5432/shop": [
        "url_user",
        "url_password",
        "url_host",
    ],
    "redis://:s3!x@db.example": ["url_password", "url_host"],
    "mysql://made.up:${PASSWORD}@db.example and ssh://made.up@db.example:22/": [],
    "https://example.org:8080?to=made.up@example.org": [],
    "curl -H 'Authorization: Bearer made.up.token' https://api.example.org/v1": [
        "header",
        "url",
    ],
    "Authorization: Bearer made.up.token": [],
}


def test_low_confidence_spans_require_nearby_complementary_span_in_same_scope(spark):
    spans_by_doc = dict(
        find_secrets(create_documents_df(spark, enumerate(LINK_CASES))).collect()
    )
    assert {
        text: [span.kind for span in spans_by_doc[doc_id]]
        for doc_id, text in enumerate(LINK_CASES)
    } == LINK_CASES


def test_redaction_preserves_rows_and_removes_all_secrets(spark):
    secret = f'é token = "{HEX}" ü {ACCESS}'
    redacted = 'é token = "[REDACTED]" ü [REDACTED]'
    clean_rows = list(enumerate(EDGE_CASE_TEXTS))
    result_df = redact_secrets(
        create_documents_df(
            spark, [*clean_rows, (1, secret), (1, secret), (None, secret)]
        )
    )
    assert_filtered_rows(
        result_df, [*clean_rows, (1, redacted), (1, redacted), (None, redacted)]
    )
    assert find_secrets(result_df).filter("size(spans) > 0").collect() == []


def test_redacts_entire_password_in_connection_string(spark):
    adversarial_text = "://a:" * 50_000 + "://a:" + "b:" * 100_000
    result_df = redact_secrets(
        create_documents_df(
            spark, [(1, f"amqp://made.up:s3@é:x@db.example/shop {adversarial_text}")]
        )
    )
    assert_filtered_rows(
        result_df,
        [(1, f"amqp://[REDACTED]:[REDACTED]@[REDACTED]/shop {adversarial_text}")],
    )


@pytest.mark.parametrize("operator", [find_secrets, redact_secrets])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []

import random
import re
import textwrap
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from pickpost.llm import license_templates as wordings
from pickpost.llm import queries
from pickpost.llm.license_templates import CATEGORIES, Template, standard_templates
from pickpost.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    random_words,
)

FILLER = " ".join(random_words(0, 300)).capitalize() + "."


def bigrams(text: str) -> set:
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def test_document_licenses_query_detects_notices_in_sample_data(spark, larger_tables):
    license_by_phrase = {
        "GNU General": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "MIT License": "MIT",
    }
    license_by_phrase |= {
        "Apache": "Apache-2.0",
        "rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    docs = pq.read_table(f"{larger_tables}/documents.parquet").to_pylist()
    expected = [
        (
            doc["doc_id"],
            sorted(
                license_by_phrase[phrase]
                for phrase in license_by_phrase
                if phrase in doc["text"]
            ),
        )
        for doc in docs
    ]
    licenses_df = queries.document_licenses(spark, larger_tables).select(
        "doc_id", "licenses"
    )
    assert any(license_ids for _, license_ids in expected) and sort_rows(
        licenses_df
    ) == sort_rows(expected)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(0)
    templates = standard_templates()
    texts = []
    for template in templates[:15] * 10 + rng.sample(templates, 250):
        words, edit_rate = (
            re.findall(r"[^\W_]+", template.text.lower()),
            rng.random() / 4,
        )
        edits = [
            rng.choice([[], ["x"], [word, "y"]]) if rng.random() < edit_rate else [word]
            for word in words
        ]
        texts.append(" ".join(sum(edits, [])))
    template_rows = [
        (bigrams(row.text), CATEGORIES.index(row.category), row.license)
        for row in templates
    ]
    name_bigram_sets = [bigrams(row.name) for row in templates]
    expected = []
    for doc_id, doc_bigrams in enumerate(map(bigrams, texts)):
        candidates = [
            row
            for row, name_bigrams in zip(template_rows, name_bigram_sets)
            if 2 * len(doc_bigrams & name_bigrams) >= len(name_bigrams)
        ]
        dice, _, license_id = max(
            (
                2
                * len(doc_bigrams & template_bigrams)
                / (len(doc_bigrams) + len(template_bigrams)),
                *rest,
            )
            for template_bigrams, *rest in candidates
        )
        expected.append(
            (doc_id, license_id, dice) if dice >= threshold else (doc_id, None, None)
        )
    licenses_df = scan_licenses(
        create_documents_df(spark, enumerate(texts)), threshold=threshold
    )
    assert sort_rows(licenses_df.select("doc_id", "license", "dice")) == sort_rows(
        expected
    )


def test_detects_notices_in_paragraphs_lines_and_sentences(spark):
    mit_comment = textwrap.indent(textwrap.fill(wordings.MIT_GRANT, 60), " * ")
    bsd_clauses = re.sub(
        r"\s(\d\.)", r"\n\n\1", f"{wordings.BSD_TERMS} {wordings.BSD_THIRD_CLAUSE}"
    )
    cases = {
        f"/* Copyright 2020 Made Up\n *\n{mit_comment}\n */\n{FILLER}": ["MIT"],
        f"{FILLER}\r\n\r\n{bsd_clauses}\n\n{wordings.BSD_DISCLAIMER}\n\n{FILLER}": [
            "BSD-3-Clause"
        ],
        f"{FILLER} RELEASED under the\nMIT licence! {FILLER}": ["MIT"],
        f"// SPDX-License-Identifier: LGPL-2.1\n{FILLER}": ["LGPL-2.1"],
        f"{FILLER * 900}\nLicensed under CC BY-SA 3.0": ["CC-BY-SA-3.0"],
        "This work is licensed under the\nterms that we agreed on.": [],
        "They lost their license under the new rules, and all rights to the reserved seats.": [],
    }
    licenses_by_doc = dict(
        scan_licenses(create_documents_df(spark, enumerate(cases)))
        .select("doc_id", "licenses")
        .collect()
    )
    assert [licenses_by_doc[doc_id] for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_ties_resolve_to_stricter_license_and_edge_case_rows_match_nothing(spark):
    templates = [
        Template("Z", "permissive", "free to use"),
        Template("A", "restricted", "not for sale"),
    ]
    dual_license_text = "Free to use.\nNot for sale."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, dual_license_text),
        (1, dual_license_text),
        (1, dual_license_text),
    ]
    expected = [(doc_id, "A", 1.0, ["A", "Z"], "restricted") for doc_id in (None, 1, 1)]
    expected += [
        (doc_id, None, None, [], None) for doc_id in range(len(EDGE_CASE_TEXTS))
    ]
    assert sort_rows(
        scan_licenses(create_documents_df(spark, rows), templates)
    ) == sort_rows(expected)


def test_empty_tables(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    assert (
        scan_licenses(create_documents_df(spark, [(1, "All rights reserved")]), [])
        .first()
        .licenses
        == []
    )

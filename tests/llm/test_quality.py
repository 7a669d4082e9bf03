import zlib

import numpy as np
import pyarrow as pa
import pytest

from pickpost.llm import queries
from pickpost.llm.arrays.additive import AdditiveModel
from pickpost.llm.arrays.text_features import FEATURES, extract_text_features
from pickpost.llm.quality import QualityClassifier
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_filtered_rows,
    create_documents_df,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def good(seed: int) -> str:
    return " ".join(random_words(seed, 30 + seed % 50)).capitalize() + "."


def generate_low_quality_text(seed: int) -> str:
    return "### ".join(random_words(seed, 30 + seed % 50))


def create_labels_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), quality=pa.int32())
    )


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


ROWS = [
    (doc_id, good(doc_id) if doc_id % 3 else generate_low_quality_text(doc_id))
    for doc_id in range(150)
]
LABELS = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)]


@pytest.fixture(scope="module")
def classifier(spark):
    return QualityClassifier.fit(
        create_documents_df(spark, ROWS), create_labels_df(spark, LABELS)
    )


def test_quality_scores_query_predicts_held_out_labels(spark, larger_tables):
    scored_df = queries.quality_scores(spark, larger_tables)
    rows = scored_df.join(
        spark.read.parquet(f"{larger_tables}/labels.parquet"), "doc_id", "left"
    ).collect()
    assert len(rows) == spark.read.parquet(f"{larger_tables}/documents.parquet").count()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.quality is not None]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if row.quality == label
                ]
            )
            >= 0.9
        )


def test_features_are_computed_over_full_text():
    text = "Go go go!\nGo go go!\n#12 é."
    features = dict(
        zip(FEATURES, extract_text_features(pa.array(["before", text, None]))[1])
    )
    assert features["log_words"] == pytest.approx(np.log1p(8))
    assert features["digit_share"] == pytest.approx(2 / len(text.encode()))
    assert features["symbol_share"] == pytest.approx(1 / len(text.encode()))
    assert features["repeated_word_share"] == pytest.approx(3 / 8)
    assert features["repeated_trigram_share"] == pytest.approx(1 / 6)
    assert features["repeated_line_share"] == pytest.approx(1 / 3)
    assert features["finished_line_share"] == 1


def test_features_are_independent_of_batching():
    batched_features = extract_text_features(pa.array(EDGE_CASE_TEXTS))
    per_row_features = np.concatenate(
        [
            extract_text_features(pa.array([text], pa.string()))
            for text in EDGE_CASE_TEXTS
        ]
    )
    np.testing.assert_array_equal(batched_features, per_row_features)
    assert not batched_features[:2].any()


def test_learning_an_interaction_requires_pairwise_terms():
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 1] > 0.5) != (features[:, 3] > 0.5)).astype(float)
    main_effects_model, pairwise_model = (
        AdditiveModel.fit(features[:3000], labels[:3000], 60, num_pairs)
        for num_pairs in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        np.mean(
            main_effects_model.probability(features[3000:]).round() == labels[3000:]
        )
        < 0.6
    )
    assert (
        np.mean(pairwise_model.probability(features[3000:]).round() == labels[3000:])
        > 0.95
    )


def test_fit_ignores_held_out_invalid_and_duplicate_labels(spark, classifier):
    flipped_labels = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in LABELS
    ]
    invalid_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (901, 0),
        (901, 1),
        (999, 0),
        *LABELS[:1] * 5,
    ]
    rows = [*ROWS, *ROWS[:20], (901, generate_low_quality_text(1)), (None, good(1))]
    refitted_classifier = QualityClassifier.fit(
        create_documents_df(spark, rows).repartition(5),
        create_labels_df(spark, flipped_labels + invalid_labels),
    )
    for term, expected in zip(
        refitted_classifier.model.terms, classifier.model.terms, strict=True
    ):
        np.testing.assert_array_equal(term.table, expected.table)


def test_sample_rows_limits_training_set_size(spark):
    positive_labels_df = create_labels_df(spark, [(doc_id, 1) for doc_id, _ in ROWS])
    fitted_classifier = QualityClassifier.fit(
        create_documents_df(spark, ROWS), positive_labels_df, sample_rows=9
    )
    assert fitted_classifier.model.intercept == pytest.approx(np.log(10))


def test_filter_keeps_high_quality_rows_unchanged_without_shuffle(spark, classifier):
    high_quality_rows = [
        (None, good(501)),
        (7, good(502)),
        (7, good(502)),
        (8, " ".join(map(good, range(8000)))),
    ]
    filtered_df = classifier.keep_good(
        create_documents_df(
            spark,
            [
                *high_quality_rows,
                (7, generate_low_quality_text(503)),
                (None, generate_low_quality_text(504)),
            ],
        )
    )
    assert_filtered_rows(filtered_df, high_quality_rows)
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_scores_edge_case_texts_and_treats_null_as_empty(spark, classifier):
    scores = dict(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
        .select("doc_id", classifier.score("text"))
        .collect()
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[1]


@pytest.mark.parametrize("rows, given", [([], LABELS), (ROWS[:5], [])])
def test_keeps_all_rows_when_training_set_is_empty(spark, rows, given):
    docs_df = create_documents_df(spark, rows)
    assert_filtered_rows(
        QualityClassifier.fit(docs_df, create_labels_df(spark, given)).keep_good(
            docs_df
        ),
        rows,
    )

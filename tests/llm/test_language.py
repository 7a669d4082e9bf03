import numpy as np
import pyarrow as pa
import pytest

from pickpost.llm import queries
from pickpost.llm.language import PRIOR_PAGES, TextModel, identify_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    table,
    with_conflicting_columns,
)

# The sentences and URLs in this module are synthetic.
ENGLISH = "the quick brown fox jumps over the lazy dog while we watch the weather through the window"
GERMAN = "der schnelle braune fuchs springt über den faulen hund während wir durch das fenster schauen"


def create_labelled_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, lang=pa.string(), text=pa.string())
    )


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    )


@pytest.fixture(scope="module")
def model(spark):
    return TextModel.fit(
        create_labelled_df(
            spark, [("en", ENGLISH), ("de", GERMAN), (None, "x"), ("de", None)]
        )
    )


def identify_languages_by_page(spark, model, rows):
    return {
        row.page_id: row
        for row in identify_languages(create_pages_df(spark, rows), model).collect()
    }


def test_identifies_language_of_held_out_pages_from_text_alone(spark, larger_tables):
    docs_df = spark.read.parquet(f"{larger_tables}/documents.parquet")
    text_only_df = docs_df.selectExpr(
        "doc_id AS page_id", "'' AS url", "text AS html", "lang"
    )
    held_out_df = text_only_df.filter("page_id % 5 = 0")
    predictions_df = identify_languages(
        held_out_df, TextModel.fit(docs_df.filter("doc_id % 5 != 0"))
    )
    assert (
        np.mean(
            [
                row.language == row.lang
                for row in predictions_df.join(held_out_df, "page_id").collect()
            ]
        )
        > 0.97
    )


def test_page_languages_query_labels_every_page(spark, larger_tables):
    rows = queries.page_languages(spark, larger_tables).collect()
    assert len(rows) == spark.read.parquet(f"{larger_tables}/pages.parquet").count()
    assert np.mean([row.language == row.declared_language for row in rows]) > 0.97


def test_falls_back_to_other_signals_when_text_is_uninformative(spark, model):
    rows = [
        (100 + i, f"https://shop.haus.example/{i}", f"<p>{GERMAN}</p>")
        for i in range(20)
    ]
    rows += [
        (200 + i, f"https://en.haus.example/{i}", f"<p>{ENGLISH}</p>") for i in range(8)
    ]
    rows += [
        (300 + i, f"https://news.example/{i}", f"<p>{ENGLISH}</p>") for i in range(30)
    ]
    rows += [
        (1, "HTTP://me@SHOP.haus.example:80/x", "<p>123</p>"),
        (2, "https://en.haus.example", None),
        (3, "https://new.haus.example", ""),
        (4, "https://unseen.at/", ""),
        (5, None, "<HTML dir=ltr LANG='de-AT'>"),
        (6, None, None),
        (
            7,
            "https://shop.haus.example",
            f'<html lang="de"><script>{GERMAN * 9}</script>{ENGLISH}</html>',
        ),
    ]
    predictions = identify_languages_by_page(spark, model, rows)
    assert [predictions[page_id].language for page_id in range(1, 8)] == [
        "de",
        "en",
        "de",
        "de",
        "de",
        "en",
        "en",
    ]
    assert predictions[1][3:] == (None, None, "shop.haus.example")


def test_host_prior_is_smoothed_towards_domain_prior(spark, model):
    rows = [(1, "//a.site.1", ""), *[(2, "//a.site.1", GERMAN * 9)] * 3]
    rows += [(3, "//b.site.1", ENGLISH * 9)] * 2
    corpus_prior = (3 + 1) / (5 + 2)
    domain_prior = (3 + PRIOR_PAGES * corpus_prior) / (5 + PRIOR_PAGES)
    host_prior = (3 + PRIOR_PAGES * domain_prior) / (3 + PRIOR_PAGES)
    assert identify_languages_by_page(spark, model, rows)[
        1
    ].probability == pytest.approx(host_prior)


def test_reliable_lang_tag_overrides_only_ambiguous_text(spark, model):
    rows = [
        (1, None, f"<html lang=de>{ENGLISH} {GERMAN[:75]}"),
        (2, None, f"<html lang=de>{ENGLISH * 2}"),
    ]
    rows += [
        (3, None, f"<html lang=de>{GERMAN}"),
        (4, None, f"<html lang=en>{ENGLISH}"),
    ] * 20
    predictions = identify_languages_by_page(spark, model, rows)
    assert [
        (predictions[page_id].text_language, predictions[page_id].language)
        for page_id in (1, 2)
    ] == [("en", "de"), ("en", "en")]


def test_unreliable_lang_tag_is_downweighted(spark, model):
    rows = [(1, None, "<html lang=en>"), *[(2, None, f"<html lang=en>{GERMAN}")] * 40]
    assert identify_languages_by_page(spark, model, rows)[1].language == "de"


def test_labels_all_edge_case_pages_and_breaks_ties_by_language_order(spark, model):
    assert (
        sort_rows(
            identify_languages(create_pages_df(spark, [(None, None, None)] * 2), model)
        )
        == [(None, "de", 0.5, None, None, None)] * 2
    )
    edge_case_pages = [
        *EDGE_CASE_TEXTS,
        "<script>" * 50_000,
        "<" * 200_000,
        "<!--" * 50_000,
        "1 " * 600_000 + ENGLISH,
    ]
    predictions = identify_languages_by_page(
        spark,
        model,
        [
            (page_id, EDGE_CASE_TEXTS[page_id % 7], html)
            for page_id, html in enumerate(edge_case_pages)
        ],
    )
    assert all(
        0.5 <= predictions[page_id].probability <= 1
        for page_id in range(len(edge_case_pages))
    )
    assert predictions[len(edge_case_pages) - 1].language == "en"


def test_empty_tables(spark, model):
    assert identify_languages_by_page(spark, model, []) == {}
    predictions = identify_languages_by_page(
        spark,
        TextModel.fit(create_labelled_df(spark, [])),
        [(1, "https://a.example", ENGLISH)],
    )
    assert tuple(predictions[1]) == (1, None, None, None, None, "a.example")

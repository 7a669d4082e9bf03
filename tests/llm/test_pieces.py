import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from pickpost.llm import queries
from pickpost.llm.pieces import SCORE_STEP, PieceModel, explode_segmentations
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    random_words,
    table,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(queries.tokenizer_file(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.proto)


def all_segmentations(processor: SentencePieceProcessor, text: str) -> list[list[int]]:
    if not text:
        return [[]]
    prefixes = [
        ([processor.piece_to_id(text[:end])], end) for end in range(1, len(text) + 1)
    ]
    if processor.is_unknown(prefixes[0][0][0]):
        prefixes[0] = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
        ], 1
    known_prefixes = [
        (ids, end) for ids, end in prefixes if not processor.is_unknown(ids[0])
    ]
    return [
        ids + suffix_ids
        for ids, end in known_prefixes
        for suffix_ids in all_segmentations(processor, text[end:])
    ]


@pytest.mark.parametrize("count", [1, 2, 4, 30])
def test_n_best_segmentations_match_brute_force(spark, model, library, count):
    texts = ["the cat sat on", "an an an an an", "unbelievable", "a", "aaaaaaaaaa"]
    texts += ["é𐍈 über\n12", "a    b", "7"]
    segmentations = explode_segmentations(
        model.encode(create_documents_df(spark, enumerate(texts)), count)
    ).collect()
    for doc_id, text in enumerate(texts):
        paths = all_segmentations(library, library.normalize(text))
        reference_scores = {
            tuple(ids): model.trie.scores[ids].sum() * SCORE_STEP for ids in paths
        }
        doc_rows = sorted(
            (row for row in segmentations if row.doc_id == doc_id),
            key=lambda row: row.rank,
        )
        assert [row.score for row in doc_rows] == sorted(
            reference_scores.values(), reverse=True
        )[:count]
        assert [row.score for row in doc_rows] == [
            reference_scores[tuple(row.ids)] for row in doc_rows
        ]
        assert len({tuple(row.ids) for row in doc_rows}) == len(doc_rows)


def test_all_segmentations_of_edge_case_texts_round_trip(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, " lead", "▁ own▁marks", "<s> <0x41> <unk>"]
    texts += ["a" * 20_000, " ".join(random_words(1, 150_000))]
    rows = [*enumerate(texts), (None, "x"), (3, "x")]
    encoded_df = model.encode(create_documents_df(spark, rows))
    assert sort_rows(encoded_df.select("doc_id", "lossless")) == sort_rows(
        (doc_id, True) for doc_id, _ in rows
    )
    for row in (
        explode_segmentations(encoded_df)
        .withColumn("text", model.decode("ids"))
        .collect()
    ):
        assert row.text == (dict(rows)[row.doc_id] or "")
        assert library.decode(row.ids) == row.text or not row.ids
    assert sort_rows(encoded_df.filter("doc_id < 2")) == [
        (0, [], 0, [], True),
        (1, [], 0, [], True),
    ]


def test_tie_breaking_is_independent_of_partitioning(spark, model):
    docs_df = create_documents_df(
        spark, enumerate(["so so so so", "aaaaaaa so", "so aaaaaaa aaaaaaa", None])
    )
    assert sort_rows(model.encode(docs_df.coalesce(1))) == sort_rows(
        model.encode(docs_df.repartition(4))
    )


def test_invalid_ids_decode_to_replacement_characters(spark, model, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_sequences = [
        None,
        [],
        [1, word_id, 2],
        [word_id, None, -1, 0, 10**6],
        [lead_byte_id, word_id],
    ]
    ids_df = table(
        spark, list(enumerate(id_sequences)), at=pa.int32(), ids=pa.list_(pa.int32())
    )
    decoded = [text for _, text in sort_rows(ids_df.select("at", model.decode("ids")))]
    assert decoded == ["", "", "the", "the" + "\ufffd" * 4, "\ufffd the"]


def test_piece_segmentations_query_is_lossless_and_never_scores_below_sentencepiece(
    spark, model, library, sample_tables
):
    docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    rows = (
        queries.piece_segmentations(spark, sample_tables)
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(rows) == docs_df.count()
    assert all(row.lossless and library.decode(row.ids) == row.text for row in rows)
    assert all(
        row.score >= model.trie.scores[library.encode(row.text)].sum() * SCORE_STEP
        for row in rows
    )


def test_empty_table_returns_no_rows(spark, model):
    assert (
        explode_segmentations(model.encode(create_documents_df(spark, [])))
        .select(model.decode("ids"))
        .collect()
        == []
    )

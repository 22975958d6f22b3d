"""Tests for n-best segmentation using exhaustive enumeration, SentencePiece and encode/decode round trips."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from staypower.llm import queries
from staypower.llm.fragments import read_vocabulary_file
from staypower.llm.lattice import Vocabulary
from staypower.llm.segmentation import decode, encode_nbest, segment
from staypower.sources.tables import create_local_df
from tests.llm.corpus import sort_rows, create_documents_df, make_edge_case_rows

# Protobuf fields that override a serialized model's settings when appended: unigram model type and whitespace trimming.
AS_UNIGRAM = b"\x12\x02\x18\x01"
TRIMMING_BLANKS = b"\x1a\x02\x20\x01"


@cache
def models():
    model_proto = read_vocabulary_file(queries.PIECE_MODEL)
    return Vocabulary(model_proto), SentencePieceProcessor(
        model_proto=model_proto + AS_UNIGRAM
    )


def get_nbest_segmentations(text, n):
    return [
        (score, ids.tolist())
        for _, _, score, ids in segment([text.encode()], models()[0], n, {})
    ]


def score_all_segmentations(text):
    """Return the score of every segmentation. Out-of-vocabulary characters fall back to byte tokens, which score 0."""
    processor = models()[1]
    if not text:
        return [0.0]
    prefix_ids = {
        end: processor.piece_to_id(text[:end].replace(" ", "▁"))
        for end in range(1, len(text) + 1)
    }
    prefix_scores = {1: 0.0} | {
        end: processor.get_score(piece_id)
        for end, piece_id in prefix_ids.items()
        if piece_id != processor.unk_id()
    }
    return [
        score + suffix_score
        for end, score in prefix_scores.items()
        for suffix_score in score_all_segmentations(text[end:])
    ]


@settings(deadline=None, database=None)
@given(st.text("the ar.\né🦩", min_size=1, max_size=11), st.integers(1, 12))
def test_nbest_matches_exhaustive_enumeration(text, n):
    actual = get_nbest_segmentations(text, n)
    processor = models()[1]
    assert [score for score, _ in actual] == sorted(
        score_all_segmentations(f" {text}"), reverse=True
    )[:n]
    assert len({tuple(ids) for _, ids in actual}) == len(actual)
    assert all(
        processor.decode(ids) == text and sum(map(processor.get_score, ids)) == score
        for score, ids in actual
    )


def test_nbest_matches_sentencepiece_unigram_model():
    text = "Segmentation of international documents, with unbelievably long words"
    assert [ids for _, ids in get_nbest_segmentations(text, 8)] == models()[
        1
    ].nbest_encode_as_ids(text, 8)


def test_segments_long_input_with_tied_scores_in_linear_time():
    assert len(get_nbest_segmentations("a" * 50_001, 3)) == 3


def test_rejects_model_with_lossy_normalization():
    with pytest.raises(ValueError, match="decoded exactly"):
        Vocabulary(read_vocabulary_file(queries.PIECE_MODEL) + TRIMMING_BLANKS)


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_every_segmentation_decodes_to_original_text(spark, rows):
    encoded_df = encode_nbest(create_documents_df(spark, rows), queries.PIECE_MODEL)
    decoded_df = encoded_df.select("doc_id", "rank", decode("ids", queries.PIECE_MODEL))
    expected = [
        (doc_id, rank + 1, text or "")
        for doc_id, text in rows
        for rank in range(len(get_nbest_segmentations(text or "", 3)))
    ]
    assert sort_rows(decoded_df.collect()) == sort_rows(expected)


def test_decode_skips_control_and_invalid_token_ids(spark):
    ids_df = create_local_df(
        spark,
        [
            (None,),
            ([],),
            ([1, *get_nbest_segmentations("fine", 1)[0][1], None, -5, 99_999, 2],),
        ],
        "ids array<int>",
    )
    assert [
        row[0] for row in ids_df.select(decode("ids", queries.PIECE_MODEL)).collect()
    ] == [None, "", "fine"]


def test_sample_corpus_round_trips(spark, small_dir):
    encoded_pdf = (
        queries.best_segmentations(spark, small_dir).toPandas().sort_values("rank")
    )
    assert encoded_pdf.round_trip.all() and encoded_pdf.doc_id.nunique() == 200
    assert encoded_pdf.groupby("doc_id").score.is_monotonic_decreasing.all()

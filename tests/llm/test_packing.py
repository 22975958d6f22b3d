"""Tests for tokenization and sequence packing: each token is packed exactly once, with little padding."""

import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staypower.llm import queries
from staypower.llm.fragments import TOKEN_ID_DTYPE, read_vocabulary_file
from staypower.llm.packing import (
    Piece,
    choose_fill_level,
    pack_documents,
    pack_online,
    explode_pieces,
)
from staypower.llm.tokenizing import Encoder
from tests.llm.corpus import sort_rows, create_documents_df, make_edge_case_rows, prose
from tests.support import read_pandas

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\r\x0b\x1c\xa0\x85.,!'aAsİΣ1é", "́", "̸", "<|endoftext|>", "'ll"]
)


@cache
def encoders(name):
    definition = read_vocabulary_file(name)
    return Encoder(definition), Tokenizer.from_buffer(definition)


def encode_with_eos(text):
    return [
        *encoders(queries.PACKING_TOKENIZER)[1]
        .encode(text or "", add_special_tokens=False)
        .ids,
        1,
    ]


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=2), max_size=25).map("".join),
        max_size=3,
    )
)
def test_cached_encoder_matches_reference_tokenizer(name, texts):
    encoder, reference = encoders(name)
    actual = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in actual] == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), min_size=9, max_size=9), st.integers(1, 10))
def test_choose_fill_level_minimizes_sum_of_squares(open_counts, size):
    counts = np.array([0, *open_counts, 0])

    def sum_of_squares_after(level):
        return (
            (counts - np.eye(11)[level] + np.eye(11)[level + size])[1:-1] ** 2
        ).sum()

    levels = [level for level in range(10 - size, -1, -1) if counts[level] or not level]
    assert choose_fill_level(counts, size) == min(levels, key=sum_of_squares_after)


def test_packing_limits_padding_and_document_splits():
    sizes = (
        np.random.default_rng(0).lognormal(6.3, 0.8, 4_096).astype(int).clip(1, 2_048)
    )
    sequences = list(
        pack_online(
            (
                Piece(doc_id, size, 0, np.zeros(size))
                for doc_id, size in enumerate(sizes)
            ),
            2_048,
        )
    )
    assert sizes.sum() / (2_048 * len(sequences)) > 0.998
    assert sum(map(len, sequences)) < 1.1 * len(sizes)


def test_packs_each_edge_case_token_once_regardless_of_partitioning(spark):
    rows = make_edge_case_rows() + [
        (seed, prose(seed, seed % 30)) for seed in range(100, 300)
    ]
    docs_df = create_documents_df(spark, rows)
    packed_df, repacked_df = (
        pack_documents(df, queries.PACKING_TOKENIZER, 1, 64, 50)
        for df in (docs_df, docs_df.repartition(7))
    )
    assert sort_rows(packed_df.collect()) == sort_rows(repacked_df.collect())

    actual = [
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in explode_pieces(packed_df).collect()
        for position, token in enumerate(
            np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist(), piece.start
        )
    ]
    encoded = [(doc_id, encode_with_eos(text)) for doc_id, text in rows]
    assert sort_rows(actual) == sort_rows(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), queries.PACKING_TOKENIZER, 1
        ).collect()
        == []
    )


def test_sample_corpus_pieces_match_reference_tokenization(spark, small_dir):
    texts = read_pandas(small_dir, "documents").set_index("doc_id").text
    token_ids_by_doc = texts.map(
        lambda text: np.array(encode_with_eos(text), TOKEN_ID_DTYPE)
    )
    sequence_lengths = defaultdict(int)
    for piece in queries.packed_pieces(spark, small_dir).orderBy("offset").collect():
        ids = token_ids_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.offset) == (
            len(ids),
            sequence_lengths[piece.sequence_id],
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 2_048 and sum(
        sequence_lengths.values()
    ) == token_ids_by_doc.map(len).sum() > 0.98 * 2_048 * len(sequence_lengths)

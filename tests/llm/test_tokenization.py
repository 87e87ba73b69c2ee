"""Test that encoding and decoding match the sentencepiece library."""

from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from meterlake.llm import queries
from meterlake.llm.piece_model import PieceModel
from meterlake.llm.tokenization import Tokenizer, decode_documents, encode_documents
from tests.llm.brute_force import sha256
from tests.llm.corpus import read_shared_rows
from tests.support import assert_same_rows, get_data_dir, make_df, collect_sorted_rows

thorough_settings = settings(max_examples=500, deadline=None, database=None)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=queries.tokenizer_path(), add_eos=True)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer(PieceModel.read(queries.tokenizer_path()))


@thorough_settings
@given(st.text() | st.text(" ▁\n\taethn.-=é梦", max_size=200))
def test_encode_matches_sentencepiece_on_arbitrary_text(tokenizer, library, text):
    assert tokenizer.encode(text).tolist() == library.encode(text)


def test_encode_matches_sentencepiece_on_concatenated_vocabulary(tokenizer, library):
    pieces = (
        np.random.default_rng(4)
        .permutation(np.array(tokenizer.model.pieces, object))
        .tolist()
    )
    for text in (
        "".join(pieces),
        "".join(piece.strip() for piece in pieces),
        "".join(piece * 3 for piece in pieces),
    ):
        assert tokenizer.encode(text).tolist() == library.encode(text)


def test_encode_matches_sentencepiece_on_space_runs_with_tied_merges(
    tokenizer, library
):
    for prefix, n_spaces, suffix in product(("", "x"), range(70), ("", "the", "€")):
        text = prefix + " " * n_spaces + suffix
        assert tokenizer.encode(text).tolist() == library.encode(text)


@thorough_settings
@given(
    st.lists(
        st.integers(0, 31_999)
        | st.integers(0, 280)
        | st.sampled_from([1, 2, 35, 229, 133, 175, 28_705])
    )
)
def test_decode_matches_sentencepiece_on_arbitrary_ids(tokenizer, library, ids):
    assert tokenizer.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_round_trip_matches_sentencepiece_on_shared_corpus(spark, library):
    encoded = [
        (n, library.encode(text))
        for n, text in read_shared_rows("sf0.001", "documents", "doc_id", "text")
    ]
    expected = [
        (n, len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids)))
        for n, ids in encoded
    ]
    assert_same_rows(
        collect_sorted_rows(queries.piece_round_trip(spark, get_data_dir("sf0.001"))),
        expected,
    )


def test_edge_cases_round_trip(odd_docs, odd_rows, library):
    encoded_df = encode_documents(odd_docs, queries.tokenizer_path())
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in odd_rows]
    assert_same_rows(
        collect_sorted_rows(encoded_df),
        [(doc_id, ids, len(ids)) for doc_id, ids in expected],
    )
    decoded_df = decode_documents(encoded_df, queries.tokenizer_path())
    assert_same_rows(
        collect_sorted_rows(decoded_df),
        [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in odd_rows],
    )


def test_decode_skips_null_ids_and_rejects_out_of_range_ids(spark, tokenizer):
    encoded_df = make_df(spark, doc_id=[1, 2], ids=[None, [None, 264]])
    assert collect_sorted_rows(
        decode_documents(encoded_df, queries.tokenizer_path())
    ) == [(1, ""), (2, "a")]
    with pytest.raises(ValueError, match="between 0 and 31999"):
        tokenizer.decode(np.array([32_000]))


def test_rejects_non_bpe_model(tmp_path):
    # A later protobuf field overrides an earlier one, so appending these bytes sets the model type to unigram.
    (tmp_path / "model").write_bytes(
        Path(queries.tokenizer_path()).read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="not a merge"):
        PieceModel.read(tmp_path / "model")

"""Tests for streaming Viterbi tokenization: SentencePiece parity and lossless round trips."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.builders import collect_sorted_rows
from tests.llm.samples import make_df, prose, with_conflicting_columns
from voltape.llm.jobs import tokenized_documents
from voltape.llm.tokenizing import DEFAULT_MODEL, Vocabulary, decode, encode
from voltape.llm.viterbi import StreamingViterbi

# Synthetic scores. Their sums are exact in floating point, and some of them tie.
UNIGRAM_SCORES = {
    "▁": -2,
    "a": -3,
    "b": -3,
    "c": -4,
    "aa": -5,
    "ab": -4.5,
    "bc": -5,
    "▁a": -4,
}
UNIGRAM_SCORES |= {"abc": -8.25, "cab": -6, "aaab": -7, "▁cabca": -9}
USER_DEFINED = ["<tag>", "<tag>>", "\n\n", "▁(x)"]
EDGE_CASE_TEXTS = st.lists(
    st.one_of(
        st.sampled_from(
            [" ", " " * 17, "\n", "the", "ing", "a", "-", "--", "</s>", "é", "梦", "😀"]
        ),
        st.text(st.characters(exclude_characters="▁", codec="utf-8"), max_size=4),
    ),
    max_size=30,
).map("".join)
TAGGED_TEXTS = st.lists(
    st.sampled_from(["<tag>", "<tag", ">", "\n", " ", "(x)", "a", "bc", "the"]),
    max_size=30,
).map("".join)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return vocabulary.new_encoder()


def make_unigram_model() -> ModelProto:
    model = ModelProto()
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in UNIGRAM_SCORES.items():
        model.pieces.add(piece=piece, score=score)
    return model


@settings(max_examples=500, deadline=None)
@given(text=EDGE_CASE_TEXTS)
def test_bpe_ids_match_sentencepiece(library, vocabulary, encoder, text):
    ids = vocabulary.encode(text, encoder)
    assert ids.tolist() == library.encode(text)
    assert vocabulary.decode(pa.array([ids])).to_pylist() == [text]


@settings(max_examples=300, deadline=None)
@given(text=st.text("abc xé", max_size=40))
def test_unigram_ids_match_sentencepiece(text):
    serialized = make_unigram_model().SerializeToString()
    vocabulary = Vocabulary(serialized)
    ids = vocabulary.encode(text, vocabulary.new_encoder())
    assert ids.tolist() == SentencePieceProcessor(model_proto=serialized).encode(text)


def test_pieces_are_emitted_incrementally():
    consumed, lags = [], []

    def stream_characters():
        for character in "abcdefghij":
            consumed.append(character)
            yield character

    def piece_to_ids(piece):
        lags.append(len(consumed) - consumed.index(piece[-1]) - 1)
        return [len(piece)]

    scores = dict.fromkeys(["ab", "cde", "fg", "hij"], -1.0)
    assert StreamingViterbi(scores, False, piece_to_ids).encode(
        stream_characters()
    ).tolist() == [2, 3, 2, 3]
    assert max(lags) == 0


def test_step_cache_eviction_does_not_change_ids(library, vocabulary):
    text = prose(1, 500, "cc") + "a" * 5_000 + " " * 5_000
    small_cache_encoder = StreamingViterbi(
        vocabulary.scores, True, vocabulary.ids_of, max_steps=7
    )
    assert small_cache_encoder.encode(
        vocabulary.normalize(text)
    ).tolist() == library.encode(text)


def test_edge_case_rows_round_trip(spark, vocabulary):
    texts = [
        None,
        "",
        " ",
        " a ▁ b ",
        "</s><s>",
        "\x00\r\n",
        prose(2, 400_000),
        "same",
        "same",
    ]
    docs = make_df(
        spark, [(None, "no id"), (1, "twice"), (1, "twice"), *enumerate(texts, 2)]
    )
    encoded_df = encode(with_conflicting_columns(docs), vocabulary)
    assert collect_sorted_rows(decode(encoded_df, vocabulary)) == collect_sorted_rows(
        docs, "doc_id", "text"
    )
    assert (
        collect_sorted_rows(
            encoded_df.filter("NOT round_trip OR array_contains(token_ids, 2)"),
            "doc_id",
        )
        == []
    )
    no_tokens_df = encoded_df.filter("n_tokens = 0")
    assert collect_sorted_rows(no_tokens_df, "doc_id", "token_ids") == [
        (2, None),
        (3, []),
    ]
    assert decode(encode(make_df(spark, []), vocabulary), vocabulary).isEmpty()


def test_decode_skips_control_ids_and_replaces_invalid_tokens(library, vocabulary):
    [word_id], invalid_byte_id = library.encode("word"), library.piece_to_id("<0xFF>")
    ids = pa.array(
        [[1, word_id, 2], [word_id, -5, None], [invalid_byte_id], None],
        pa.list_(pa.int32()),
    )
    assert vocabulary.decode(ids).to_pylist() == ["word", "word ⁇  ⁇ ", "\ufffd", None]


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_user_defined_piece_ids_match_sentencepiece(library, kind):
    bpe = ModelProto.FromString(library.serialized_model_proto())
    model = bpe if kind == "bpe" else make_unigram_model()
    for piece in USER_DEFINED:
        model.pieces.add(piece=piece, type=ModelProto.SentencePiece.USER_DEFINED)
    vocabulary = Vocabulary(model.SerializeToString())
    encoder = vocabulary.new_encoder()
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())

    @settings(max_examples=300, deadline=None)
    @given(text=TAGGED_TEXTS)
    def assert_matches_reference(text):
        ids = vocabulary.encode(text, encoder)
        assert vocabulary.decode(pa.array([ids])).to_pylist() == [
            reference.decode(ids.tolist())
        ]
        paths = ids.tolist(), reference.encode(text)
        if kind == "unigram" and "\n\n\n" in text:
            # The unpaired newline is <unk> and scores the same before or after the "\n\n" piece.
            paths = [[n for n in path if n != reference.unk_id()] for path in paths]
        assert paths[0] == paths[1]

    assert_matches_reference()


def test_rejects_model_with_whitespace_as_suffix():
    model = make_unigram_model()
    model.trainer_spec.treat_whitespace_as_suffix = True
    with pytest.raises(ValueError, match="ends of pieces"):
        Vocabulary(model.SerializeToString())


def test_corpus_token_ids_match_sentencepiece(spark, corpus_dir, library):
    docs = pq.read_table(corpus_dir / "documents.parquet").sort_by("doc_id")
    actual = tokenized_documents(spark, str(corpus_dir)).toArrow().sort_by("doc_id")
    expected = [
        None if text is None else library.encode(text)
        for text in docs["text"].to_pylist()
    ]
    assert actual["token_ids"].to_pylist() == expected
    assert all(actual["round_trip"].to_pylist())

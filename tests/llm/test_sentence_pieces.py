"""Test the NumPy tokenizer implementation against the SentencePiece library."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from pairloom.llm import jobs
from pairloom.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows, load


@pytest.fixture(scope="module")
def merge_model():
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)
    return PieceModel(path), SentencePieceProcessor(model_file=path)


def build_unigram_model(reference, path, byte_fallback):
    """Build a unigram model with synthetic scores from the BPE model's first pieces and some single characters."""
    model = sentencepiece_model_pb2.ModelProto.FromString(
        reference.serialized_model_proto()
    )
    rng = random.Random(0)
    selected_pieces = [
        entry
        for i, entry in enumerate(model.pieces)
        if i < 3000 or entry.piece in list("▁abcdefghiklmnorstu")
    ]
    del model.pieces[:]
    model.pieces.extend(
        entry for entry in selected_pieces if byte_fallback or entry.type != entry.BYTE
    )
    for entry in model.pieces:
        entry.score = -rng.randrange(8, 64) / 4 if entry.type == entry.NORMAL else 0
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model.trainer_spec.UNIGRAM,
        byte_fallback,
    )
    model.normalizer_spec.remove_extra_whitespaces = not byte_fallback
    path.write_bytes(model.SerializeToString())
    return PieceModel(str(path)), SentencePieceProcessor(model_file=str(path))


def assert_matches_reference(model, reference, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    expected = [reference.encode(text or "") for text in texts]
    assert ids.to_lists().to_pylist() == expected
    assert model.decode(ids).to_pylist() == [
        reference.decode(row) or "" for row in expected
    ]


def test_bpe_model_matches_sentencepiece(merge_model):
    model, reference = merge_model
    pieces = [reference.id_to_piece(piece_id) for piece_id in range(259, 32_000)]
    rng = random.Random(0)
    concatenated_pieces = ["".join(rng.choices(pieces, k=4)) for _ in range(5000)]
    char_runs = [
        char * count + suffix
        for char in " a-="
        for count in range(50)
        for suffix in ("", "x")
    ]
    assert_matches_reference(
        model,
        reference,
        [
            *EDGE_CASE_TEXTS,
            *concatenated_pieces,
            *char_runs,
            "a" * 200_001,
            generate_text(0, 500).replace(" ", ""),
        ],
    )


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text() | st.text("the rin\n▁")))
def test_encoding_matches_sentencepiece_for_arbitrary_text(merge_model, texts):
    assert_matches_reference(*merge_model, texts)


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_model_matches_sentencepiece(merge_model, tmp_path, byte_fallback):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 30) for seed in range(100)),
        "there" * 300,
    ]
    assert_matches_reference(
        *build_unigram_model(merge_model[1], tmp_path / "unigram.model", byte_fallback),
        texts,
    )


def test_encode_decode_round_trip(spark, merge_model):
    model, reference = merge_model
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 300_000)]
    encoded_df = encode_pieces(make_documents_df(spark, texts), model)
    expected = [reference.encode(text or "") for text in texts]
    assert_same_rows(encoded_df, [(i, ids, len(ids)) for i, ids in enumerate(expected)])
    assert_same_rows(
        decode_pieces(encoded_df, model),
        [(i, (text or "").replace("▁", " ")) for i, text in enumerate(texts)],
    )
    assert encode_pieces(make_documents_df(spark, []), model).count() == 0


def test_decodes_null_out_of_range_and_truncated_ids(spark, merge_model):
    model, reference = merge_model
    truncated_ids = [1, *reference.encode("a😀🫠")[:-1], 2]
    ids_df = spark.createDataFrame(
        [(1, None), (2, [None, -5, 10**6]), (3, truncated_ids)],
        "doc_id int, ids array<int>",
    )
    expected = [
        (1, ""),
        (2, reference.decode([0, 0, 0])),
        (3, reference.decode(truncated_ids)),
    ]
    assert_same_rows(decode_pieces(ids_df, model), expected)


def test_sentencepiece_job_encodes_all_documents(spark, tiny_dir, merge_model):
    encoded = (
        (row["doc_id"], merge_model[1].encode(row["text"] or ""))
        for row in load(tiny_dir, "documents")
    )
    assert_same_rows(
        jobs.encode_sentence_pieces(spark, tiny_dir),
        [(doc_id, ids, len(ids), True) for doc_id, ids in encoded],
    )

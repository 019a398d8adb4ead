"""Tests for n-best segmentation against brute force and SentencePiece, and for encode/decode round trips."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_ordered, generate_text
from trendloom.llm.piece_lattice import PieceModel
from trendloom.llm.pieces import (
    DEFAULT_MODEL_FILE,
    all_segmentations,
    load_piece_model,
    with_decoded,
    with_pieces,
)
from trendloom.llm.queries import document_pieces

# Later protobuf fields override earlier ones. Append these to a model to select unigram or remove extra whitespace.
AS_UNIGRAM = b"\x12\x02\x18\x01"
SQUEEZING_SPACES = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)


@pytest.fixture(scope="module")
def model(spark, model_file) -> PieceModel:
    return load_piece_model(spark, model_file.as_uri())


def collect_segmentations(
    spark, model: PieceModel, texts: list, n_best: int
) -> list[list]:
    return collect_ordered(
        with_pieces(documents(spark, texts), model, n_best).withColumn(
            "all", all_segmentations()
        ),
        "all",
    )


def enumerate_paths(
    text: str, model: PieceModel, vocab: dict[bytes, int]
) -> list[tuple[float, list[int]]]:
    if not text:
        return [(0.0, [])]
    matches = [
        (size, vocab[text[:size].encode()])
        for size in range(1, len(text) + 1)
        if text[:size].encode() in vocab
    ]
    edges = [(size, model.scores[piece_id], [piece_id]) for size, piece_id in matches]
    if text[0].encode() not in vocab:
        edges.append(
            (
                1,
                model.scores[model.unknown_id],
                model.byte_ids[list(text[0].encode())].tolist(),
            )
        )
    suffix_paths = {
        size: enumerate_paths(text[size:], model, vocab) for size, _, _ in edges
    }
    return [
        (edge_score + score, ids + rest)
        for size, edge_score, ids in edges
        for score, rest in suffix_paths[size]
    ]


def test_n_best_matches_brute_force(spark, model):
    texts = [
        "a",
        "the theme",
        "to to to to",
        "un  deux\n",
        "aaaaaaaaa",
        "\U000f0000 é😀x",
        " ",
        "in a b in",
    ]
    vocab = {
        surface: i
        for i, surface in enumerate(model.surfaces.to_pylist())
        if i > model.byte_ids.max()
    }
    for text, actual in zip(
        texts, collect_segmentations(spark, model, texts, 12), strict=True
    ):
        paths = {
            tuple(ids): score
            for score, ids in enumerate_paths(f" {text}", model, vocab)
        }
        assert [row.score for row in actual] == pytest.approx(
            sorted(paths.values(), reverse=True)[:12]
        )
        assert [row.score for row in actual] == pytest.approx(
            [paths[tuple(row.piece_ids)] for row in actual]
        )
        assert len({tuple(row.piece_ids) for row in actual}) == len(actual)


def test_n_best_scores_match_sentencepiece_given_same_piece_scores(spark, model_file):
    processor = SentencePieceProcessor(model_proto=model_file.read_bytes() + AS_UNIGRAM)
    model = PieceModel(model_file.read_bytes())
    model.scores[:] = processor.get_score(list(range(processor.vocab_size())))
    texts = [generate_text(seed, 40) for seed in range(20)]
    for text, actual in zip(
        texts, collect_segmentations(spark, model, texts, 8), strict=True
    ):
        expected = processor.nbest_encode(text, nbest_size=8)
        assert [row.score for row in actual] == [
            model.scores[ids].sum() for ids in expected
        ]


def test_segmentations_round_trip_through_both_decoders(spark, model, model_file):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ",
        "<s> <0x41> <unk>",
        "日本語のテキスト\r\n",
        generate_text("long", 5000),
    ]
    paths_df = with_pieces(documents(spark, texts), model, 3).select(
        "doc_id", "text", F.inline(all_segmentations())
    )
    processor = SentencePieceProcessor(model_file=str(model_file))
    for row in with_decoded(paths_df, model).collect():
        assert row.decoded == processor.decode(row.piece_ids) == (row.text or "")


def test_common_word_ids_match_bpe_encoding(spark, model, model_file):
    text = "The people of the world have different opinions about language models."
    ((best,),) = collect_segmentations(spark, model, [text], 1)
    assert best.piece_ids == SentencePieceProcessor(str(model_file)).encode(text)


def test_applies_model_whitespace_normalisation(spark, model_file):
    model = PieceModel(model_file.read_bytes() + SQUEEZING_SPACES)
    encoded_df = with_pieces(documents(spark, ["  a   b ", " "]), model)
    assert collect_ordered(with_decoded(encoded_df, model), "decoded") == ["a b", ""]


def test_decodes_null_special_and_invalid_ids(spark, model):
    ids = [None, [], [1, 272, 2], [None, -1, 32_000], [model.byte_ids[0xC3].item()]]
    df = spark.createDataFrame(list(enumerate(ids)), "id long, piece_ids array<long>")
    assert collect_ordered(with_decoded(df, model), "decoded") == [
        "",
        "",
        "the",
        "⁇  ⁇  ⁇ ",
        "\ufffd",
    ]


def test_recorded_documents_round_trip(spark, recorded_dir):
    assert set(collect_ordered(document_pieces(spark, recorded_dir), "round_trip")) == {
        True
    }

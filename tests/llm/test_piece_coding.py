"""Tests for lattice tokenization against SentencePiece and brute force, and for lossless round trips."""

import os
import random
from collections.abc import Iterator

import pytest
import sentencepiece

from pentaframe.llm.piece_coding import decode_pieces, encode_pieces
from pentaframe.llm.piece_lattice import MAX_FOLD_CHARACTERS, segment_words
from pentaframe.llm.piece_model import DEFAULT_MODEL_FILE, PieceModel
from pentaframe.llm.reports import document_tokens
from pentaframe.llm.steps import limit_arrow_batch_size
from tests.llm.corpora import documents, generate_text, read_column
from tests.support import create_dataframe, collect_sorted_rows


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )


def test_token_ids_match_sentencepiece(spark, corpus_dir, processor):
    expected = {
        doc_id: processor.encode(text or "")
        for doc_id, text in read_column(corpus_dir).items()
    }
    rows = collect_sorted_rows(document_tokens(spark, corpus_dir))
    assert rows == [
        (doc_id, len(ids), ids, True) for doc_id, ids in sorted(expected.items())
    ]


@pytest.mark.parametrize("frequent_bytes", [0, 4000])
def test_join_path_matches_sentencepiece_on_concatenated_pieces_and_runs(
    spark, piece_model, processor, frequent_bytes
):
    rng = random.Random(frequent_bytes)
    pieces = [*piece_model.pieces, "\n", "\U0001f9ec"]
    texts = ["".join(rng.choices(pieces, k=30)) for _ in range(150)]
    texts += [f"a{char * length}b" for char in " -=.a\n" for length in range(1, 40)]
    encoded_df = encode_pieces(
        documents(spark, dict(enumerate(texts))), piece_model, frequent_bytes
    )
    assert collect_sorted_rows(encoded_df, "doc_id", "token_ids") == list(
        enumerate(processor.encode(texts))
    )


def test_words_exceeding_fold_limit_match_sentencepiece(spark, piece_model, processor):
    rng = random.Random(0)
    texts = [
        f"a{pattern * count}b"
        for pattern in [*" -=.*_#a", "th", "éa"]
        for count in (127, 128, 129, 300, 1001)
    ]
    texts += [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("ACGT", "etaoin", " -", "оеаинт")
    ]
    encoded_df = encode_pieces(documents(spark, dict(enumerate(texts))), piece_model)
    assert collect_sorted_rows(encoded_df, "doc_id", "token_ids") == list(
        enumerate(processor.encode(texts))
    )


def test_long_and_edge_case_texts_round_trip(spark, piece_model):
    corpus = dict(
        enumerate(
            [
                "",
                " ",
                "  a ",
                "▁a ▁",
                "\0<s></s><0x41>",
                "éa" * 300_000,
                generate_text(200_000, 1),
            ]
        )
    )
    encoded_df = encode_pieces(documents(spark, corpus), piece_model)
    assert (
        dict(
            collect_sorted_rows(
                decode_pieces(encoded_df.filter("round_trip"), piece_model)
            )
        )
        == corpus
    )


@pytest.mark.parametrize("fold_characters", [0, MAX_FOLD_CHARACTERS])
def test_unigram_model_selects_highest_scoring_segmentation(spark, fold_characters):
    rng = random.Random(0)
    pieces = ["a", "b", "ab", "ba", "aa", "aab", "bab", "abab"]
    model = PieceModel(
        {piece: (300 + i, -rng.uniform(1, 4)) for i, piece in enumerate(pieces)},
        3,
        is_bpe=False,
    )

    def iter_segmentation_scores(word: str) -> Iterator[float]:
        if not word:
            yield 0
        for piece in filter(word.startswith, pieces):
            yield from (
                model.pieces[piece][1] + suffix_score
                for suffix_score in iter_segmentation_scores(word[len(piece) :])
            )

    words = {"".join(rng.choices("ab", k=rng.randint(1, 11))) for _ in range(200)}
    words_df = create_dataframe(
        spark, "word string", [(word,) for word in [*words, "aéb"]]
    )
    ids_by_word = dict(segment_words(words_df, model, fold_characters).collect())
    assert ids_by_word.pop("aéb") == [300, 3 + 0xC3, 3 + 0xA9, 301]
    for word, ids in ids_by_word.items():
        segmentation = [pieces[token_id - 300] for token_id in ids]
        assert "".join(segmentation) == word
        assert sum(model.pieces[piece][1] for piece in segmentation) == pytest.approx(
            max(iter_segmentation_scores(word))
        )


def test_decoding_skips_special_and_invalid_token_ids(spark, piece_model):
    hello_id = piece_model.pieces[" Hello"][0]
    lead_byte_id = piece_model.first_byte_id + 0xC3
    rows = [
        (1, [1, hello_id, None, -5, 10**6, hello_id, 2]),
        (2, None),
        (3, [lead_byte_id]),
    ]
    decoded_df = decode_pieces(
        create_dataframe(spark, "doc_id bigint, token_ids array<int>", rows),
        piece_model,
    )
    assert collect_sorted_rows(decoded_df) == [(1, "Hello Hello"), (2, ""), (3, "�")]


def test_arrow_batch_limit_does_not_override_user_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    limit_arrow_batch_size(session)
    assert session.conf.get(config_key) == str(8 * 2**20)
    session.conf.set(config_key, "1000")
    limit_arrow_batch_size(session)
    assert session.conf.get(config_key) == "1000"

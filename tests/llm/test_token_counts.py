from __future__ import annotations

import os
import random
import struct

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from costloom.llm.token_counts import PrefixTrie, UnigramModel, with_token_counts
from tests.llm.support import (
    make_documents,
    sort_rows,
    generate_words,
    make_edge_case_rows,
    prose,
)

SMALL_MODEL = UnigramModel(
    {"a": -2.0, "b": -3.5, "ab": -4.25, "ba": -6.125, "aab": -5.0625, "bébé": -7.03125}
)


def segmentations(text):
    """Yield ``(score, n_tokens)`` for every segmentation of ``text`` into pieces and unknown characters."""
    if not text:
        yield 0.0, 0
    for end in range(1, len(text) + 1):
        if text[:end] in SMALL_MODEL.pieces or end == 1:
            prefix_score = SMALL_MODEL.pieces.get(text[:end], SMALL_MODEL.unknown_score)
            n_tokens = 1 if text[:end] in SMALL_MODEL.pieces else len(text[0].encode())
            yield from (
                (prefix_score + score, n_tokens + count)
                for score, count in segmentations(text[end:])
            )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aabé", max_size=9), max_size=8))
def test_trie_finds_best_segmentation_with_one_node_per_prefix(pretokens):
    trie = PrefixTrie(SMALL_MODEL)
    for pretoken, node in [(pretoken, trie.insert(pretoken)) for pretoken in pretokens]:
        assert (trie.scores[node], trie.counts[node]) == max(segmentations(pretoken))
    assert len(trie) == len(
        {
            "",
            *(
                pretoken[: end + 1]
                for pretoken in pretokens
                for end in range(len(pretoken))
            ),
        }
    )


def write_unigram_model(path: os.PathLike, scores: dict[str, float]) -> None:
    """Write a SentencePiece model with byte fallback and no normalisation, encoding the protobuf fields manually."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    unknown_type, normal_type, byte_type = 2, 1, 6
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{value:02X}>", 0, byte_type) for value in range(256)),
    ]
    pieces += [encode_piece(text, score, normal_type) for text, score in scores.items()]
    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    keep_spaces = encode_field(3, b"\x20\x00")
    with open(path, "wb") as model_file:
        model_file.write(b"".join([*pieces, unigram_with_byte_fallback, keep_spaces]))


@pytest.mark.usefixtures("scattered")
def test_counts_match_sentencepiece_across_trie_resets(spark, tmp_path):
    # Build a synthetic vocabulary from single letters and substrings of some of the words.
    rng = random.Random(1)
    path = tmp_path / "unigram.model"
    subwords = {
        f"▁{word}"[start:][: rng.randint(2, 5)]
        for word in generate_words(0, 400)
        for start in (0, 1, 3)
    }
    pieces = sorted({*subwords, *"▁abdefiklmnorstuvz", "▁▁"} - {""})
    write_unigram_model(path, {piece: -rng.randint(320, 400) / 64 for piece in pieces})
    rows = [
        *(
            (doc_id, prose(doc_id, 4 * doc_id).replace(" of ", "  of\n"))
            for doc_id in range(40)
        ),
        (40, "a▁b" * 900),
    ]
    rows += make_edge_case_rows()[:-1]
    counts_df = with_token_counts(
        make_documents(spark, rows),
        UnigramModel.from_sentencepiece(str(path)),
        trie_nodes=500,
    )
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    assert sort_rows(counts_df.select("doc_id", "n_tokens").collect()) == sort_rows(
        (doc_id, len(processor.encode(text or ""))) for doc_id, text in rows
    )


def test_handles_long_pretoken_and_empty_input(spark):
    docs = make_documents(spark, [(1, "aab" * 50_000 + "\nb"), (2, None)])
    counts_df = with_token_counts(
        docs.withColumnRenamed("rank", "n_tokens"), SMALL_MODEL
    )
    expected_score = 2 * SMALL_MODEL.unknown_score - 50_000 * 5.0625 - 3.5
    actual_df = counts_df.select("doc_id", "n_pretokens", "n_tokens", "log_probability")
    assert sort_rows(actual_df.collect()) == [
        (1, 3, 50_003, expected_score),
        (2, 0, 0, 0.0),
    ]
    assert with_token_counts(make_documents(spark, []), SMALL_MODEL).collect() == []

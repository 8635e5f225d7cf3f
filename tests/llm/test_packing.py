"""Test that packing preserves all token ids and yields contiguous sequences with little padding."""

import os
from collections import defaultdict
from itertools import accumulate
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesprep.llm import assemble_sequences, jobs, pack_documents
from salesprep.llm.packing import Piece, split_piece_lengths, pack_harmonic_bins
from salesprep.llm.tokenizing import Encoder, WordEncoder, read_vocabulary
from tests.helpers import get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    read_parquet_rows,
)


@pytest.fixture(scope="module")
def definition(spark):
    return read_vocabulary(spark, jobs.PACKING_TOKENIZER)


def encode_reference_token_ids(
    definition: bytes, texts: list[str | None]
) -> list[bytes]:
    tokenizer = Tokenizer.from_buffer(definition)
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    ]
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


def group_and_validate_pieces(pieces: list, key_col: str, offset_col: str) -> dict:
    """Group pieces by key and assert that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        assert [p[offset_col] for p in group] == [
            0,
            *accumulate(p.length for p in group),
        ][:-1]
    return groups


def test_packs_each_token_once_with_little_padding(spark, medium_source, definition):
    docs = read_parquet_rows(medium_source)
    packed_df = jobs.packed_sequences(spark, medium_source)
    pieces = packed_df.collect()
    by_document = group_and_validate_pieces(pieces, "doc_id", "start")
    for doc, ids in zip(
        docs, encode_reference_token_ids(definition, [doc["text"] for doc in docs])
    ):
        doc_pieces = by_document[doc["doc_id"]]
        assert (
            {p.doc_tokens for p in doc_pieces}
            == {sum(p.length for p in doc_pieces)}
            == {len(ids) // 4}
        )
        assert all(
            p.ids_crc32 == crc32(ids[4 * p.start :][: 4 * p.length]) for p in doc_pieces
        )
    sequences = group_and_validate_pieces(pieces, "sequence_id", "offset").values()
    token_counts = [sum(piece.length for piece in sequence) for sequence in sequences]
    assert max(token_counts) <= 4096 and np.mean(token_counts) > 0.98 * 4096
    assert "Exchange" not in get_executed_plan(packed_df)


def test_edge_case_rows_round_trip_through_assembled_sequences(odd_docs, definition):
    packed_df = pack_documents(odd_docs, WordEncoder(definition), 2, capacity=100)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=7).collect()
    }
    actual = []
    for sequence_id, pieces in group_and_validate_pieces(
        packed_df.collect(), "sequence_id", "offset"
    ).items():
        ids, token_count = bytes(sequences[sequence_id].ids), sum(
            piece.length for piece in pieces
        )
        assert sequences[sequence_id].offsets == [piece.offset for piece in pieces]
        assert ids[4 * token_count :] == b"\7\0\0\0" * (
            0 if token_count.bit_count() == 1 else 100 - token_count
        )
        actual += [
            (p.doc_id, p.start, ids[4 * p.offset :][: 4 * p.length]) for p in pieces
        ]
    expected = []
    for (doc_id, _), ids in zip(
        EDGE_CASE_ROWS,
        encode_reference_token_ids(definition, [text for _, text in EDGE_CASE_ROWS]),
    ):
        boundaries = [0, *accumulate(split_piece_lengths(len(ids) // 4, 100, 0.03))]
        expected += [
            (doc_id, start, ids[4 * start : 4 * end])
            for start, end in zip(boundaries, boundaries[1:])
        ]
    assert sort_rows(actual) == sort_rows(expected)


def test_word_encoder_matches_reference_tokenizer(definition, monkeypatch):
    monkeypatch.setattr("salesprep.llm.tokenizing.CACHED_WORDS", 50)
    fragments = [
        *"aZÉß.,!'9 \n\x0b\x1c\x85\xa0́̌JİΣ🍋×",
        "'s",
        "'LL",
        "<|endoftext|>",
        "the",
    ]
    texts = ["".join(Random(seed).choices(fragments, k=60)) for seed in range(1500)]
    encoder = WordEncoder(definition)
    actual = [encoder.encode(text.encode()) + b"\2\0\0\0" for text in texts]
    assert actual == encode_reference_token_ids(definition, texts)


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    definition = read_vocabulary(
        spark, "byte_bpe_50k.json", os.environ["TOKENIZER_DIR"]
    )
    (piece,) = pack_documents(
        documents(spark, ["a  b\n c"]), Encoder(definition), 2
    ).collect()
    assert [piece.ids] == encode_reference_token_ids(definition, ["a  b\n c"])


def test_harmonic_bins_hold_fixed_piece_count_per_size_class():
    pieces = [
        Piece(0, 0, length, b"", length) for length in (4, 7, 6, 4, 5, 3, 4, 6, 1)
    ]
    bins = [
        [piece.length for piece in bin_pieces]
        for bin_pieces in pack_harmonic_bins(pieces, 12)
    ]
    assert bins == [[7], [6, 5], [4, 4, 4], [6, 3, 1]]


def test_splitting_bounds_padding_and_can_be_disabled():
    for token_count in range(1, 9000):
        lengths = list(split_piece_lengths(token_count, 4096, 0.03))
        assert sum(lengths) == token_count and all(
            4096 % length <= 0.03 * 4096 for length in lengths
        )
    assert list(split_piece_lengths(7000, 4096, 1)) == [4096, 2904]


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(n % 7, generate_text(n, 30 * n)) for n in range(40)]
    forward_df, reversed_df = (
        jobs.pack_corpus(make_documents_df(spark, r).coalesce(1))
        for r in (rows, rows[::-1])
    )
    assert collect_sorted_rows(forward_df) == collect_sorted_rows(reversed_df)


def test_sequence_ids_remain_unique_after_coalesce(spark):
    docs_df = spark.range(6, numPartitions=3).selectExpr(
        "id AS doc_id", "'some words' AS text"
    )
    assert (
        len(
            group_and_validate_pieces(
                jobs.pack_corpus(docs_df).coalesce(1).collect(), "sequence_id", "offset"
            )
        )
        == 3
    )


def test_empty_input(no_docs):
    assert assemble_sequences(jobs.pack_corpus(no_docs)).collect() == []

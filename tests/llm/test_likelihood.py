"""Test lattice sums against enumeration and document scores against a reference implementation."""

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesprep.llm import PieceModel, jobs, read_vocabulary, score_likelihood
from salesprep.storage.outputs import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    collect_sorted_rows,
    read_parquet_rows,
)

TOY_PIECE_PROBABILITIES = {
    b" ": 0.1,
    b"a": 0.2,
    b"b": 0.1,
    b" a": 0.2,
    b"ab": 0.2,
    b"ba": 0.1,
    b"abab": 0.1,
}
TOY_MODEL = PieceModel(
    {piece: math.log(prob) for piece, prob in TOY_PIECE_PROBABILITIES.items()}
)


@pytest.fixture(scope="module")
def pieces(spark):
    return PieceModel.from_sentencepiece(
        read_vocabulary(spark, jobs.SCORING_VOCABULARY)
    )


def enumerate_segmentations(text: bytes) -> list[list[bytes]]:
    prefixes = [piece for piece in TOY_PIECE_PROBABILITIES if text.startswith(piece)]
    return (
        [
            [p, *rest]
            for p in prefixes
            for rest in enumerate_segmentations(text[len(p) :])
        ]
        if text
        else [[]]
    )


def compute_reference_scores(
    rows: list[tuple], is_held_out, base_model: PieceModel, corpus_weight: float
) -> list[tuple]:
    tokenized_docs = [
        (doc_id, (text or "").encode().lower().split()) for doc_id, text in rows
    ]
    word_counts = Counter(
        w
        for doc_id, words in tokenized_docs
        if not is_held_out(doc_id)
        for w in [*words, None]
    )
    total = word_counts.total()
    piece_counts = Counter()
    for word in filter(None, word_counts):
        piece_counts.update(base_model.expected_uses([(word, word_counts[word])]))
    eos_prob = (word_counts[None] + 1) / (
        sum(piece_counts.values()) + word_counts[None] + 2
    )
    model = base_model.blended(piece_counts, corpus_weight).scaled(1 - eos_prob)
    smoothed_total = total + 0.1 * (len(word_counts) + 1)
    return sort_rows(
        (
            doc_id,
            is_held_out(doc_id),
            len(words) + 1,
            sum(word_counts[word] > 0 for word in [*words, None]),
            total,
            sum(
                math.log10((word_counts[word] + 0.1) / smoothed_total)
                for word in [*words, None]
            ),
            (sum(model.log_likelihoods(words)) + math.log(eos_prob)) / math.log(10),
        )
        for doc_id, words in tokenized_docs
    )


def assert_scores_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    np.testing.assert_allclose(
        [row[5:] for row in actual], [row[5:] for row in expected], 1e-9
    )


@pytest.mark.parametrize("order", [list, sorted])
def test_forward_backward_sums_over_all_segmentations(order):
    words = order([b"abab", b"a", b"bb", b"ababbaabab", b"abab", b"abb"])
    likelihoods, piece_counts = [], Counter()
    for word in words:
        segmentations = [
            (seg, math.prod(map(TOY_PIECE_PROBABILITIES.get, seg)))
            for seg in enumerate_segmentations(b" " + word)
        ]
        likelihoods.append(sum(prob for _, prob in segmentations))
        for piece in TOY_PIECE_PROBABILITIES:
            piece_counts[piece] += (
                3
                * sum(seg.count(piece) * prob for seg, prob in segmentations)
                / likelihoods[-1]
            )
    assert list(TOY_MODEL.log_likelihoods(words)) == pytest.approx(np.log(likelihoods))
    assert dict(TOY_MODEL.expected_uses((word, 3) for word in words)) == pytest.approx(
        dict(piece_counts)
    )


def test_very_long_word_does_not_underflow():
    (score,) = TOY_MODEL.log_likelihoods([b"b" * 100_000])
    assert score == pytest.approx(100_001 * math.log(0.1))


def test_piece_model_is_normalized_and_covers_arbitrary_bytes(pieces):
    for model in (pieces, pieces.blended({b" the": 5.0}, 0.5)):
        assert sum(map(math.exp, model.log_probs.values())) == pytest.approx(1)
    noise_score, word_score = pieces.log_likelihoods([b"\x00\xff\x01", b"the"])
    assert -math.inf < noise_score < word_score


def test_sample_document_scores_match_reference(spark, small_source, pieces):
    rows = [(row["doc_id"], row["text"]) for row in read_parquet_rows(small_source)]
    expected = compute_reference_scores(
        rows, lambda doc_id: crc32(b"%d" % doc_id) % 10 == 0, pieces, 0.5
    )
    assert_scores_close(
        collect_sorted_rows(jobs.likelihood_scores(spark, small_source)), expected
    )


@pytest.mark.parametrize("from_id", [0, 9])
def test_edge_cases_match_reference_when_most_words_use_join_lookup(
    odd_docs, pieces, tiny_chunks, from_id
):
    scores_df = score_likelihood(
        odd_docs, pieces, F.col("doc_id") >= from_id, corpus_weight=0
    )
    expected = compute_reference_scores(
        EDGE_CASE_ROWS, lambda doc_id: doc_id is None or doc_id >= from_id, pieces, 0
    )
    assert_scores_close(collect_sorted_rows(scores_df), expected)


def test_frequent_long_word_is_excluded_from_join(
    spark, pieces, tiny_chunks, monkeypatch
):
    long_word, materialized_dfs = "-" * 80, []
    rows = [(doc_id, f"{long_word} word{doc_id}") for doc_id in range(60)]

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("salesprep.llm.likelihood.materialize", materialize_spy)
    actual = collect_sorted_rows(
        score_likelihood(make_documents_df(spark, rows), pieces)
    )
    assert_scores_close(
        actual, compute_reference_scores(rows, lambda _: False, pieces, 0.5)
    )
    joined_word_counts = Counter(
        bytes(word) for row in materialized_dfs[-1].collect() for word in row.rare
    )
    assert joined_word_counts == {b"word%d" % doc_id: 1 for doc_id in range(60)}


def test_empty_input(no_docs, pieces):
    assert score_likelihood(no_docs, pieces).collect() == []

"""Test the k-NN quality classifier's held-out accuracy and compare its scores with brute force."""

from zlib import crc32

import numpy as np
import pytest

from salesprep.llm import QualityClassifier, jobs
from salesprep.llm.quality import term_vector
from tests.helpers import column, near
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    read_parquet_rows,
)


def make_low_quality_text(seed: int, word_count: int = 60) -> str:
    return generate_text(seed, word_count).upper().replace(" ", "!! ")


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(n) if n % 2 else make_low_quality_text(n) for n in range(60)]
    labels = [(n, n % 2) for n in range(70)] + [(1, 1), (2, None), (None, 1), (4, 7)]
    return QualityClassifier.fit(
        documents(spark, texts), create_labels_df(spark, labels), max_examples=40
    )


def test_held_out_accuracy(spark, medium_source):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_parquet_rows(medium_source, "labels")
    }
    predictions = jobs.quality_scores(spark, medium_source).collect()
    assert len(predictions) == len(read_parquet_rows(medium_source))
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions
    )
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        held_out_rows = [
            row
            for row in predictions
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall


def test_scores_match_brute_force_weighted_knn(spark, model):
    def compute_reference_score(text: str) -> float:
        vector = term_vector(text.encode()) @ model.basis
        similarities = model.vectors @ vector / np.linalg.norm(vector)
        nearest = np.argsort(-similarities)[: model.neighbours]
        return np.average(model.labels[nearest], weights=similarities[nearest])

    texts = [
        f"{generate_text(n, 300 - n)} {make_low_quality_text(n, n)}" for n in range(300)
    ]
    scores = column(model.score(documents(spark, texts).coalesce(1)), "score", "doc_id")
    assert len(model.labels) == 40
    assert scores == near([compute_reference_score(text) for text in texts])
    assert (scores[0], scores[-1]) == (1, 0) and any(0 < score < 1 for score in scores)


def test_long_text_is_scored_without_truncation(spark, model):
    texts = [
        generate_text(1, 120_000),
        f"{generate_text(1, 120_000)} {make_low_quality_text(2, 500_000)}",
    ]
    assert column(model.score(documents(spark, texts)), "score", "doc_id") == [1, 0]


def test_all_tied_neighbours_contribute_to_score(spark):
    docs_df = documents(spark, ["the same words"] * 4)
    labels = list(enumerate([1, 1, 1, 0]))
    classifier = QualityClassifier.fit(
        docs_df, create_labels_df(spark, labels), neighbours=1
    )
    assert column(classifier.score(docs_df), "score", "doc_id") == near([0.75] * 4)


@pytest.mark.parametrize("marks", [[], [(n, 1) for n in range(11)]])
def test_drops_only_blank_texts_when_no_negative_labels_exist(spark, odd_docs, marks):
    filtered_df = QualityClassifier.fit(odd_docs, create_labels_df(spark, marks)).keep(
        odd_docs
    )
    assert filtered_df.dtypes == odd_docs.dtypes
    assert collect_sorted_rows(filtered_df.select("doc_id", "text")) == sort_rows(
        EDGE_CASE_ROWS[3:]
    )


def test_empty_input(spark, no_docs):
    assert (
        QualityClassifier.fit(no_docs, create_labels_df(spark, [(1, 1)]))
        .score(no_docs)
        .collect()
        == []
    )

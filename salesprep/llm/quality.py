"""Text quality scoring with a weighted k-nearest neighbours classifier.

Features are word counts, character shape n-grams and repetition counts. A truncated singular
value decomposition (SVD) of the training term matrix defines the latent semantic space. The
training vectors are broadcast and multiplied with each block of documents, and the labels of
the nearest neighbours are averaged, weighted by cosine similarity.
"""

import string
from dataclasses import dataclass
from typing import Self
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesprep.functions.columns import column_by_name
from salesprep.llm.sampling import bounded_sample
from salesprep.llm.tasks import Columns, make_text_udf, text_or_empty
from salesprep.llm.terms import (
    count_byte_ngrams,
    count_hashed_keys,
    sqrt_frequencies,
    stack_vectors,
    windows,
)
from salesprep.storage.outputs import materialize

WORD_BITS = 10
SHAPE_BITS = 9
MAX_SHAPE_NGRAM_LENGTH = 3
REPETITION_TERMS = 3
TERM_COUNT = (1 << WORD_BITS) + (1 << SHAPE_BITS) + REPETITION_TERMS
# Map letters and digits to their character class. Punctuation and whitespace are unchanged.
SHAPE_TABLE = bytes.maketrans(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)
TIE_TOLERANCE = 1e-9
KEEP_THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityClassifier:
    """k-NN model with a latent ``basis``, unit-length training ``vectors`` and their ``labels``."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 4096,
        dimensions: int = 48,
        neighbours: int = 5,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> Self:
        """Train on at most ``max_examples`` labelled documents, sampled by id hash.

        This limit bounds the data collected (6 KB per example) and broadcast. Labels range from
        0 to 1; null and out-of-range values are ignored, and labels sharing an id are averaged.
        """
        if min(dimensions, neighbours) < 1:
            raise ValueError("dimensions and neighbours must be at least 1")
        id_col = column_by_name(id_column).alias("id")
        label_col = column_by_name(label_column).cast("double")
        texts_df = docs.select(id_col, text_or_empty(text_column).alias("text"))
        avg_labels_df = (
            labels.filter(label_col.between(0, 1))
            .groupBy(id_col)
            .agg(F.avg(label_col).alias("label"))
        )
        sample_df = bounded_sample(
            materialize(avg_labels_df.join(texts_df, "id", "semi")), max_examples
        )
        vector_udf = make_text_udf(
            docs.sparkSession, _serialise_term_vectors, "vector binary"
        )
        examples_df = (
            texts_df.join(F.broadcast(sample_df), "id")
            .groupBy("id", "label")
            .agg(F.max("text").alias("text"))
            .select(vector_udf(F.col("text"))["vector"], "label")
        )
        examples = sorted(
            (bytes(vector), label)
            for vector, label in examples_df.collect()
            if any(vector)
        )
        if not examples:
            return cls(
                np.zeros((TERM_COUNT, 0)), np.zeros((0, 0)), np.zeros(0), neighbours
            )
        matrix = stack_vectors([vector for vector, _ in examples])
        basis = _right_singular_vectors(matrix, dimensions)
        return cls(
            basis,
            _l2_normalise(matrix @ basis),
            np.array([label for _, label in examples]),
            neighbours,
        )

    def score(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id and ``score``, the weighted mean label of its nearest neighbours.

        Examples tied with the k-th neighbour are included. Null or blank texts score 0. If the
        model has no training examples, all other texts score 1. Long texts are not truncated.
        Ids are passed through, other columns are ignored, and empty input gives an empty result.
        """
        return docs.select(
            column_by_name(id_column), self._column(docs, text_column).alias("score")
        )

    def keep(
        self,
        docs: DataFrame,
        threshold: float = KEEP_THRESHOLD,
        *,
        text_column: str = "text",
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return docs.filter(self._column(docs, text_column) >= threshold)

    def _column(self, docs: DataFrame, text_column: str) -> Column:
        score_udf = make_text_udf(docs.sparkSession, self._vote, "score double")
        return score_udf(text_or_empty(text_column))["score"]

    def _vote(self, texts: list[bytes]) -> Columns:
        term_matrix = np.stack([term_vector(text) for text in texts])
        if not len(self.labels):
            return {"score": term_matrix.any(axis=1).astype(float)}
        similarities = _l2_normalise(term_matrix @ self.basis) @ self.vectors.T
        kth = -min(self.neighbours, len(self.labels))
        cutoffs = np.maximum(
            np.partition(similarities, kth)[:, [kth]] - TIE_TOLERANCE, 0
        )
        text_indices, neighbour_indices = np.nonzero(similarities > cutoffs)
        weights = similarities[text_indices, neighbour_indices]
        total_weight = np.bincount(text_indices, weights, len(texts))
        weighted_sum = np.bincount(
            text_indices, weights * self.labels[neighbour_indices], len(texts)
        )
        return {"score": weighted_sum / np.where(total_weight > 0, total_weight, 1)}


def term_vector(text: bytes) -> np.ndarray:
    """Return square-root frequencies of words, shapes and repetitions, weighting groups equally."""
    word_counts, shape_counts = np.zeros(1 << WORD_BITS), np.zeros(1 << SHAPE_BITS)
    repetition_counts = np.zeros(REPETITION_TERMS)
    for window in windows(text):
        word_hashes = np.fromiter(map(crc32, window.lower().split()), np.uint32)
        if len(word_hashes):
            word_counts += count_hashed_keys(word_hashes, WORD_BITS)
            shape_counts += count_byte_ngrams(
                window.translate(SHAPE_TABLE), MAX_SHAPE_NGRAM_LENGTH, SHAPE_BITS
            )
            repetition_counts += _count_repetitions(word_hashes)
    return np.concatenate(
        [
            sqrt_frequencies(counts)
            for counts in (word_counts, shape_counts, repetition_counts)
        ]
    )


def _count_repetitions(hashes: np.ndarray) -> tuple[int, int, int]:
    """Count consecutive duplicate words, repeated trigrams, and words ending no repeated trigram."""
    trigrams = np.sort(
        hashes[:-2] * np.uint32(961) + hashes[1:-1] * np.uint32(31) + hashes[2:]
    )
    repeat_count = np.count_nonzero(trigrams[1:] == trigrams[:-1])
    return (
        np.count_nonzero(hashes[1:] == hashes[:-1]),
        repeat_count,
        len(hashes) - repeat_count,
    )


def _serialise_term_vectors(texts: list[bytes]) -> Columns:
    return {"vector": [term_vector(text).tobytes() for text in texts]}


def _right_singular_vectors(matrix: np.ndarray, rank: int) -> np.ndarray:
    """Return the top right singular vectors as columns.

    Uses randomised subspace iteration (Halko et al., 2011).
    """
    sketch = np.random.default_rng(0).standard_normal(
        (TERM_COUNT, 2 * rank), np.float32
    )
    for _ in range(4):
        sketch = np.linalg.qr(matrix.T @ (matrix @ sketch)).Q
    rotation = np.linalg.svd(matrix @ sketch, full_matrices=False).Vh[:rank]
    return (sketch @ rotation.T).astype(float)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)

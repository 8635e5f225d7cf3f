"""Score documents by their marginal probability under a subword unigram model.

Pieces never cross word boundaries, so a document's lattice factorizes into word lattices and the
forward algorithm runs only once per distinct word in the corpus. Words are sorted to reuse the
computation for common prefixes. Scores for frequent words are broadcast. The remaining words are
scored through a join, which therefore has no hot keys.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import accumulate, chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesprep import sizing
from salesprep.functions.columns import column_by_name
from salesprep.llm.lattice import PieceModel
from salesprep.llm.tasks import (
    Columns,
    map_batches,
    make_text_udf,
    text_or_empty,
    text_slices,
)
from salesprep.storage.outputs import materialize

SMOOTHING = 0.1
MAX_COUNTER_WORDS = 500_000
WORDS_PER_TASK = 200_000
# Broadcast capacity in word slots (16 MB including scores). A long word uses multiple slots.
FREQUENT_WORD_SLOTS = 1 << 18
SLOT_BYTES = 32

SUM_COLUMNS = ("n_known", "base_score", "score")


def score_likelihood(
    docs: DataFrame,
    pieces: PieceModel,
    held_out: Column | None = None,
    *,
    corpus_weight: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the log10 probability of each input row's text under two models.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token.
    Training counts come from all rows that are not ``held_out``; null is treated as held out.

    ``score`` marginalizes over all segmentations into ``pieces``. Their prior probabilities are
    interpolated with their expected frequencies in the training words, using ``corpus_weight``;
    0 keeps the priors. The probability of ending after a piece is estimated from the training
    texts. ``base_score`` is a whole-token baseline with add-0.1 smoothing. The other columns are
    the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``.

    Null or empty text consists of just the end token, and long texts and words are not truncated.
    Duplicate rows are each counted and returned. Ids are passed through, other columns are
    ignored, and empty input produces empty output.
    """
    if not 0 <= corpus_weight < 1:
        raise ValueError(
            f"corpus_weight must be at least 0 and below 1, not {corpus_weight}"
        )
    texts_df = docs.select(
        column_by_name(id_column).alias("id"),
        (F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(True))).alias(
            "held_out"
        ),
        text_or_empty(text_column).cast("binary").alias("text"),
    )
    partial_counts_df = map_batches(
        texts_df.drop("id"), _count_words, "word binary, seen long, trained long"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("seen", "trained")]
    word_counts_df = materialize(partial_counts_df.groupBy("word").agg(*sum_exprs))

    n_train_docs = texts_df.filter("NOT held_out").count()
    vocab_size, train_vocab_size, n_train_words = word_counts_df.selectExpr(
        "count(*)", "count_if(trained > 0)", "coalesce(sum(trained), 0)"
    ).first()
    normalizer = (
        n_train_words
        + n_train_docs
        + SMOOTHING * (train_vocab_size + (n_train_docs > 0) + 1)
    )
    n_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism, vocab_size // WORDS_PER_TASK
    )
    sorted_words_df = word_counts_df.repartitionByRange(
        n_partitions, "word"
    ).sortWithinPartitions("word")
    model, end_prob = _fit_piece_model(
        pieces, sorted_words_df, n_train_docs, corpus_weight
    )
    word_scores_df = map_batches(
        sorted_words_df,
        partial(_score_words, model),
        "word binary, seen long, trained long, score double",
    )
    smoothed_prob = (F.col("trained") + SMOOTHING) / normalizer
    baseline_exprs = {
        "n_known": F.sign("trained"),
        "base_score": F.log10(smoothed_prob),
    }

    totals_df = _sum_word_scores(
        texts_df,
        materialize(word_scores_df.withColumns(baseline_exprs).drop("trained")),
    )
    return totals_df.select(
        F.col("id").alias(id_column),
        "held_out",
        (totals_df.n_words + 1).alias("n_tokens"),
        (totals_df.n_known.cast("long") + int(n_train_docs > 0)).alias("n_known"),
        F.lit(n_train_words + n_train_docs).cast("long").alias("train_tokens"),
        (
            totals_df.base_score + math.log10((n_train_docs + SMOOTHING) / normalizer)
        ).alias("base_score"),
        (totals_df.score + math.log10(end_prob)).alias("score"),
    )


def _fit_piece_model(
    prior_model: PieceModel,
    word_counts_df: DataFrame,
    n_train_docs: int,
    corpus_weight: float,
) -> tuple[PieceModel, float]:
    """Fit the piece model to the corpus and return it with the end token probability."""
    expected_counts_df = map_batches(
        word_counts_df.filter("trained > 0"),
        partial(_expected_piece_counts, prior_model),
        "piece binary, uses double",
    )
    # Collects at most one row per piece in the vocabulary.
    piece_counts = {
        bytes(piece): total
        for piece, total in expected_counts_df.groupBy("piece").sum().collect()
    }
    end_prob = (n_train_docs + 1) / (
        math.fsum(piece_counts.values()) + n_train_docs + 2
    )
    return (
        prior_model.blended(piece_counts, corpus_weight).scaled(1 - end_prob),
        end_prob,
    )


def _sum_word_scores(texts_df: DataFrame, word_scores_df: DataFrame) -> DataFrame:
    """Compute ``n_words`` for each row and sum each of the ``SUM_COLUMNS`` over its words."""
    schema = ", ".join(
        [
            "n_words long",
            "rare array<binary>",
            *[f"{name} double" for name in SUM_COLUMNS],
        ]
    )
    score_udf = make_text_udf(
        texts_df.sparkSession,
        _FrequentWordScorer(_collect_frequent_words(word_scores_df)),
        schema,
    )
    frequent_sums_df = texts_df.withColumn("sums", score_udf(F.col("text"))).select(
        "id", "held_out", "sums.*"
    )
    # Materialize the generated row ids so that they are stable join keys.
    frequent_sums_df = materialize(
        frequent_sums_df.withColumn("row", F.monotonically_increasing_id())
    )
    rare_sums_df = (
        frequent_sums_df.select("row", F.explode("rare").alias("word"))
        .join(word_scores_df, "word")
        .groupBy("row")
        .agg(*[F.sum(name).alias(f"rare_{name}") for name in SUM_COLUMNS])
    )
    total_exprs = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0))
        for name in SUM_COLUMNS
    }
    return frequent_sums_df.join(rare_sums_df, "row", "left").withColumns(total_exprs)


def _collect_frequent_words(word_scores_df: DataFrame) -> pa.Table:
    """Collect the top words by frequency per slot, using the lowest power-of-two cutoff that fits."""
    max_slots = min(
        sizing.get_configured_chunk_rows(word_scores_df.sparkSession)
        or FREQUENT_WORD_SLOTS,
        FREQUENT_WORD_SLOTS,
    )
    slots = F.ceil(F.length("word") / SLOT_BYTES)
    freq_bucket = F.floor(F.log2(F.col("seen") / slots))
    bucket_sizes = sorted(
        word_scores_df.groupBy(freq_bucket).agg(F.sum(slots)).collect(), reverse=True
    )
    cumulative_slots = accumulate(size for _, size in bucket_sizes)
    selected_buckets = [
        bucket
        for (bucket, _), size in zip(bucket_sizes, cumulative_slots)
        if size <= max_slots
    ]
    return (
        word_scores_df.filter(freq_bucket.isin(selected_buckets))
        .select("word", *SUM_COLUMNS)
        .toArrow()
    )


class _FrequentWordScorer:
    """Sum the scores of each text's frequent words and list the remaining rare words."""

    def __init__(self, word_scores: pa.Table) -> None:
        self.words = word_scores["word"]
        self.values = np.column_stack(
            [word_scores[name].to_numpy() for name in SUM_COLUMNS]
        )

    @cached_property
    def _places(self) -> dict[bytes, int]:
        return {word: index for index, word in enumerate(self.words.to_pylist())}

    def __call__(self, texts: list[bytes]) -> Columns:
        return dict(
            zip(["n_words", "rare", *SUM_COLUMNS], zip(*map(self._add_up, texts)))
        )

    def _add_up(self, text: bytes) -> tuple:
        n_words = 0
        rare_words = []
        sums = np.zeros(len(SUM_COLUMNS))
        for words in _iter_word_batches(text):
            score_indices = np.fromiter(
                map(self._places.get, words, repeat(-1)), np.int64, len(words)
            )
            n_words += len(words)
            rare_words += [
                words[index] for index in np.flatnonzero(score_indices < 0).tolist()
            ]
            sums += self.values[score_indices[score_indices >= 0]].sum(axis=0)
        return n_words, rare_words, *sums


def _iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    return (chunk.lower().split() for chunk in text_slices(text))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield partial word counts, flushing a counter whenever it exceeds ``MAX_COUNTER_WORDS``."""
    counters = {False: Counter(), True: Counter()}

    def flush_counter(is_held_out: bool) -> Columns:
        words = list(counters[is_held_out])
        counts = list(counters[is_held_out].values())
        counters[is_held_out].clear()
        return {
            "word": words,
            "seen": counts,
            "trained": [0] * len(counts) if is_held_out else counts,
        }

    for batch in batches:
        for is_held_out, text in zip(batch["held_out"].to_pylist(), batch["text"]):
            for words in _iter_word_batches(text.as_py()):
                counters[is_held_out].update(words)
                if len(counters[is_held_out]) > MAX_COUNTER_WORDS:
                    yield flush_counter(is_held_out)
    yield from map(flush_counter, counters)


def _expected_piece_counts(
    model: PieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    word_counts = (
        zip(batch["word"].to_pylist(), batch["trained"].to_pylist())
        for batch in batches
    )
    piece_counts = model.expected_uses(chain.from_iterable(word_counts))
    yield {"piece": list(piece_counts), "uses": list(piece_counts.values())}


def _score_words(
    model: PieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        log_likelihoods = np.fromiter(
            model.log_likelihoods(batch["word"].to_pylist()), float
        )
        yield dict(
            zip(batch.column_names, batch.columns), score=log_likelihoods / math.log(10)
        )

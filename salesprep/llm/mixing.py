"""Mix sources to target weights using capped water-filling.

Each source gets a word budget proportional to its weight. A source that would need more than
``max_epochs`` epochs is capped, and its excess is redistributed to the others by weight until
every target is feasible. For example, a source with a target of 2.4 times its size contributes
every document twice, plus a seeded sample of 40% of its words. Sampling selects documents in
order of their seeded hash (``draw``), skipping any that would exceed the remaining budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesprep.functions.columns import column_by_name
from salesprep.llm.tasks import text_or_empty
from salesprep.operators.joins import join_on
from salesprep.operators.ordering import add_row_index
from salesprep.operators.series import Series
from salesprep.storage.outputs import materialize, union_all

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Sampling hashes have 63 bits. The top 12 split a source of any size into ordered buckets.
BUCKET_SHIFT = 51

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mixture:
    """The result of ``mix_sources``. ``sources`` holds the sampling plan, one row per source."""

    sources: DataFrame
    _closing: DataFrame
    _measured: DataFrame
    _rows: DataFrame

    def report(self) -> DataFrame:
        """Return id, source, size, source_size, weight, target, copies and taken per input row."""
        return self._with_copies(self._measured).withColumn(
            "taken", F.expr("size * copies")
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, with all its columns, once per sampled copy."""
        copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return self._with_copies(self._rows).select("row", copies).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        copies = F.expr("int(whole_epochs) + if(draw <= last_draw OR closes, 1, 0)")
        flagged_df = join_on(
            df, self._closing.withColumn("closes", F.lit(True)), ["source", "draw"]
        )
        copies_df = join_on(flagged_df, self.sources, ["source"]).withColumn(
            "copies", copies
        )
        return copies_df.drop("draw", "whole_epochs", "last_draw", "closes")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mixture:
    """Plan a corpus of ``share`` times the input word count, allocated to sources by weight.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a sequence
    assigned cyclically to the sources in code-point order, nulls last. Documents are sampled
    whole, at most ``max_epochs`` times. A source misses its target by at most half a document,
    and typically by a few words. If every source is capped, the mix is smaller than requested.

    Null is treated as its own source. Null or empty text has size 0, and long texts are not
    truncated. Rows with the same id and text are sampled together as one document, and null ids
    are sampled like any other. Other columns do not affect sampling. Empty input produces empty
    output. The result is deterministic for the same rows and seed, regardless of partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(
        0 <= weight < float("inf") for weight in weight_values
    ):
        raise ValueError(
            "weights must be finite and not negative, and there must be some"
        )
    if share < 0 or max_epochs < 1 or max_epochs != int(max_epochs):
        raise ValueError(
            "share must not be negative, and max_epochs must be a whole number from 1"
        )
    text = text_or_empty(text_column)
    source = column_by_name(source_column).cast("string").alias("source")
    sampling_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), column_by_name(id_column), text), 1
    ).alias("draw")
    word_count = F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("size")
    doc_sizes_df = materialize(
        docs.select(
            column_by_name(id_column).alias("id"), source, word_count, sampling_hash
        )
    )

    source_sizes_df = materialize(
        doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    weighted_df = materialize(_with_weights(source_sizes_df, weights))
    targets_df = weighted_df.withColumn(
        "target", _water_fill(weighted_df, share, max_epochs)
    ).withColumn(
        "whole_epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    budgets_df = targets_df.selectExpr(
        "source", "target - whole_epochs * source_size AS owed"
    )
    cutoffs_df = materialize(_find_sampling_cutoffs(doc_sizes_df, budgets_df))
    sources_df = materialize(join_on(targets_df, cutoffs_df.drop("gap"), ["source"]))
    top_up_df = materialize(_select_top_up_documents(doc_sizes_df, cutoffs_df))
    rows_df = docs.select(F.struct("*").alias("row"), source, sampling_hash)
    return Mixture(sources_df, top_up_df, doc_sizes_df, rows_df)


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        pairs = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources_df.sparkSession.createDataFrame(
            pairs, "source string, weight double"
        )
        return join_on(sources_df, weights_df, ["source"]).fillna({"weight": 0.0})
    weight_array = F.lit([float(weight) for weight in weights])
    indexed_df = add_row_index(sources_df, Series(order=["source"]))
    return indexed_df.withColumn(
        "weight", weight_array[F.col("position") % len(weights)]
    ).drop("position")


def _water_fill(sources_df: DataFrame, share: float, max_epochs: int) -> Column:
    """Return each source's target at the level (words per unit weight) that exhausts the budget."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return F.least(cap, weight * level)
        level = next_level


def _find_sampling_cutoffs(doc_sizes_df: DataFrame, budgets_df: DataFrame) -> DataFrame:
    """Return the hash cutoff that keeps each source within its word budget, and the remaining gap.

    Cumulative word counts locate the bucket containing the cutoff, so only that bucket is sorted.
    """

    def sum_preceding_words(order_column: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy("source").orderBy(order_column)
        ) - F.col("words")

    word_count = F.sum("size").alias("words")
    bucketed_df = doc_sizes_df.withColumn("bucket", F.shiftright("draw", BUCKET_SHIFT))
    bucket_sizes_df = bucketed_df.groupBy("source", "bucket").agg(word_count)
    cutoff_buckets_df = materialize(
        join_on(bucket_sizes_df, budgets_df, ["source"])
        .withColumn("owed", F.col("owed") - sum_preceding_words("bucket"))
        .filter("owed > 0")
        .groupBy("source")
        .agg(F.max("bucket").alias("bucket"), F.min("owed").alias("owed"))
    )
    grouped_by_hash = join_on(
        bucketed_df, cutoff_buckets_df, ["source", "bucket"], "inner"
    ).groupBy(*cutoff_buckets_df.columns, "draw")
    return (
        grouped_by_hash.agg(word_count)
        .withColumn("gap", F.col("owed") - sum_preceding_words("draw") - F.col("words"))
        .groupBy("source")
        .agg(
            F.expr(
                f"max(if(gap >= 0, draw, shiftleft(bucket, {BUCKET_SHIFT}) - 1)) AS last_draw"
            ),
            F.expr("min(if(gap >= 0, gap, owed)) AS gap"),
        )
    )


def _select_top_up_documents(
    doc_sizes_df: DataFrame, cutoffs_df: DataFrame
) -> DataFrame:
    """Return the (source, draw) keys of documents past each source's cutoff that fill its gap.

    The cutoff is recomputed over the remaining documents no larger than the gap until none fit.
    Each iteration selects at least one. Finally, the smallest unselected document is added if
    doing so leaves the source at least as close to its target.
    """

    def join_and_filter(
        df: DataFrame, limits_df: DataFrame, condition: str
    ) -> DataFrame:
        joined_df = join_on(df, limits_df, ["source"], "inner")
        return joined_df.filter(condition).select("source", "draw", "size")

    # A document larger than twice the gap can neither fit nor reduce the error by overshooting.
    candidates_df = join_and_filter(
        doc_sizes_df, cutoffs_df, "draw > last_draw AND size > 0 AND size <= 2 * gap"
    )
    candidates_df = materialize(
        candidates_df.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    )
    cutoff_history = [cutoffs_df]
    selected_dfs = [candidates_df.limit(0)]
    while not (
        eligible_df := join_and_filter(
            candidates_df, cutoff_history[-1], "draw > last_draw AND size <= gap"
        )
    ).isEmpty():
        cutoff_history.append(
            materialize(
                _find_sampling_cutoffs(
                    eligible_df, cutoff_history[-1].selectExpr("source", "gap AS owed")
                )
            )
        )
        selected_dfs.append(
            join_and_filter(eligible_df, cutoff_history[-1], "draw <= last_draw")
        )

    top_up_df = union_all(selected_dfs).drop("size")
    gaps_df = union_all(cutoff_history).groupBy("source").agg(F.min("gap").alias("gap"))
    overshoot_df = join_and_filter(
        join_on(candidates_df, top_up_df, ["source", "draw"], "anti"),
        gaps_df,
        "size <= 2 * gap",
    )
    smallest_doc_hash = F.min_by("draw", F.struct("size", "draw")).alias("draw")
    return top_up_df.union(overshoot_df.groupBy("source").agg(smallest_doc_hash))

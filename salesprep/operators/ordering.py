"""Row indexes, running totals and ranks for series of any length."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesprep.functions.columns import column_by_name, quote_identifiers
from salesprep.operators.series import CHUNK_COLUMN, ChunkedSeries, Series

CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

OFFSET_COLUMNS = ("_before_chunk", "_in_chunk", "_in_series")


def with_chunk_offsets(
    labelled_df: DataFrame, df: DataFrame, chunks: ChunkedSeries, weight: Column
) -> DataFrame:
    """Add sums of ``weight`` in ``df`` over each row's preceding chunks, own chunk and series.

    For a series that is not split into chunks, ``_before_chunk`` is 0, and ``_in_chunk`` and
    ``_in_series`` are null.
    """
    if not chunks.has_cuts:
        null_long = F.lit(None).cast("long")
        return labelled_df.withColumns(
            {
                "_before_chunk": F.lit(0).cast("long"),
                "_in_chunk": null_long,
                "_in_series": null_long,
            }
        )
    window = chunks.across_chunks()
    by_chunk = chunks.label(chunks.cut_rows(df)).groupBy(
        *quote_identifiers(chunks.keys), CHUNK_COLUMN
    )
    offsets_df = by_chunk.agg(F.sum(weight).alias("_in_chunk")).withColumns(
        {
            "_before_chunk": F.sum("_in_chunk").over(
                window.rowsBetween(*PRECEDING_FRAME)
            ),
            "_in_series": F.sum("_in_chunk").over(window.rowsBetween(*UNBOUNDED_FRAME)),
        }
    )
    return chunks.attach(labelled_df, offsets_df).fillna({"_before_chunk": 0})


def add_row_index(
    df: DataFrame, series: Series, name: str = "position", length: str | None = None
) -> DataFrame:
    """Add a zero-based row index per series, and optionally a row count column named ``length``."""
    chunks = series.chunked(df)
    window = chunks.within_chunk()
    indexed_df = chunks.label(df).withColumns(
        {
            "_place": F.row_number().over(window) - 1,
            "_rows": F.count("*").over(window.rowsBetween(*UNBOUNDED_FRAME)),
        }
    )
    columns = {name: F.expr("_before_chunk + _place")}
    if length:
        columns[length] = F.coalesce("_in_series", "_rows")
    return (
        with_chunk_offsets(indexed_df, df, chunks, F.lit(1))
        .withColumns(columns)
        .drop(CHUNK_COLUMN, "_place", "_rows", *OFFSET_COLUMNS)
    )


def add_running_total(
    df: DataFrame, series: Series, column: str, name: str
) -> DataFrame:
    """Add the cumulative sum of an integer column within each series, including the current row."""
    chunks = series.chunked(df)
    weight = F.coalesce(column_by_name(column), F.lit(0))
    partial_sums_df = chunks.label(df).withColumn(
        "_so_far",
        F.sum(weight).over(chunks.within_chunk().rowsBetween(*CUMULATIVE_FRAME)),
    )
    return (
        with_chunk_offsets(partial_sums_df, df, chunks, weight)
        .withColumn(name, F.expr("_before_chunk + _so_far"))
        .drop(CHUNK_COLUMN, "_so_far", *OFFSET_COLUMNS)
    )


def values_at_ranks(
    df: DataFrame,
    series: Series,
    value: Column,
    ranks: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return one row per series with its keys, ``length`` and the ``value`` at each named rank.

    ``value`` is an expression over the key and order columns, and the ordering may have ties.
    Each rank is a function mapping the series length to a zero-based position. Duplicate rows
    are aggregated into counts before the shuffle, and for long series only the chunks that
    contain a requested rank are shuffled.
    """
    df = df.select(*quote_identifiers(series.columns))
    chunks = series.chunked(df)

    def build_rank_conditions(length: str, start: str, count: str) -> dict[str, Column]:
        end = F.expr(f"{start} + {count} - 1")
        return {
            name: rank_fn(F.col(length)).between(F.col(start), end)
            for name, rank_fn in ranks.items()
        }

    candidates_df = with_chunk_offsets(chunks.label(df), df, chunks, F.lit(1))
    if chunks.has_cuts:
        chunk_conditions = build_rank_conditions(
            "_in_series", "_before_chunk", "_in_chunk"
        )
        candidates_df = candidates_df.filter(
            reduce(or_, chunk_conditions.values(), F.isnull("_in_chunk"))
        )
    window = chunks.within_chunk()
    row_count = F.col("_copies")
    ranked_df = (
        candidates_df.groupBy(*quote_identifiers(candidates_df.columns))
        .agg(F.count("*").alias("_copies"))
        .withColumns(
            {
                "_rank": F.sum(row_count).over(window.rowsBetween(*CUMULATIVE_FRAME))
                + F.expr("_before_chunk - _copies"),
                "_length": F.coalesce(
                    "_in_series",
                    F.sum(row_count).over(window.rowsBetween(*UNBOUNDED_FRAME)),
                ),
            }
        )
    )
    row_conditions = build_rank_conditions("_length", "_rank", "_copies")
    return (
        ranked_df.filter(reduce(or_, row_conditions.values()))
        .groupBy(*quote_identifiers(series.keys))
        .agg(
            F.coalesce(F.max("_length"), F.lit(0)).alias("length"),
            *[
                F.max(F.when(condition, value)).alias(name)
                for name, condition in row_conditions.items()
            ],
        )
    )


def last_rows(df: DataFrame, series: Series, count: int) -> DataFrame:
    """Return the last ``count`` rows of each series. Intended for counts up to 1,000.

    Spark pushes limits of this size into each map task before the shuffle, so a long series
    shuffles only ``count`` rows per task.
    """
    row_number_desc = F.row_number().over(series.window(reverse=True))
    return (
        df.withColumn("_from_end", row_number_desc)
        .filter(f"_from_end <= {count:d}")
        .drop("_from_end")
    )

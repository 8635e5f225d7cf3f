"""Missing value imputation: constant, mean, forward fill and backward fill."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep.functions import moments
from salesprep.functions.columns import (
    as_name_tuple,
    nan_to_null,
    number,
    numeric_columns,
    nan_as_null,
    quote_identifiers,
)
from salesprep.operators.fitted import FITTED_COLUMN, FittedStatistics, fitted_statistic
from salesprep.operators.joins import join_on, join_tables, with_suffixes
from salesprep.operators.ordering import (
    UNBOUNDED_FRAME,
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
)
from salesprep.operators.series import CHUNK_COLUMN, ChunkedSeries, Series

FORWARD, BACKWARD = "forward", "backward"


def fill_constant(df: DataFrame, columns: Sequence[str], value: float = 0) -> DataFrame:
    """Fill missing values in ``columns`` with ``value``, ignoring columns not in ``df``."""
    present = [name for name in as_name_tuple(columns) if name in df.columns]
    return df.withColumns(
        {name: F.coalesce(nan_as_null(df, name), F.lit(value)) for name in present}
    )


def fill_mean(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Fill missing numeric values with the global or per-group mean.

    Defaults to all numeric columns not in ``by`` or ``exclude``. These columns are cast to
    double even if they have no missing values, so the schema never depends on the data.
    """
    by = as_name_tuple(by)
    if columns is None:
        columns = numeric_columns(df, exclude=[*by, *as_name_tuple(exclude)])
    means = [F.avg(number(df, name)).alias(name) for name in as_name_tuple(columns)]
    return (
        fill_fitted(
            df, FittedStatistics(df.groupBy(*quote_identifiers(by)).agg(*means), by)
        )
        if means
        else df
    )


def join_and_fill_mean(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
    exclude: Sequence[str] = (),
    match_nulls: bool = True,
) -> DataFrame:
    """Left join two tables and impute as in ``fill_mean``. ``by`` must be a subset of ``keys``.

    The means equal those of the joined rows, but are computed from one weighted, pre-aggregated
    row per join key to avoid joining the full fact table twice.
    """
    fact_df, lookup_df = with_suffixes(
        nan_to_null(fact_df, keys), nan_to_null(lookup_df, keys), keys
    )
    joined_df = join_tables(fact_df, lookup_df, keys, match_nulls=match_nulls)
    agg_exprs = [F.count("*").alias("_rows")]
    weights = {}
    for index, name in enumerate(numeric_columns(joined_df, exclude=[*by, *exclude])):
        weights[name] = "_rows" if name in lookup_df.columns else f"_values_{index}"
        if name not in lookup_df.columns:
            value = number(fact_df, name)
            agg_exprs += [F.avg(value).alias(name), F.count(value).alias(weights[name])]
    per_key_df = fact_df.groupBy(*quote_identifiers(keys)).agg(*agg_exprs)
    weighted_df = join_on(per_key_df, lookup_df, keys, match_nulls=match_nulls)
    means = [
        moments.weighted_mean(number(weighted_df, name), F.col(weight)).alias(name)
        for name, weight in weights.items()
    ]
    if not means:
        return joined_df
    return fill_fitted(
        joined_df,
        FittedStatistics(weighted_df.groupBy(*quote_identifiers(by)).agg(*means), by),
    )


def fill_fitted(df: DataFrame, fitted: FittedStatistics) -> DataFrame:
    """Impute numeric columns from same-named statistics, which may be fitted on historical data."""
    fill_exprs = {
        name: F.coalesce(number(df, name), fitted_statistic(name))
        for name in fitted.statistics
    }
    return fitted.attach(df).withColumns(fill_exprs).drop(FITTED_COLUMN)


def fill_forward(
    df: DataFrame, series: Series, columns: Sequence[str] | None = None
) -> DataFrame:
    """Forward fill missing values within each series, with no limit on gap length.

    Columns of any type are filled independently. Defaults to all but the key and order columns.
    """
    return _fill(df, series, columns, [FORWARD])


def fill_backward(
    df: DataFrame, series: Series, columns: Sequence[str] | None = None
) -> DataFrame:
    """Backward fill missing values within each series, with no limit on gap length."""
    return _fill(df, series, columns, [BACKWARD])


def fill_both_ways(
    df: DataFrame, series: Series, columns: Sequence[str] | None = None
) -> DataFrame:
    """Forward fill each series, then backward fill its leading missing values, using one sort."""
    return _fill(df, series, columns, [FORWARD, BACKWARD])


def _fill(
    df: DataFrame,
    series: Series,
    columns: Sequence[str] | None,
    directions: Sequence[str],
) -> DataFrame:
    if columns is None:
        columns = [name for name in df.columns if name not in series.columns]
    columns = as_name_tuple(columns)
    if set(columns) & set(series.columns):
        raise ValueError("the key and order columns of a series cannot be filled")
    if not columns:
        return df

    chunks = series.chunked(df)
    candidates_df = _with_nearest_in_chunk(df, chunks, columns, directions)
    sources = ["near"]
    if chunks.has_cuts:
        candidates_df = chunks.attach(
            candidates_df, _cross_chunk_fill_values(df, chunks, columns, directions)
        )
        sources.append("carried")
    fill_exprs = {
        name: F.coalesce(
            *[
                f"_{source}_{direction}_{index}"
                for direction in directions
                for source in sources
            ]
        )
        for index, name in enumerate(columns)
    }
    return candidates_df.withColumns(fill_exprs).selectExpr(
        *quote_identifiers(df.columns)
    )


def _with_nearest_in_chunk(
    df: DataFrame,
    chunks: ChunkedSeries,
    columns: Sequence[str],
    directions: Sequence[str],
) -> DataFrame:
    """Add a candidate fill value from the row's own chunk for each column and direction.

    A window frame from the current row to the end of the partition is quadratic in Spark, so
    backward fill uses a cumulative frame in reverse order. After a forward fill, only a chunk's
    leading nulls remain, and they all take its first non-null value.
    """
    window = chunks.within_chunk(reverse=directions[0] == BACKWARD)
    fill_specs = [
        (F.last, window.rowsBetween(*CUMULATIVE_FRAME)),
        (F.first, window.rowsBetween(*UNBOUNDED_FRAME)),
    ]
    nearest_exprs = {
        f"_near_{direction}_{index}": agg_fn(
            nan_as_null(df, name), ignorenulls=True
        ).over(frame)
        for direction, (agg_fn, frame) in zip(directions, fill_specs)
        for index, name in enumerate(columns)
    }
    is_last = F.isnull(F.lead(F.lit(0)).over(window))
    return chunks.label(df).withColumns(nearest_exprs | {"_is_last": is_last})


def _cross_chunk_fill_values(
    df: DataFrame,
    chunks: ChunkedSeries,
    columns: Sequence[str],
    directions: Sequence[str],
) -> DataFrame:
    """Return the fill values each chunk takes from other chunks, skipping all-null chunks.

    This requires a second sort of any series split into chunks. When all columns of a whole
    table are filled, Spark reuses the same shuffle for both sorts.
    """
    candidates_df = _with_nearest_in_chunk(
        chunks.cut_rows(df), chunks, columns, directions
    )
    fill_exprs = []
    for direction in directions:
        window = chunks.across_chunks(reverse=direction == BACKWARD).rowsBetween(
            *PRECEDING_FRAME
        )
        for index in range(len(columns)):
            boundary_value = F.last(f"_near_{direction}_{index}", ignorenulls=True)
            fill_exprs.append(
                boundary_value.over(window).alias(f"_carried_{direction}_{index}")
            )
    return candidates_df.filter("_is_last").select(
        *quote_identifiers(chunks.keys), CHUNK_COLUMN, *fill_exprs
    )

"""Lag, rolling and trend features. Offsets and window sizes are in rows, not days.

Define the features, then add them all with one shuffle and one sort::

    add_series_features(sales, series, Lags("quantity"), Rolling("quantity"), Trend("quantity"))
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product, zip_longest
from typing import Protocol

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from salesprep.functions.columns import (
    finite_or_null,
    nan_as_null,
    quote_identifiers,
    require_columns,
)
from salesprep.functions.frames import STATISTICS, SlidingFrames, Steps
from salesprep.operators.series import OVERLAP_COLUMN, Series

# Default lag offsets, rolling window sizes and trend window size.
DEFAULT_LAGS = (1, 7, 14, 30)
DEFAULT_WINDOWS = (7, 14, 30)
DEFAULT_TREND_WINDOW = 30


class SeriesFeature(Protocol):
    """A group of columns computed over a bounded window frame."""

    column: str

    @property
    def names(self) -> list[str]:
        """The names of the feature's output columns."""

    @property
    def reach(self) -> tuple[int, int]:
        """The numbers of preceding and following rows that the feature reads."""

    def steps(self, df: DataFrame, window: WindowSpec) -> Steps:
        """Return the columns to add as projection steps; each may reference earlier steps."""


@dataclass(frozen=True)
class Lags:
    """``{column}_lag_{k}``: the value k rows earlier, with the same type. Negative k is a lead."""

    column: str
    lags: Sequence[int] = DEFAULT_LAGS

    @property
    def names(self) -> list[str]:
        return [f"{self.column}_lag_{lag}" for lag in self.lags]

    @property
    def reach(self) -> tuple[int, int]:
        return max([0, *self.lags]), -min([0, *self.lags])

    def steps(self, df: DataFrame, window: WindowSpec) -> Steps:
        value = nan_as_null(df, self.column)
        return [
            {
                name: F.lag(value, k).over(window)
                for name, k in zip(self.names, self.lags)
            }
        ]


@dataclass(frozen=True)
class Rolling:
    """``{column}_rolling_{statistic}_{n}`` over the current row and up to n - 1 preceding rows.

    Missing and infinite values are skipped; the sample standard deviation needs two values.
    The frame includes the value to be predicted (target leakage) unless ``lag`` shifts it back
    by that many rows, in which case the columns are named ``{column}_lag_{lag}_rolling_...``.
    """

    column: str
    windows: Sequence[int] = DEFAULT_WINDOWS
    statistics: Sequence[str] = STATISTICS
    lag: int = 0

    def __post_init__(self) -> None:
        if min(self.windows, default=1) < 1:
            raise ValueError(
                f"rolling windows need at least one row, not {list(self.windows)}"
            )
        if not set(self.statistics) <= set(STATISTICS):
            raise ValueError(
                f"unknown statistic in {self.statistics}: choose from {STATISTICS}"
            )
        if self.lag < 0:
            raise ValueError(
                f"a rolling frame cannot lie in the future, but lag is {self.lag}"
            )

    @property
    def names(self) -> list[str]:
        return [
            self._name(statistic, size)
            for size in self.windows
            for statistic in self.statistics
        ]

    @property
    def reach(self) -> tuple[int, int]:
        return max(self.windows, default=1) - 1 + self.lag, 0

    def steps(self, df: DataFrame, window: WindowSpec) -> Steps:
        prefix = f"_frame_{df.columns.index(self.column)}_{self.lag}"
        frames = SlidingFrames(finite_or_null(self.column), window, self.lag, prefix)
        for size, statistic in product(self.windows, self.statistics):
            frames.add(self._name(statistic, size), statistic, size)
        return frames.steps

    def _name(self, statistic: str, size: int) -> str:
        base_name = f"{self.column}_lag_{self.lag}" if self.lag else self.column
        return f"{base_name}_rolling_{statistic}_{size}"


@dataclass(frozen=True)
class Trend:
    """``{column}_trend``: the least-squares slope per row over the last ``window`` rows.

    It is null for the first row of a series and wherever the frame contains a missing value.
    """

    column: str
    window: int = DEFAULT_TREND_WINDOW

    def __post_init__(self) -> None:
        if self.window < 2:
            raise ValueError(
                f"a slope needs a window of at least 2 rows, not {self.window}"
            )

    @property
    def names(self) -> list[str]:
        return [f"{self.column}_trend"]

    @property
    def reach(self) -> tuple[int, int]:
        return self.window - 1, 0

    def steps(self, df: DataFrame, window: WindowSpec) -> Steps:
        value = finite_or_null(self.column)
        frame = window.rowsBetween(1 - self.window, 0)
        has_no_nulls = F.count(value).over(frame) == F.least("_row", F.lit(self.window))
        slope = F.regr_slope(value, "_row").over(frame)
        return [
            {"_row": F.row_number().over(window)},
            {self.names[0]: F.when(has_no_nulls, slope)},
        ]


def add_series_features(
    df: DataFrame, series: Series, *features: SeriesFeature
) -> DataFrame:
    """Add the feature columns, replacing existing columns of the same name.

    Features are computed independently for each series, and long series are split across
    multiple tasks.
    """
    require_columns(df, [feature.column for feature in features])
    if not features:
        return df
    back, ahead = map(max, zip(*[feature.reach for feature in features]))
    chunked = series.chunked(df, back, ahead)
    window = chunked.within_chunk()

    result_df = chunked.label_and_lend(df)
    for steps in zip_longest(
        *[feature.steps(df, window) for feature in features], fillvalue={}
    ):
        result_df = result_df.withColumns(
            {name: expr for step in steps for name, expr in step.items()}
        )
    output_columns = [
        *df.columns,
        *[name for feature in features for name in feature.names],
    ]
    return result_df.filter(f"NOT {OVERLAP_COLUMN}").selectExpr(
        *quote_identifiers(dict.fromkeys(output_columns))
    )

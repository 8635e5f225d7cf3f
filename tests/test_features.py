"""Example-based tests for lag, rolling, trend, calendar and interaction features."""

import random
import statistics
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException

from salesprep.operators import row_features
from salesprep.operators.row_features import parse_date_column
from salesprep.operators.series_features import (
    Lags,
    Rolling,
    Trend,
    add_series_features,
)
from tests.helpers import INDEX_ORDER_SERIES, column, near, make_series_df

SALES = [1, 3, 8, None, 10, 14, 12]


def test_lags_use_row_offsets_and_preserve_nulls_and_types(spark):
    lagged_df = add_series_features(
        make_series_df(spark, SALES, "long"), INDEX_ORDER_SERIES, Lags("v", [1, 0, -1])
    )
    assert column(lagged_df, "v_lag_1") == [None, 1, 3, 8, None, 10, 14]
    assert column(lagged_df, "v_lag_0") == SALES
    assert column(lagged_df, "v_lag_-1") == [3, 8, None, 10, 14, 12, None]
    assert dict(lagged_df.dtypes)["v_lag_1"] == "bigint"


@pytest.mark.parametrize("gap", [None, float("nan"), float("inf")])
def test_rolling_skips_missing_values_and_trend_propagates_them(spark, gap):
    df = make_series_df(spark, [gap if value is None else value for value in SALES])
    result = add_series_features(
        df, INDEX_ORDER_SERIES, Rolling("v", [3]), Trend("v", 3)
    ).cache()
    assert column(result, "v_rolling_mean_3") == near([1, 2, 4, 5.5, 9, 12, 12])
    assert column(result, "v_rolling_std_3") == near(
        [None, 1.414214, 3.605551, 3.535534, 1.414214, 2.828427, 2]
    )
    assert column(result, "v_rolling_min_3") == [1, 1, 1, 3, 8, 10, 10]
    assert column(result, "v_rolling_max_3") == [1, 3, 8, 8, 10, 14, 14]
    assert column(result, "v_trend") == near([None, 2, 3.5, None, None, None, 1])


@pytest.mark.parametrize("lag", [0, 2])
def test_large_rolling_windows_are_numerically_stable(spark, tiny_chunks, lag):
    rng = random.Random(1)
    values = [1e8 + rng.random() for _ in range(250)] + [None] * 60 + [0.1] * 200
    rolling = Rolling("v", [33, 36, 150], lag=lag)
    rows = sorted(
        add_series_features(
            make_series_df(spark, values), INDEX_ORDER_SERIES, rolling
        ).collect()
    )
    for i, row in enumerate(rows):
        expected = []
        for window_size in rolling.windows:
            end = max(0, i + 1 - lag)
            frame = [
                v for v in values[max(0, end - window_size) : end] if v is not None
            ]
            expected += [
                statistics.fmean(frame) if frame else None,
                statistics.stdev(frame) if len(frame) > 1 else None,
                min(frame, default=None),
                max(frame, default=None),
            ]
        actual = np.array([row[name] for name in rolling.names], float)
        np.testing.assert_allclose(
            actual, np.array(expected, float), rtol=1e-12, atol=1e-7
        )
    assert rows[-1][rolling.names[-3]] == 0


@pytest.mark.parametrize(
    "make",
    [
        lambda: Trend("v", 1),
        lambda: Rolling("v", [0]),
        lambda: Rolling("v", statistics=["median"]),
        lambda: Rolling("v", lag=-1),
    ],
)
def test_invalid_feature_parameters_raise(make):
    with pytest.raises(ValueError):
        make()


def test_supports_column_names_with_dots_and_spaces(spark):
    df = make_series_df(spark, [1, 2]).withColumnRenamed("v", "net sales.eur")
    result = add_series_features(
        df,
        INDEX_ORDER_SERIES,
        Lags("net sales.eur", [1]),
        Rolling("net sales.eur", [40], ["mean"]),
    )
    assert sorted(map(tuple, result.collect())) == [(0, 1, None, 1), (1, 2, 1, 1.5)]


def test_parses_only_valid_dates_in_exact_format(spark):
    valid = ["2020-02-29", "0001-01-01", "9999-12-31", "1582-10-10"]
    invalid = [
        "2021-02-29",
        "2021-3-7",
        "20210307",
        "",
        " 2021-03-07",
        "2021-03-07T",
        "0000-01-01",
    ]
    parsed_df = parse_date_column(
        make_series_df(spark, [*valid, *invalid, None], "string"), "v"
    )
    assert column(parsed_df) == [*map(date.fromisoformat, valid), *[None] * 8]


def test_custom_pattern_parses_timestamps_in_dst_gap(spark):
    df = make_series_df(spark, ["10/03/2024 02:30", "soon"], "string")
    parsed_df = parse_date_column(
        df, "v", to="timestamp_ntz", pattern="dd/MM/yyyy HH:mm"
    )
    assert column(parsed_df) == [datetime(2024, 3, 10, 2, 30), None]


def test_strict_parsing_raises_on_invalid_dates_but_allows_nulls(spark):
    df_with_nulls = make_series_df(spark, ["2021-01-03", None], "string")
    assert column(parse_date_column(df_with_nulls, "v", strict=True)) == [
        date(2021, 1, 3),
        None,
    ]
    with pytest.raises(PySparkException, match="unreadable date in v: week 14"):
        parse_date_column(
            make_series_df(spark, ["week 14"], "string"), "v", strict=True
        ).collect()


def test_parsing_is_noop_for_date_typed_column(spark):
    df = make_series_df(spark, [date(2021, 1, 3)], "date")
    assert parse_date_column(df, "v", to="timestamp_ntz") is df


def test_calendar_features_use_iso_week_and_calendar_year(spark):
    df = make_series_df(spark, ["2021-01-03", "2024-12-30", None], "string")
    result = row_features.add_weekend_flag(row_features.add_calendar(df, "v"), "v")
    assert [row[2:] for row in sorted(result.collect())] == [
        (2021, 1, 53, 6, 1, 1),
        (2024, 12, 1, 0, 4, 0),
        (None, None, None, None, None, 0),
    ]


def test_seasonal_features_on_leap_day(spark):
    row = row_features.add_seasons(
        make_series_df(spark, ["2020-02-29"], "string"), "v"
    ).first()
    assert row[2:] == near((60, 9, 2, 1, 5, 0.866025, 0.5, -0.974928, -0.222521))


def test_interactions_support_chaining_widen_types_and_skip_missing_columns(spark):
    df = spark.createDataFrame(
        [(100_000, 0.5, True), (2, float("nan"), False)],
        "a int, b double, flag boolean",
    )
    pairs = [("a", "a"), ("a_x_a", "b"), ("a", "absent"), ("a", "flag")]
    result = row_features.add_interactions(df, pairs)
    assert result.columns[3:] == ["a_x_a", "a_x_a_x_b", "a_x_flag"]
    assert [dtype for _, dtype in result.dtypes[3:]] == ["bigint", "double", "bigint"]
    assert [row[3:] for row in result.collect()] == [
        (10**10, 5e9, 100_000),
        (4, None, 0),
    ]

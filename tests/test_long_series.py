"""Tests that chunking a series does not change results, using pandas as the reference."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesprep.operators.filling import (
    fill_backward,
    fill_both_ways,
    fill_forward,
    fill_mean,
)
from salesprep.operators.ordering import add_row_index, add_running_total, last_rows
from salesprep.operators.series import CHUNK_COLUMN, Series
from salesprep.operators.series_features import (
    Lags,
    Rolling,
    Trend,
    add_series_features,
)
from tests.helpers import INDEX_ORDER_SERIES, column, make_series_df

pytestmark = pytest.mark.usefixtures("tiny_chunks")

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", None, None, "rare"]),
        st.none() | st.integers(0, 5),
        st.none() | st.none() | st.integers(-50, 50).map(float) | st.just(float("nan")),
    ),
    min_size=40,
    max_size=120,
)
KEYS = st.sampled_from([(), ("k",)])


def tables(spark, rows, keys):
    """Return a Spark DataFrame, its Series spec and the equivalent sorted pandas groupby."""
    indexed_rows = [(i, *row) for i, row in enumerate(rows)]
    df = spark.createDataFrame(indexed_rows, "i long, k string, day int, v double")
    pandas_df = pd.DataFrame(indexed_rows, columns=df.columns).astype(
        {"day": float, "v": float}
    )
    pandas_df["group"] = pandas_df["k"].fillna("null") if keys else ""
    return (
        df,
        Series(keys, ("day", "i")),
        pandas_df.sort_values(["day", "i"]).groupby("group")["v"],
    )


def assert_columns_close(df, **expected):
    actual = df.toPandas().sort_values("i")
    for name, values in expected.items():
        np.testing.assert_allclose(
            actual[name].astype(float), values.sort_index(), atol=1e-5, err_msg=name
        )


@given(ROWS, KEYS)
def test_row_index_and_running_total_match_pandas(spark, rows, keys):
    df, series, grouped = tables(spark, rows, keys)
    integer_df = df.withColumn("n", F.col("v").try_cast("long"))
    chunks = series.chunked(df)
    assert_columns_close(
        add_row_index(
            add_running_total(integer_df, chunks, "n", "total"), chunks, length="length"
        ),
        position=grouped.cumcount(),
        length=grouped.transform("size"),
        total=grouped.transform(lambda v: v.fillna(0).cumsum()),
    )


@given(ROWS, KEYS)
def test_fills_match_pandas(spark, rows, keys):
    df, series, grouped = tables(spark, rows, keys)
    chunks = series.chunked(df)
    assert_columns_close(fill_forward(df, chunks, ["v"]), v=grouped.ffill())
    assert_columns_close(fill_backward(df, chunks, ["v"]), v=grouped.bfill())
    assert_columns_close(
        fill_both_ways(df, chunks, ["v"]), v=grouped.ffill().fillna(grouped.bfill())
    )


@given(ROWS, KEYS, st.integers(1, 6), st.integers(1, 6))
def test_lag_lead_and_window_features_match_pandas(spark, rows, keys, lag, lead):
    df, series, grouped = tables(spark, rows, keys)
    features = (
        Lags("v", [lag, -lead]),
        Rolling("v", [4], ["mean", "std"]),
        Trend("v", 2),
    )
    assert_columns_close(
        add_series_features(df, series, *features),
        **{f"v_lag_{lag}": grouped.shift(lag), f"v_lag_{-lead}": grouped.shift(-lead)},
        v_rolling_mean_4=grouped.transform(lambda v: v.rolling(4, 1).mean()),
        v_rolling_std_4=grouped.transform(lambda v: v.rolling(4, 1).std()),
        v_trend=grouped.diff(),
    )


def test_fill_propagates_across_all_null_chunks(spark):
    df = make_series_df(spark, [None] * 30 + [7] + [None] * 40)
    assert column(fill_forward(df, INDEX_ORDER_SERIES)) == [None] * 30 + [7] * 41
    assert column(fill_both_ways(df, INDEX_ORDER_SERIES)) == [7] * 71


def test_only_long_series_are_chunked(spark):
    df = spark.range(120).selectExpr("id AS i", "if(id < 60, NULL, id) AS k")
    chunked_df = Series("k", "i").chunked(df).label(df)
    chunk_sizes = chunked_df.groupBy("k", CHUNK_COLUMN).count().collect()
    assert max(row["count"] for row in chunk_sizes) == 5
    assert {row.k for row in chunk_sizes if row[CHUNK_COLUMN] is not None} == {None}


def test_chunk_boundaries_are_not_reused_for_longer_lookback(spark):
    df = make_series_df(spark, range(80))
    lagged_df = add_series_features(
        df, INDEX_ORDER_SERIES.chunked(df, back=1), Lags("v", [12])
    )
    assert column(lagged_df, "v_lag_12") == [None] * 12 + list(range(68))


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("string", lambda n: f'é"\\{n:03d}'),
        ("date", lambda n: date(1582, 10, 1) + timedelta(n)),
        (
            "timestamp_ntz",
            lambda n: datetime(2024, 3, 10, 2, 30) + timedelta(microseconds=n),
        ),
        (
            "timestamp",
            lambda n: datetime(2024, 11, 3, 9) + timedelta(microseconds=n - 20),
        ),
        ("decimal(30, 20)", lambda n: 1 + Decimal(n) / 10**20),
        ("double", lambda n: 1 + n * 2.0**-52),
        ("long", lambda n: 2**62 + n),
    ],
)
def test_chunk_boundaries_are_exact_for_all_order_column_types(spark, kind, value):
    df = make_series_df(spark, [value(n) for n in range(40)], kind)
    lagged_df = add_series_features(df, Series(order="v"), Lags("i", [2]))
    assert column(lagged_df, "i_lag_2") == [None, None, *range(38)]


def test_last_rows_sorts_nulls_last(spark):
    df = make_series_df(spark, [3, None, 1, 2])
    assert column(last_rows(df, Series(order="v"), 2)) == [3, None]


def test_series_raises_on_missing_order_or_columns(spark):
    with pytest.raises(ValueError, match="order column"):
        Series("store")
    with pytest.raises(ValueError, match="lacks the column"):
        add_row_index(make_series_df(spark, [1]), Series("store", "i"))


def test_chunk_boundaries_support_dates_beyond_four_digit_years(spark):
    df = spark.range(60).selectExpr(
        "id AS i", "date_from_unix_date(int(id - 30) * 200000) AS day"
    )
    lagged_df = add_series_features(df, Series(order="day"), Lags("i", [2])).drop("day")
    assert column(lagged_df, "i_lag_2") == [None, None, *range(58)]

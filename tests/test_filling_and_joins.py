"""Example-based tests for missing-value imputation and joins."""

from collections import Counter

import pytest

from salesprep.operators import filling
from salesprep.operators.joins import audit_join, join_tables
from tests.helpers import INDEX_ORDER_SERIES, column, get_executed_plan, make_series_df

NAN = float("nan")


def test_forward_and_backward_fill(spark):
    df = make_series_df(spark, [None, 2, NAN, 5, None])
    forward_filled_df = filling.fill_forward(df, INDEX_ORDER_SERIES)
    assert column(forward_filled_df) == [None, 2, 2, 5, 5]
    assert column(filling.fill_forward(forward_filled_df, INDEX_ORDER_SERIES)) == [
        None,
        2,
        2,
        5,
        5,
    ]
    assert column(filling.fill_backward(df, INDEX_ORDER_SERIES)) == [2, 2, 5, 5, None]
    assert column(filling.fill_both_ways(df, INDEX_ORDER_SERIES)) == [2, 2, 2, 5, 5]


def test_filling_series_order_column_raises(spark):
    with pytest.raises(ValueError, match="cannot be filled"):
        filling.fill_forward(make_series_df(spark, [1]), INDEX_ORDER_SERIES, ["i"])


def test_mean_fill_does_not_truncate_and_skips_non_numeric_columns(spark):
    df = spark.createDataFrame(
        [(0, 1, None, None, True), (1, 2, None, "a", None), (2, None, NAN, "b", False)],
        "i long, v long, nothing double, text string, flag boolean",
    )
    assert sorted(map(tuple, filling.fill_mean(df, exclude=["i"]).collect())) == [
        (0, 1.0, None, None, True),
        (1, 2.0, None, "a", None),
        (2, 1.5, None, "b", False),
    ]


def test_mean_fill_after_join_weights_values_by_joined_row_count(spark):
    sales_df = spark.createDataFrame(
        [(1, 2), (1, 4), (1, None), (2, 10), (3, 4)], "k int, sold int"
    )
    products_df = spark.createDataFrame(
        [(1, 10), (2, 30), (2, None), (9, 999)], "k int, price int"
    )
    # Product 2 is listed twice, so its sale counts twice: (2 + 4 + 10 + 10 + 4) / 5 = 6.
    # Product 1 has three sales, so its price counts three times: (3 * 10 + 30) / 4 = 15.
    assert sorted(
        filling.join_and_fill_mean(
            sales_df, products_df, ["k"], exclude=["k"]
        ).collect()
    ) == [
        (1, 2, 10),
        (1, 4, 10),
        (1, 6, 10),
        (2, 10, 15),
        (2, 10, 30),
        (3, 4, 15),
    ]


def test_constant_fill_skips_missing_columns(spark):
    filled_df = filling.fill_constant(
        make_series_df(spark, [None, NAN, -3]), ["v", "markdown5"]
    )
    assert filled_df.columns == ["i", "v"]
    assert column(filled_df) == [0, 0, -3]


def test_join_handles_null_keys_duplicate_keys_and_overlapping_columns(spark):
    left_df = make_series_df(spark, [1, 2, None])
    right_df = make_series_df(spark, [1, 1, NAN])
    joined_df = join_tables(left_df, right_df, "v", "inner")
    assert joined_df.columns == ["i_x", "v", "i_y"]
    assert Counter(map(tuple, joined_df.collect())) == Counter(
        [(0, 1, 0), (0, 1, 1), (2, None, 2)]
    )
    assert join_tables(left_df, right_df, "v").count() == 4
    assert join_tables(left_df, right_df, "v", "inner", match_nulls=False).count() == 2
    assert audit_join(left_df, right_df, "v").first().asDict() == {
        "left_rows": 3,
        "unmatched_rows": 1,
        "multiplied_rows": 1,
        "null_key_rows": 1,
        "unused_right_rows": 0,
        "result_rows": 4,
    }


@pytest.mark.parametrize("match_nulls", [True, False])
def test_salting_skewed_right_side_preserves_join_result(
    spark, tiny_chunks, match_nulls
):
    left_rows = [(None, 0), (1, 1), (1, 1), (2, 2), (3, 3), (9, 4)]
    right_rows = (
        [(None, n) for n in range(30)]
        + [(1, n) for n in range(20)]
        + [(2, 0)] * 20
        + [(3, 0)]
    )
    expected = Counter()
    for key, a in left_rows:
        matches = [
            b
            for right_key, b in right_rows
            if right_key == key and (match_nulls or key is not None)
        ]
        expected.update((key, a, b) for b in matches or [None])
    joined_df = join_tables(
        spark.createDataFrame(left_rows, "k int, a int"),
        spark.createDataFrame(right_rows, "k int, b int"),
        "k",
        match_nulls=match_nulls,
    )
    assert Counter(map(tuple, joined_df.collect())) == expected
    assert "_tile" in get_executed_plan(joined_df)


def test_invalid_join_arguments_raise(spark):
    df = make_series_df(spark, [1])
    with pytest.raises(ValueError, match="unknown join type"):
        join_tables(df, df, "v", "cross")
    with pytest.raises(ValueError, match="at least one key"):
        join_tables(df, df, [])
    with pytest.raises(ValueError, match="right table lacks"):
        join_tables(df, df.drop("v"), "v")

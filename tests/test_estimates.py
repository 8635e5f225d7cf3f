"""Tests that approximate quantile jobs stay within their error bounds against exact values."""

import numpy as np
import pytest
from salesprep.plans.outliers import approx_cap_outliers, approx_iqr_bounds_by_store
from tests.comparison import run_sql

RANK_ERROR = 0.001


@pytest.fixture(params=["medium_source", "odd_source", "empty_source"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, values, quantile):
    if not len(values):
        assert estimate is None
        return
    values = np.asarray(values)
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + RANK_ERROR) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - RANK_ERROR) * len(values) - 1


def test_approx_iqr_bounds_by_store(spark, source):
    sql = """SELECT store_id, list(revenue) FILTER (NOT isnan(revenue)) AS v
             FROM product_sales GROUP BY 1"""
    revenues = {
        row["store_id"]: row["v"] or [] for row in run_sql(source, sql).to_pylist()
    }
    store_bounds = approx_iqr_bounds_by_store(spark, source).collect()
    assert len(store_bounds) == len(revenues)
    for row in store_bounds:
        assert row.value_count == len(revenues[row.store_id])
        assert_near_rank(row.q1, revenues[row.store_id], 0.25)
        assert_near_rank(row.q3, revenues[row.store_id], 0.75)
        if row.value_count:
            margin = 1.5 * (row.q3 - row.q1)
            assert (row.lower_bound, row.upper_bound) == (
                row.q1 - margin,
                row.q3 + margin,
            )


def test_approx_cap_outliers(spark, source):
    result = approx_cap_outliers(spark, source).toPandas()
    assert len(result) == run_sql(source, "SELECT row_id FROM dept_sales").num_rows
    assert len(result.groupby(["q1", "q3"])) == min(1, len(result))
    for (q1, q3), group in result.groupby(["q1", "q3"]):
        assert_near_rank(q1, group.weekly_sales.dropna(), 0.25)
        assert_near_rank(q3, group.weekly_sales.dropna(), 0.75)
        margin = 1.5 * (q3 - q1)
        expected = group.weekly_sales.clip(q1 - margin, q3 + margin)
        np.testing.assert_allclose(group.capped_sales, expected)

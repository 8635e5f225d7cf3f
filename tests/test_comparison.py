"""Test that the row comparison helper used by other tests detects differences."""

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows

ROWS = {"k": [1, 1, 2], "v": [0.5, 0.5, None], "x": [[1.0, None], [1.0, None], []]}


def test_ignores_row_order_and_floating_point_noise():
    noisy = pa.table(ROWS | {"v": [0.5 + 1e-12, 0.5, None]})
    assert_same_rows(noisy.take([2, 0, 1]), pa.table(ROWS))


@pytest.mark.parametrize(
    "change",
    [
        {"k": [1, 2, 2]},
        {"k": [1.0, 1.0, 2.0]},
        {"v": [0.5, 0.500001, None]},
        {"v": [0.5, 0.5, float("nan")]},
        {"x": [[1.0, None], [None, 1.0], []]},
        {"x": [[1.0, None], [1.0], [None]]},
    ],
)
def test_detects_value_and_type_differences(change):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(ROWS | change), pa.table(ROWS))

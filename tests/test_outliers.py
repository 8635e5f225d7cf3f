"""Tests for outlier detection and handling."""

import random
import statistics

import pytest
from salesprep.operators.repeated_outliers import mark_repeated_outliers
from salesprep.sizing import CHUNK_ROWS_SETTING
from tests.helpers import column

SKEWED_VALUES = [1, 2, 3, 4, 5, 100, None]
SPIKE_VALUES = [0] * 11 + [12, None]


def compute_removal_passes(values: dict[int, float]) -> dict[int, int]:
    removal_passes, pass_number = {}, 0
    while len(set(values.values())) > 1:
        mean, stddev = statistics.fmean(values.values()), statistics.stdev(
            values.values()
        )
        outliers = {i for i, value in values.items() if abs(value - mean) > 3 * stddev}
        if not outliers:
            break
        pass_number += 1
        removal_passes |= dict.fromkeys(outliers, pass_number)
        values = {i: value for i, value in values.items() if i not in outliers}
    return removal_passes


@pytest.mark.parametrize("chunk_rows", [100, 10_000])
@pytest.mark.parametrize("by", [[], ["k"]])
def test_iterative_outlier_removal_matches_brute_force(spark, chunk_rows, by):
    session = spark.newSession()
    session.conf.set(CHUNK_ROWS_SETTING, chunk_rows)
    rng = random.Random(3)
    groups = {
        None: [rng.lognormvariate(0, 0.7) for _ in range(300)] + [None, -40.0],
        2**60: [rng.gauss(0, 1) for _ in range(40)] + [30.0, 1e3, 1e5],
        2**60 + 1: [1e5],
        2: [0.1] * 200,
        3: [None, float("nan")],
    }
    rows = [
        (i, *row) for i, row in enumerate((k, v) for k in groups for v in groups[k])
    ]
    expected = {}
    for group in groups if by else ["all"]:
        values = {
            i: v for i, k, v in rows if v is not None and v == v and group in (k, "all")
        }
        expected |= compute_removal_passes(values)

    df = session.createDataFrame(rows, "i int, k long, v double")
    marked_df = mark_repeated_outliers(df, "v", by)
    assert max(expected.values()) >= 3
    assert column(marked_df, "removed_in_pass") == [
        expected.get(i) for i in range(len(rows))
    ]

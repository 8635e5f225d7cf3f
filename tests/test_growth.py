"""Tests that task count, not task size, scales with the input and per-row cost stays low."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from salesprep.forecasting import demand
from salesprep.operators.series_features import Rolling, add_series_features
from salesprep.plans import features
from salesprep.storage.folders import Folder
from salesprep.streaming.feeds import ArrivalFeed
from salesprep.tuning import PARTITIONS_SETTING
from tests.helpers import INDEX_ORDER_SERIES, get_executed_plan, make_series_df

SLIDING_AGGREGATE_PATTERN = re.compile(
    r"(avg|stddev_samp|collect_list)\([^\n]*windowspec"
)
MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def written(monkeypatch):
    """Capture DataFrames written to Parquet and patch folder sizes so small inputs appear large."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    monkeypatch.setattr(
        "salesprep.storage.folders.Folder.size_of", lambda *_: 44 * 1024 * 1024
    )
    return written_dfs


def get_config_values(dfs, key: str) -> set[int]:
    return {int(df.sparkSession.conf.get(key)) for df in dfs}


def test_small_rolling_windows_are_numerically_stable(spark, tiny_chunks):
    rng = random.Random(1)
    values = [1e8 + rng.random() for _ in range(60)] + [None] * 35 + [0.1] * 40
    rolling = Rolling("v", [30], ["std"], lag=1)
    rows = sorted(
        add_series_features(
            make_series_df(spark, values), INDEX_ORDER_SERIES, rolling
        ).collect()
    )
    for i, (_, _, stddev) in enumerate(rows):
        frame = [v for v in values[max(0, i - 30) : i] if v is not None]
        if len(frame) > 1:
            expected = np.std(np.array(frame) - frame[0], ddof=1)
            assert stddev == pytest.approx(expected, rel=1e-12, abs=0)
        else:
            assert stddev is None


def test_demand_summary_avoids_sliding_aggregates_and_higher_order_functions(spark):
    daily_df = make_series_df(spark, [900, *range(1, 37)]).selectExpr(
        "i", "v AS quantity", "0.25D AS discount", "DATE '2024-01-01' + int(i) AS date"
    )
    samples_df = demand.summarise_samples(daily_df, INDEX_ORDER_SERIES)
    plan = get_executed_plan(samples_df)
    assert not SLIDING_AGGREGATE_PATTERN.search(plan) and "lambda" not in plan
    (sample,) = samples_df.collect()
    assert (sample.level, sample.recent, sample.usual_discount) == (
        15.5,
        10.5 / 15.5,
        0.25,
    )
    assert [target.quantity for target in sample.targets] == list(range(30, 37))


@pytest.mark.parametrize("batches", [1, 7, 8])
def test_batch_assignment_avoids_linear_search(spark, written, tmp_path, batches):
    df = spark.range(batches).selectExpr(
        "id", "timestampadd(DAY, id, TIMESTAMP_NTZ '2024-01-01') AS received_at"
    )
    feed = ArrivalFeed(Folder(spark, tmp_path), df, batches)
    assignments = [
        (batch, row.id)
        for batch in feed.deliver()
        for row in feed.read(batch).collect()
    ]
    assert assignments == [(n, n) for n in range(batches)]
    assert "lambda" not in get_executed_plan(written[0])


def test_feature_table_reuses_lags_and_scales_partitions_with_input_size(
    spark, odd_source, written
):
    features.product_feature_table(spark, odd_source)
    assert not SLIDING_AGGREGATE_PATTERN.search(get_executed_plan(written[0]))
    assert get_config_values(written, PARTITIONS_SETTING) == {11}

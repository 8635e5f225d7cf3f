"""Tests that physical plans scale to large tables, even when a hot key has a third of the rows."""

import re

import pytest
from pyspark.sql import functions as F

from salesprep.operators.filling import fill_backward, fill_forward, fill_mean
from salesprep.operators.ordering import last_rows
from salesprep.operators.series import Series
from salesprep.operators.series_features import (
    Lags,
    Rolling,
    Trend,
    add_series_features,
)
from salesprep.plans import features, outliers, preparation, scaling
from tests.helpers import get_executed_plan

ROWS = 120_000
BY_KEY = Series("k", ("day", "i"))
WHOLE_TABLE = Series(order=("day", "i"))


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows have a null key and the same day.

    Its session disables automatic broadcast joins and lowers AQE size thresholds to suit the data.
    """
    session = spark.newSession()
    for key, value in {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }.items():
        session.conf.set(key, value)
    return session.range(ROWS, numPartitions=16).selectExpr(
        "id AS i",
        "if(id % 3 = 0, NULL, id % 1000) AS k",
        "if(id % 3 = 0, 0, id DIV 1000) AS day",
        "nullif(double(hash(id) % 1000), 0) AS v",
    )


def count_rows_per_task(df, output_dir) -> list[int]:
    df.write.parquet(str(output_dir / "result"))
    written_df = df.sparkSession.read.parquet(str(output_dir / "result"))
    return [
        row["count"]
        for row in written_df.groupBy(F.input_file_name()).count().collect()
    ]


@pytest.mark.parametrize(
    "job",
    [
        preparation.merge_sales_inventory,
        preparation.join_features,
        preparation.prepare_store_sales,
    ],
)
def test_join_key_skewed_on_both_sides_is_distributed_across_tasks(
    lopsided, tmp_path, job
):
    session = lopsided.sparkSession
    keys = ("store", "dept", "store_id", "product_id")
    df = session.range(5000, numPartitions=1).selectExpr(
        "id AS row_id",
        "'2024-01-05' AS date",
        *[f"if(id < 600, NULL, id) AS {k}" for k in keys],
    )
    for name in ("product_sales", "inventory", "dept_sales", "store_features"):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    df.select("row_id", "store").dropna().write.parquet(
        str(tmp_path / "stores.parquet")
    )

    rows_per_task = count_rows_per_task(job(session, str(tmp_path)), tmp_path)
    assert (
        sum(rows_per_task) == 600 * 600 + 4400
        and max(rows_per_task) < sum(rows_per_task) / 6
    )
    assert job(session, str(tmp_path), match_nulls=False).count() <= 5000


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_short_series_features_share_one_shuffle_and_sort(spark):
    df = spark.range(50_000).selectExpr(
        "id AS i", "id % 500 AS k", "id AS day", "double(id) AS v"
    )
    feature_specs = Lags("v"), Rolling("v", [7, 365]), Rolling("v", lag=1), Trend("v")
    plan = get_executed_plan(
        add_series_features(df, BY_KEY, *feature_specs).filter("v < 0")
    )
    assert (count_shuffles(plan), plan.count(" Sort [")) == (1, 1)
    assert "Python" not in plan and "Generate" not in plan


@pytest.mark.parametrize(
    "job",
    [
        outliers.cap_outliers_iqr,
        outliers.remove_outliers_zscore,
        preparation.prepare_sales_without_products,
        scaling.standard_scale_holdout,
    ],
)
def test_global_statistics_are_applied_without_shuffle_or_join(
    spark, small_source, job
):
    plan = get_executed_plan(job(spark, small_source))
    assert count_shuffles(plan) == 0 and "Join" not in plan


def test_global_fill_joins_and_shuffles_input_once(spark, small_source):
    plan = get_executed_plan(preparation.prepare_store_sales(spark, small_source))
    assert "ReusedExchange" in plan and plan.count("FileScan") == 3


def test_predicate_pushdown_and_column_pruning(spark, small_source):
    plan = get_executed_plan(
        preparation.store_department_history(spark, small_source, store=2, dept=3)
    )
    assert "EqualTo(store,2)" in plan and "EqualTo(dept,3)" in plan
    plan = get_executed_plan(features.lag_features_whole_table(spark, small_source))
    assert "ReadSchema: struct<row_id:bigint,date:date,revenue:double>" in plan


def test_last_rows_applies_window_group_limit_before_shuffle(lopsided):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(last_rows(lopsided, BY_KEY, 3)),
    )

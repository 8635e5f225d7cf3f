"""End-to-end job tests on small inputs with hand-calculated expected values."""

from datetime import date, datetime

import pyarrow as pa
import pytest

from salesprep.plans import (
    deliveries,
    features,
    forecasts,
    outliers,
    preparation,
)
from tests import odd_tables
from tests.helpers import column, near

SCHEMAS = {name: table.schema for name, table in odd_tables.build().items()}
DEFAULTS = {
    "store": 1,
    "dept": 1,
    "store_id": 1,
    "product_id": 1,
    "folder": "drop",
    "file_id": 1,
}


@pytest.fixture
def source_of(tmp_path):
    """Return a factory that writes source tables with sequential row IDs; omitted tables are empty."""

    def write_source(**rows_by_table: list[dict]) -> str:
        tables = {}
        defaults = DEFAULTS | {"received_at": datetime(2024, 2, 1)}
        for name, schema in SCHEMAS.items():
            rows = [
                defaults | {"row_id": row_id} | row
                for row_id, row in enumerate(rows_by_table.get(name, []))
            ]
            tables[name] = pa.Table.from_pylist(rows, schema)
        return odd_tables.write(tmp_path, tables)

    return write_source


def make_daily_sale(day: int, quantity: int | None, **fields) -> dict:
    return {"date": date(2024, 1, day), "quantity": quantity, **fields}


def test_outlier_summary_by_store(spark, source_of):
    sales = [make_daily_sale(1, quantity) for quantity in (1, 2, 3, 4, 40, None)]
    (summary,) = outliers.outlier_summary_by_store(
        spark, source_of(product_sales=sales)
    ).collect()
    # The squared deviations from the mean of 10 are 81, 64, 49, 36 and 900.
    assert list(summary) == near([1, 5, 2, 4, 1, 10, (1130 / 4) ** 0.5, 0])


def test_delivery_quality_report(spark, source_of):
    lines = [
        "store_id,product_id,date",
        *["1,2,2025-01-01", "1,NA"] * 2,
        "",
        "1,2,3,4",
        "1,x,",
    ]
    source_dir = source_of(
        csv_files=[{"file_name": "sales.csv", "content": "\n".join(lines)}]
    )
    (report,) = deliveries.delivery_quality_report(spark, source_dir).collect()
    assert report == (1, "sales.csv", True, 6, 1, 1, 2, 2)


def test_sales_stock_features(spark, source_of):
    sales = [make_daily_sale(1, 0), make_daily_sale(2, 9), make_daily_sale(3, 3)]
    inventory = [make_daily_sale(1, 5), make_daily_sale(3, 10)]
    features_df = features.sales_stock_features(
        spark, source_of(product_sales=sales, inventory=inventory)
    )
    assert column(features_df, "quantity_rolling_mean_7", "date") == [0, 4]
    assert column(features_df, "days_of_cover", "date") == [None, 2.5]


def test_store_daily_features(spark, source_of):
    sales = [
        make_daily_sale(1, 1),
        make_daily_sale(1, 1, product_id=2),
        make_daily_sale(2, 4),
        make_daily_sale(2, None),
        make_daily_sale(9, 6),
    ]
    features_df = features.store_daily_features(spark, source_of(product_sales=sales))
    assert column(features_df, "quantity_lag_1", "date") == [None, 2, 4]
    assert column(features_df, "quantity_rolling_mean_7", "date") == [2, 3, 4]
    assert column(features_df, "quantity_rolling_std_7", "date") == near(
        [None, 2**0.5, 2]
    )
    assert column(features_df, "quantity_trend", "date") == near([None, 2, 2])


def test_baseline_forecast_backtest(spark, source_of):
    sales = enumerate([10.0] * 8 + [17.0, 14.0], 1)
    dept_sales = [
        {"date": f"2021-01-{day:02}", "weekly_sales": value} for day, value in sales
    ]
    metrics = forecasts.baseline_forecast_backtest(
        spark, source_of(dept_sales=dept_sales)
    ).collect()
    # Every method has an absolute error of 7 for the actual value 17. For 14, they forecast 17, 77 / 7 and 97 / 9.
    for row, abs_error in zip(sorted(metrics), [3, 14 - 97 / 9, 3], strict=True):
        assert list(row[2:]) == near(
            [2, (7 + abs_error) / 2, ((49 + abs_error**2) / 2) ** 0.5]
        )


def test_prepare_forecast_horizon(spark, source_of):
    store_features = [
        {"date": "2022-12-30", "cpi": 210.0, "markdown1": 5.0},
        {"date": "2023-01-06"},
    ]
    source_dir = source_of(
        dept_horizon=[{"date": "2023-01-06"}, {"date": "2023-01-13"}],
        store_features=store_features,
        stores=[{"store_size": 900}],
    )
    horizon_df = preparation.prepare_forecast_horizon(spark, source_dir)
    actual = horizon_df.select(
        "week", "day_of_week", "cpi", "markdown1", "store_size"
    ).collect()
    assert sorted(actual) == [(1, 4, 210, 0, 900), (2, 4, None, 0, 900)]

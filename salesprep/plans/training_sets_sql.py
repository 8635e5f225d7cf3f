"""DuckDB reference queries for the exact train/test split and sample generation jobs."""

from salesprep.plans.retail_sql import (
    DATE_ORDER,
    DEPT_SALES,
    STORE_PRODUCT_WINDOW,
    PRODUCT_SALES,
    DAILY_BASE_COLUMNS,
    clamp_to_bounds,
    numbered,
    with_iqr_bounds,
)


def _train_test_split(window: str) -> str:
    return f"""SELECT {DAILY_BASE_COLUMNS}, position, if(position < train_rows, 'train', 'test') AS split
               FROM {numbered("product_sales", window)}"""


def _sliding_window_samples(table: str, window: str, value_expr: str) -> str:
    return f"""(
        SELECT *, row_number() OVER w - 1 AS sample_id,
               list({value_expr}) OVER (w ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING) AS x,
               list({value_expr}) OVER (w ROWS BETWEEN 30 FOLLOWING AND 36 FOLLOWING) AS y
        FROM {table} WINDOW w AS ({window}) QUALIFY len(y) = 7)"""


CHRONOLOGICAL_SPLIT = _train_test_split(DATE_ORDER)
CHRONOLOGICAL_SPLIT_BY_STORE = _train_test_split(f"PARTITION BY store_id {DATE_ORDER}")

SUPERVISED_WINDOWS = f"""
    SELECT store_id, product_id, sample_id, x, y
    FROM {_sliding_window_samples("product_sales", STORE_PRODUCT_WINDOW, "quantity::DOUBLE")}"""

SUPERVISED_WINDOWS_MULTIVARIATE = f"""
    SELECT store_id, product_id, sample_id, x, y
    FROM {_sliding_window_samples(PRODUCT_SALES, STORE_PRODUCT_WINDOW, "[quantity::DOUBLE, unit_price, discount]")}"""

SUPERVISED_WINDOWS_WHOLE_TABLE = f"""
    SELECT sample_id, x, y FROM {_sliding_window_samples(DEPT_SALES, "ORDER BY row_id", "weekly_sales")}"""

_SERIES_PARTITION = "PARTITION BY store_id, product_id"
_SALES_WITH_BOUNDS = with_iqr_bounds(
    numbered("product_sales", STORE_PRODUCT_WINDOW),
    "if(position < train_rows, quantity, NULL)",
    _SERIES_PARTITION,
)
_SALES_WITH_SCALER_PARAMS = f"""(
    SELECT *, avg(trained) OVER g AS center,
           if(min(trained) OVER g = max(trained) OVER g, 1, stddev_pop(trained) OVER g) AS scale
    FROM (SELECT *, {clamp_to_bounds("quantity")} AS capped,
                 if(position < train_rows, capped, NULL) AS trained
          FROM {_SALES_WITH_BOUNDS})
    WINDOW g AS ({_SERIES_PARTITION}))"""
PRODUCT_TRAINING_SET = f"""
    SELECT store_id, product_id, sample_id,
           CASE WHEN sample_id + 36 < train_rows THEN 'train'
                WHEN sample_id + 30 >= train_rows THEN 'test' END AS split,
           x, y, center, scale
    FROM {_sliding_window_samples(_SALES_WITH_SCALER_PARAMS, STORE_PRODUCT_WINDOW, "(capped - center) / scale")}
    WHERE center IS NOT NULL AND split IS NOT NULL"""

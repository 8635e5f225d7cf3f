"""DuckDB reference queries for the feature jobs."""

from salesprep.plans.retail_sql import (
    DATE_ORDER,
    CALENDAR_EXPRS,
    DAILY_CALENDAR_EXPRS,
    STORE_DEPT_WINDOW,
    DEPT_SALES,
    INVENTORY,
    STORE_PRODUCT_WINDOW,
    PRODUCT_SALES,
    DAILY_BASE_COLUMNS,
    SALES_INVENTORY_JOIN_CONDITION,
    WITH_STORES,
    ZERO_FILLED_MARKDOWNS,
    with_parsed_date,
    expand_template,
    lags,
    numbered,
    rolling,
    trend,
)

SEASONAL_EXPRS = """
    dayofyear(date)::INT AS day_of_year, week(date)::INT AS week_of_year,
    month(date)::INT AS month, quarter(date)::INT AS quarter,
    (isodow(date) - 1)::INT AS day_of_week,
    sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
    sin(2 * pi() * day_of_week / 7) AS day_of_week_sin,
    cos(2 * pi() * day_of_week / 7) AS day_of_week_cos"""


def over(table: str, window: str, *columns: str) -> str:
    """Build a query whose columns can reference window ``w`` and each row's ``position`` in it."""
    return f"SELECT {', '.join(columns)} FROM {numbered(table, window)} WINDOW w AS ({window})"


def _department_window_query(columns: str) -> str:
    base_columns = "row_id, store, dept, date, weekly_sales"
    return over(with_parsed_date(DEPT_SALES), STORE_DEPT_WINDOW, base_columns, columns)


def _product_window_query(*columns: str) -> str:
    return over(PRODUCT_SALES, STORE_PRODUCT_WINDOW, DAILY_BASE_COLUMNS, *columns)


def _global_window_query(columns: str) -> str:
    return over(PRODUCT_SALES, DATE_ORDER, "row_id, date, revenue", columns)


CALENDAR_FEATURES = f"SELECT row_id, date, {DAILY_CALENDAR_EXPRS} FROM product_sales"
SEASONAL_FEATURES = f"SELECT row_id, date, {SEASONAL_EXPRS} FROM product_sales"

INTERACTION_FEATURES = f"""
    SELECT row_id, quantity * unit_price AS quantity_x_unit_price,
           unit_price * discount AS unit_price_x_discount,
           quantity * unit_price * discount AS quantity_x_unit_price_x_discount,
           quantity * quantity AS quantity_x_quantity
    FROM {PRODUCT_SALES}"""

LAG_FEATURES = _department_window_query(lags("weekly_sales"))
ROLLING_TREND = _department_window_query(trend("weekly_sales"))
PAST_ONLY_ROLLING_FEATURES = over(
    f"({LAG_FEATURES})",
    STORE_DEPT_WINDOW,
    "row_id, store, dept, date",
    rolling("weekly_sales_lag_1"),
)

LEAD_TARGETS = _product_window_query(
    "quantity AS quantity_lag_0",
    expand_template("lead(quantity, {x}) OVER w AS quantity_lead_{x}", [1, 7, 14, 30]),
)
ROLLING_FEATURES = _product_window_query("quantity", rolling("quantity"))
LONG_WINDOW_FEATURES = _product_window_query("revenue", rolling("revenue", [91, 365]))
PRODUCT_FEATURE_TABLE = _product_window_query(
    "quantity",
    lags("quantity"),
    rolling("quantity"),
    trend("quantity"),
    SEASONAL_EXPRS,
    "quantity_lag_7 * discount AS quantity_lag_7_x_discount",
)

LAG_FEATURES_WHOLE_TABLE = _global_window_query(lags("revenue"))
ROLLING_FEATURES_WHOLE_TABLE = _global_window_query(rolling("revenue"))
ROLLING_TREND_WHOLE_TABLE = _global_window_query(trend("revenue"))

STORE_DAILY_FEATURES = over(
    """(SELECT store_id, date, sum(quantity)::BIGINT AS quantity FROM product_sales
        WHERE date IS NOT NULL GROUP BY 1, 2)""",
    "PARTITION BY store_id ORDER BY date",
    "store_id, date, quantity",
    lags("quantity", [1, 7]),
    rolling("quantity", [7], ["mean", "std"]),
    trend("quantity"),
)

SALES_STOCK_FEATURES = f"""
    SELECT row_id, s.store_id, s.product_id, s.date, s.quantity AS quantity_x,
           i.quantity AS quantity_y, quantity_rolling_mean_7,
           if(quantity_rolling_mean_7 > 0, i.quantity / quantity_rolling_mean_7, NULL)
               AS days_of_cover
    FROM ({_product_window_query("quantity", rolling("quantity", [7], ["mean"]))}) s
    JOIN {INVENTORY} i ON {SALES_INVENTORY_JOIN_CONDITION}"""

WEEKLY_FEATURE_TABLE = over(
    WITH_STORES,
    f"{STORE_DEPT_WINDOW}, features_row_id, stores_row_id",
    "row_id, features_row_id, stores_row_id, store, dept, date, weekly_sales",
    ZERO_FILLED_MARKDOWNS,
    "store_type, store_size",
    CALENDAR_EXPRS,
    lags("weekly_sales", [1]),
    rolling("weekly_sales", [30], ["mean", "std"]),
    trend("weekly_sales"),
)

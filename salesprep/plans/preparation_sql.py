"""DuckDB reference queries for the preparation jobs."""

from salesprep.plans.retail_sql import (
    DATE_ORDER,
    CALENDAR_EXPRS,
    CONDITION_COLUMNS,
    DAILY_CALENDAR_EXPRS,
    STORE_DEPT_WINDOW,
    DEPT_SALES,
    INVENTORY,
    PRODUCT_SALES,
    SALES_INVENTORY_JOIN_CONDITION,
    STORE_FEATURES,
    WITH_CONDITIONS,
    WITH_PRODUCTS,
    WITH_STORES,
    ZERO_FILLED_MARKDOWNS,
    with_parsed_date,
    expand_template,
    forward_fill,
    forward_backward_fill,
    mean_fill,
    null_safe_join_condition,
)

WEEKLY_VALUE_COLUMNS = [
    *("weekly_sales", "is_holiday", *CONDITION_COLUMNS),
    *("is_holiday_features", "store_type", "store_size"),
]
DAILY_NUMERIC_COLUMNS = ["store_id", "product_id", "quantity", "discount", "revenue"]


def _prepare_weekly_sales_query(columns: list[str], window: str) -> str:
    fill_exprs = forward_backward_fill(
        columns, f"{window}, features_row_id, stores_row_id"
    )
    return f"""SELECT *, {CALENDAR_EXPRS}
               FROM (SELECT * REPLACE ({ZERO_FILLED_MARKDOWNS}, {fill_exprs}) FROM {WITH_STORES})"""


STORE_DEPARTMENT_HISTORY = f"SELECT * FROM {DEPT_SALES} WHERE store = 1 AND dept = 1"
JOIN_FEATURES = f"SELECT * FROM {WITH_CONDITIONS}"
JOIN_STORES = f"SELECT * FROM {WITH_STORES}"
JOIN_PRODUCTS = f"SELECT * FROM {WITH_PRODUCTS}"

MERGE_SALES_INVENTORY = f"""
    SELECT row_id, s.store_id, s.product_id, s.date, s.quantity AS quantity_x, unit_price,
           discount, revenue, promo_code, s.received_at AS received_at_x,
           i.quantity AS quantity_y, on_order, unit_cost, i.received_at AS received_at_y
    FROM {PRODUCT_SALES} s JOIN {INVENTORY} i ON {SALES_INVENTORY_JOIN_CONDITION}"""

PREPARE_STORE_SALES = _prepare_weekly_sales_query(
    ["store", "dept", "date", *WEEKLY_VALUE_COLUMNS], "ORDER BY row_id"
)
PREPARE_STORE_SALES_BY_SERIES = _prepare_weekly_sales_query(
    WEEKLY_VALUE_COLUMNS, STORE_DEPT_WINDOW
)

PREPARE_PRODUCT_SALES = f"""
    SELECT * REPLACE ({mean_fill([*DAILY_NUMERIC_COLUMNS, "unit_price_x", "pack_size", "unit_price_y"])}),
           {DAILY_CALENDAR_EXPRS}
    FROM {WITH_PRODUCTS}"""

PREPARE_SALES_WITHOUT_PRODUCTS = f"""
    SELECT * REPLACE ({mean_fill([*DAILY_NUMERIC_COLUMNS, "unit_price"])}), {DAILY_CALENDAR_EXPRS}
    FROM {PRODUCT_SALES}"""

_FFILLED_CONDITIONS = expand_template(
    forward_fill("{x}", f"PARTITION BY store {DATE_ORDER}") + " AS {x}",
    CONDITION_COLUMNS,
)
PREPARE_FORECAST_HORIZON = f"""
    SELECT *, {CALENDAR_EXPRS}
    FROM (SELECT h.*, temperature, fuel_price, {ZERO_FILLED_MARKDOWNS}, cpi, unemployment,
                 f.is_holiday AS is_holiday_features, store_type, store_size
          FROM {with_parsed_date("dept_horizon")} h
          LEFT JOIN (SELECT * REPLACE ({_FFILLED_CONDITIONS}) FROM {with_parsed_date(STORE_FEATURES)}) f
              ON {null_safe_join_condition("h", "f", "store", "date")}
          LEFT JOIN stores m ON {null_safe_join_condition("h", "m", "store")})"""

RUN_ALL_PREPARATION = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, count(*) AS row_count,
               count(*) - count({amount_column}) AS missing_amounts, sum({amount_column}) AS amount_total
        FROM ({query})"""
    for table_name, amount_column, query in [
        ("prepared_store_sales", "weekly_sales", PREPARE_STORE_SALES),
        ("prepared_product_sales", "revenue", PREPARE_PRODUCT_SALES),
        ("sales_inventory", "revenue", MERGE_SALES_INVENTORY),
    ]
)

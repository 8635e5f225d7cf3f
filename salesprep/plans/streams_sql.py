"""DuckDB reference queries for the streaming jobs' output once all input is processed."""

from salesprep.plans.features_sql import over
from salesprep.plans.loading_sql import LOAD_SALES_FILES
from salesprep.plans.retail_sql import (
    DAILY_CALENDAR_EXPRS,
    STORE_PRODUCT_WINDOW,
    PRODUCT_SALES,
    DAILY_BASE_COLUMNS,
    SALES_INVENTORY_JOIN_CONDITION,
    expand_template,
    forward_fill,
    lags,
    is_out_of_bounds,
    rolling,
    null_safe_join_condition,
    standard_scale,
    trend,
    with_iqr_bounds,
)

IS_HISTORY = "received_at < '2024-01-01'"

STREAM_SALES_FILES = f"SELECT *, {DAILY_CALENDAR_EXPRS} FROM ({LOAD_SALES_FILES})"

_HISTORY_VALUE_TEMPLATE = f"if({IS_HISTORY}, {{x}}, NULL)"
_MEAN_FILL_TEMPLATE = f"coalesce({{x}}::DOUBLE, avg({_HISTORY_VALUE_TEMPLATE}) OVER ())"
STREAM_PREPARE_PRODUCT_SALES = f"""
    SELECT s.row_id, p.row_id AS products_row_id, store_id, s.product_id, date, category,
           quantity, revenue, quantity_scaled, revenue_scaled
    FROM (SELECT {DAILY_BASE_COLUMNS}, {expand_template(_MEAN_FILL_TEMPLATE + " AS {x}", ["quantity", "revenue"])},
                 {expand_template(standard_scale(_MEAN_FILL_TEMPLATE, _HISTORY_VALUE_TEMPLATE) + " AS {x}_scaled", ["quantity", "revenue"])}
          FROM {PRODUCT_SALES} QUALIFY NOT {IS_HISTORY}) s
    LEFT JOIN products p ON {null_safe_join_condition("s", "p", "product_id")}"""

_SALES_WITH_BOUNDS = with_iqr_bounds(
    "product_sales", f"if({IS_HISTORY}, quantity, NULL)", "PARTITION BY product_id"
)
STREAM_OUTLIER_ALERTS = f"""
    SELECT {DAILY_BASE_COLUMNS}, quantity, lower_bound, upper_bound FROM {_SALES_WITH_BOUNDS}
    WHERE NOT {IS_HISTORY} AND {is_out_of_bounds("quantity")}"""

STREAM_MERGE_SALES_INVENTORY = f"""
    SELECT row_id, s.store_id, s.product_id, s.date,
           s.quantity AS quantity_x, i.quantity AS quantity_y,
           s.received_at AS received_at_x, i.received_at AS received_at_y
    FROM product_sales s JOIN inventory i ON {SALES_INVENTORY_JOIN_CONDITION}
    WHERE abs(epoch_us(s.received_at) - epoch_us(i.received_at)) <= 14 * 86400000000"""

STREAM_MISSING_VALUE_MONITOR = expand_template(
    f"""SELECT received_at::DATE AS received_day, '{{x}}' AS column_name, count(*) AS total_rows,
               count(*) - count({{x}}) AS missing_rows,
               100 * missing_rows / total_rows AS missing_pct,
               200 * missing_rows > total_rows AS alert
        FROM {PRODUCT_SALES} GROUP BY 1""",
    ["store_id", "product_id", "date", "quantity", "unit_price", "discount", "revenue"],
    " UNION ALL ",
)

STREAM_DUPLICATE_COUNTS = """
    SELECT store_id, count(*) AS total_rows,
           count(*) - count(DISTINCT row(product_id, date)) AS duplicate_rows
    FROM inventory GROUP BY store_id"""

STREAM_LATEST_FEATURES = (
    over(
        "(SELECT * FROM product_sales WHERE date IS NOT NULL)",
        STORE_PRODUCT_WINDOW,
        "store_id, product_id, row_id, date, quantity",
        lags("quantity"),
        rolling("quantity", [30], ["mean", "std"]),
        trend("quantity"),
    )
    + " QUALIFY lead(row_id) OVER w IS NULL"
)

_ARRIVAL_WINDOW = "PARTITION BY store_id, product_id ORDER BY received_at, row_id"
STREAM_FORWARD_FILL = f"""
    SELECT {DAILY_BASE_COLUMNS}, last_price AS unit_price,
           s.unit_price IS NULL AND last_price IS NOT NULL AS was_filled
    FROM (SELECT *, {forward_fill("unit_price", _ARRIVAL_WINDOW)} AS last_price FROM {PRODUCT_SALES}) s"""

"""DuckDB reference queries for the cleaning jobs."""

from salesprep.plans.retail_sql import (
    DATE_ORDER,
    CONDITION_COLUMNS,
    INVENTORY,
    STORE_PRODUCT_WINDOW,
    PRODUCT_SALES,
    DAILY_BASE_COLUMNS,
    STORE_FEATURES,
    ZERO_FILLED_MARKDOWNS,
    with_parsed_date,
    day,
    expand_template,
    forward_fill,
    backward_fill,
    mean_fill,
)

PARSE_DATES = f"""
    SELECT row_id, date AS date_text, ({day("date")})::TIMESTAMP AS parsed,
           date IS NOT NULL AND parsed IS NULL AS unreadable
    FROM dept_sales"""

FILL_MARKDOWNS = f"SELECT * REPLACE ({ZERO_FILLED_MARKDOWNS}) FROM {STORE_FEATURES}"

FORWARD_FILL = f"""
    SELECT {DAILY_BASE_COLUMNS},
           {expand_template(forward_fill("{x}", STORE_PRODUCT_WINDOW) + " AS {x}", ["quantity", "unit_price", "discount"])}
    FROM {PRODUCT_SALES}"""

_NEXT_NON_NULL = backward_fill("{x}", f"PARTITION BY store {DATE_ORDER}") + " AS {x}"
BACKWARD_FILL = f"""
    SELECT row_id, store, date, {expand_template(_NEXT_NON_NULL, [*CONDITION_COLUMNS, "is_holiday"])}
    FROM {with_parsed_date(STORE_FEATURES)}"""

MEAN_FILL = f"""
    SELECT * REPLACE ({mean_fill(["quantity", "on_order", "unit_cost"])}) FROM {INVENTORY}"""

MEAN_FILL_BY_PRODUCT = f"""
    SELECT {DAILY_BASE_COLUMNS}, {mean_fill(["quantity", "unit_price", "revenue"], "PARTITION BY product_id")}
    FROM {PRODUCT_SALES}"""

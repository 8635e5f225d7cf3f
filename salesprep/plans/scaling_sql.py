"""DuckDB reference queries for the scaling jobs."""

from salesprep.plans.retail_sql import (
    DATE_ORDER,
    CONDITION_COLUMNS,
    DEPT_SALES,
    INVENTORY,
    MARKDOWN_COLUMNS,
    PRODUCT_SALES,
    DAILY_BASE_COLUMNS,
    STORE_FEATURES,
    with_parsed_date,
    expand_template,
    minmax_scale,
    numbered,
    standard_scale,
)

STANDARD_SCALE = f"""
    SELECT * REPLACE (
        {expand_template(standard_scale("{x}", "{x}") + " AS {x}", ["store", *CONDITION_COLUMNS, *MARKDOWN_COLUMNS])})
    FROM {STORE_FEATURES}"""

MINMAX_SCALE = f"""
    SELECT * REPLACE (
        {expand_template(minmax_scale("{x}", "{x}") + " AS {x}", ["quantity", "on_order", "unit_cost"])})
    FROM {INVENTORY}"""

FIT_SCALERS = " UNION ALL ".join(
    f"""SELECT '{kind}' AS scaler_type, '{column}' AS column_name, count(v) AS value_count,
               {center_expr} AS center, if(min(v) = max(v), 1, {scale_expr}) AS scale
        FROM (SELECT {column}::DOUBLE AS v FROM {PRODUCT_SALES})"""
    for kind, center_expr, scale_expr in [
        ("standard", "avg(v)", "stddev_pop(v)"),
        ("minmax", "min(v)", "max(v) - min(v)"),
    ]
    for column in ["quantity", "unit_price", "discount", "revenue"]
)

_TRAIN_FIT_SCALE_TEMPLATE = (
    standard_scale("{x}", "if(position < train_rows, {x}, NULL)") + " AS {x}"
)
STANDARD_SCALE_HOLDOUT = f"""
    SELECT row_id, date, if(position < train_rows, 'train', 'test') AS split,
           {expand_template(_TRAIN_FIT_SCALE_TEMPLATE, ["quantity", "unit_price", "revenue"])}
    FROM {numbered(PRODUCT_SALES, DATE_ORDER)}"""

_HISTORY_FIT_SCALE_TEMPLATE = (
    minmax_scale("{x}", "if(date < '2023-01-01', {x}, NULL)") + " AS {x}"
)
MINMAX_SCALE_FUTURE_WEEKS = f"""
    SELECT row_id, store, date, {expand_template(_HISTORY_FIT_SCALE_TEMPLATE, CONDITION_COLUMNS)}
    FROM {with_parsed_date(STORE_FEATURES)} QUALIFY date >= '2023-01-01'"""

INVERSE_SCALE = f"""
    SELECT row_id,
           {standard_scale("weekly_sales", "weekly_sales")} AS standard_scaled,
           weekly_sales AS standard_restored,
           {minmax_scale("weekly_sales", "weekly_sales")} AS minmax_scaled,
           weekly_sales AS minmax_restored
    FROM {DEPT_SALES}"""

_SERIES_PARTITION = "PARTITION BY store_id, product_id"
SCALE_BY_SERIES = f"""
    SELECT {DAILY_BASE_COLUMNS}, {standard_scale("quantity", "quantity", _SERIES_PARTITION)} AS quantity_standard,
           {minmax_scale("quantity", "quantity", _SERIES_PARTITION)} AS quantity_minmax
    FROM product_sales"""
